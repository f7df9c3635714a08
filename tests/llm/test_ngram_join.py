"""Linked documents against all pairs of n-gram sets."""

import random

import pytest

from trackstream.llm import ngram_join


def _plain(rows):
    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[at : at + 4]) for at in range(len(words) - 3)} or ({tuple(words)} if words else set())
        sets.append((doc_id, grams))
    component = {doc_id: doc_id for doc_id, _ in sets}
    for at, (a, ours) in enumerate(sets):
        for b, theirs in sets[:at]:
            if ours and theirs and 100 * len(ours & theirs) >= 85 * len(ours | theirs):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if own == high else own for doc, own in component.items()}
    return {(doc_id, len(grams), component[doc_id]) for doc_id, grams in sets}


def _texts():
    # Made-up texts: copies of a few originals with some words changed, on one shared passage.
    pick = random.Random(3)
    rows, words = [], [f"w{at}" for at in range(3000)]
    shared = pick.choices(words, k=40)
    for family in range(6):
        original = pick.choices(words, k=120) + shared
        for _ in range(14):
            copy = list(original)
            for at in pick.sample(range(160), pick.choice([0, 1, 2, 3, 4, 6])):
                copy[at] = pick.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "two one"), (906, rows[0][1] + " "),
                   (907, "long " * 30_000), (908, "long " * 5)]


@pytest.mark.parametrize("block_entries", [400_000, 2_000])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block_entries):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", block_entries)
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as row", "2 as n")
    found = {(r.doc_id, r.n_ngrams, r.component_id) for r in ngram_join.linked_documents(docs).collect()}
    assert found == _plain(rows)


def test_no_documents_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "e f")], "doc_id bigint, text string")
    found = sorted(map(str, ngram_join.linked_documents(docs).select("doc_id", "component_id").collect()))
    assert found == ["Row(doc_id=4, component_id=4)", "Row(doc_id=None, component_id=4)", "Row(doc_id=None, component_id=None)"]
    assert ngram_join.linked_documents(docs.limit(0)).count() == 0
