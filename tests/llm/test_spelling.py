"""Spelling forms against all pairs of words."""

import random

import pytest

from trackstream.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _plain(words):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _words():
    # Made-up words over few letters, so that many are near each other or have the same letters.
    pick = random.Random(7)
    words = {"".join(pick.choices("abcé", k=pick.randint(7, 9))): pick.choice([2, 3, 30, 400, 5000]) for _ in range(500)}
    return words | {"qwertyuiop" * 30: 900, "qwertyuiop" * 30 + "x": 2}


@pytest.mark.parametrize("task_words", [30_000, 20])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    words = _words()
    found = spelling.spelling_roots(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    rows = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert rows == _plain(words)


def test_equal_letters_are_parted_by_a_hash(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 4)
    pick = random.Random(1)
    words = {"".join(pick.sample("abcdefg", 7)): 2 for _ in range(60)}
    words |= {word[:3] + "x" + word[4:]: 20 for word in list(words)[:20]}
    found = spelling.spelling_roots(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _plain(words)


def test_vocabulary_takes_whole_runs_and_no_nulls(spark):
    docs = spark.createDataFrame([(1, "Élégante ABCDEFG-abcdefg short"), (2, None), (3, ""), (1, "Élégante")], "doc_id long, text string")
    found = {(r.word, r.n) for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()}
    assert found == {("Élégante", 2), ("abcdefg", 2)}
    assert spelling.spelling_roots(spelling.vocabulary(spelling.letter_runs(docs.limit(0)))).count() == 0
