"""The corpus queries on whole tables, against plain Python over the same rows."""

import hashlib
import os
import zlib
from urllib.parse import urlsplit

import pandas as pd
import pytest

from trackstream.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(folder):
    return pd.read_parquet(os.path.join(folder, "documents.parquet")).sort_values("doc_id")


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"), [(queries.toxicity_scores, "toxic", 5, 0), (queries.quality_scores, "quality", 3, 1)]
)
def test_classifiers_score_every_document_and_are_right_on_unseen_ones(spark, folder, documents, query, label, folds, fold):
    scored = query(spark, folder)
    assert dict(scored.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = scored.toPandas()
    assert sorted(rows["doc_id"]) == list(documents["doc_id"])
    assert rows["score"].between(0, 1).all() and (rows["predicted"] == (rows["score"] >= 0.5)).all()
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold) for row in rows.itertuples())
    unseen = rows[rows["held_out"]].merge(pd.read_parquet(os.path.join(folder, "labels.parquet")).dropna(subset=[label]), on="doc_id")
    assert len(unseen) > 10 and (unseen["predicted"] == unseen[label]).mean() >= 0.9


def test_url_verdicts_follow_the_longest_rule(spark, folder):
    pages = pd.read_parquet(os.path.join(folder, "pages.parquet"))
    rows = {row.page_id: row for row in queries.url_verdicts(spark, folder).collect()}
    assert sorted(rows) == sorted(pages["page_id"])
    for page_id, url in zip(pages["page_id"], pages["url"], strict=True):
        parts = urlsplit(url)
        host, path = parts.netloc.lower(), parts.path
        fits = [rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
        rule = max(fits, key=lambda rule: len(rule.text), default=None)
        want = (host, path, rule and rule.text, rule.action if rule else "allow")
        assert (rows[page_id].host, rows[page_id].path, rows[page_id].rule, rows[page_id].verdict) == want


def test_fingerprints_cover_the_edited_texts(spark, folder, documents):
    rows = {row.doc_id: row for row in queries.document_fingerprints(spark, folder).collect()}
    texts = [text or "" for text in documents["text"]]
    assert len(rows) == len(texts)
    by_text = {}
    for at, (doc_id, text) in enumerate(zip(documents["doc_id"], texts, strict=True)):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(at + 1) % len(texts)][:cut]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_page_texts_are_whole(spark, folder):
    pages = pd.read_parquet(os.path.join(folder, "pages.parquet"))
    rows = queries.page_texts(spark, folder).toPandas()
    assert sorted(rows["page_id"]) == sorted(pages["page_id"]) and (rows["n_chars"] == rows["text"].str.len()).all()
    assert not rows["text"].str.contains("<|  |\n|&amp;", regex=True).any() and (rows["n_chars"] > 0).all()
