"""Classes of near-duplicate documents.

Two texts are linked if at least 0.8 of their distinct five-word shingles are
the same, and a class is everything that links connect.  Candidates come from
banded dart minhash signatures and are checked on the texts themselves.  Each
text is compared with two leaders of its band first.  Where that leaves a band
in several classes, its texts are joined by their rarest shingles, which finds
every pair between classes that can still be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.llm import dart_minhash
from trackstream.llm.graph import connected_components
from trackstream.llm.text import SHINGLE_WORDS, row_key, shingle_hashes, whole_text, word_hashes
from trackstream.session import ensure_checkpoint_dir, ship_package

SIMILARITY = 0.8
#: In bands of up to so many texts, two leaders meet all others.
SETTLED_BAND = 3
#: Allowance for rounding in bounds on whole numbers.
ROUNDING = 1e-6


def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Band hashes of texts given as arrays of word hashes."""
    for words in batches:
        texts = list(words)
        bands = []
        for start, stop in dart_minhash.chunks([len(text) for text in texts]):
            heights = dart_minhash.sign_texts(texts[start:stop], SHINGLE_WORDS)
            bands.extend(dart_minhash.band_hashes(heights))
        yield pd.Series(bands, index=words.index, dtype=object)


def shingle_set(text: str) -> set[tuple[str, ...]]:
    """The different runs of five words in a text; a shorter text is one run, and one without words has none."""
    words = text.split()
    if len(words) < SHINGLE_WORDS:
        return {tuple(words)} if words else set()
    return set(zip(*[words[at:] for at in range(SHINGLE_WORDS)], strict=False))


def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Jaccard similarity of the shingles of two texts; 1 for two texts without words."""
    for ours, theirs in batches:
        found, last, kept = [], None, set()
        for a, b in zip(ours, theirs, strict=True):
            if a is not last:
                last, kept = a, shingle_set(a)
            other = shingle_set(b)
            common = len(kept & other)
            found.append(common / (len(kept) + len(other) - common) if kept or other else 1.0)
        yield pd.Series(found, index=ours.index, dtype=float)


def leader_pairs(banded: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts to compare first, from ``banded(doc_id, band)``.

    Every text of a band is paired with two of them: the one of smallest id,
    which tends to be the original, and one picked by a hash, another in each
    band.  The number of pairs grows with the texts, not with their square.
    """
    picked = F.struct(F.xxhash64("band", "doc_id"), "doc_id")
    leaders = (
        banded.groupBy("band")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min(picked).alias("picked"))
        .where("first < last")
        .select("band", F.explode(F.array_distinct(F.array("first", "picked.doc_id"))).alias("leader"))
    )
    return (
        banded.join(leaders, "band")
        .where("doc_id != leader")
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .distinct()
    )


def unsettled_texts(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of texts in bands that hold several classes and pairs that were not compared.

    ``signed(doc_id, bands)`` has the texts, ``classes(node, component)`` those that are linked so far.
    """
    placed = signed.join(classes, signed.doc_id == classes.node, "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("bands").alias("band")
    )
    mixed = (
        placed.groupBy("band")
        .agg(F.count("*").alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where((F.col("texts") > SETTLED_BAND) & (F.col("low") < F.col("high")))
        .select("band")
    )
    return placed.join(mixed, "band").select("doc_id", "component").distinct()


def rare_shingle_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a < b`` of different components that can reach ``similarity``, from ``texts(doc_id, component, text)``.

    Shingles are put in one order for all texts, rarest first.  Two texts that
    are similar enough have their first common shingle so early in both that
    enough others can follow; no such pair is left out.  Texts on one template
    don't meet if their own parts are large enough to keep them apart.
    """
    shingles = texts.select(
        "doc_id", "component", row_key("text").alias("key"), F.explode(shingle_hashes(word_hashes(F.col("text")))).alias("shingle")
    ).distinct()
    spread = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"), (F.min("component") < F.max("component")).alias("between")
    )
    size = F.size("ordered")
    first = (
        shingles.join(spread, "shingle")
        .groupBy("doc_id", "component", "key")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle", "between"))).alias("ordered"))
        .withColumn("start", F.slice("ordered", F.lit(1), size - F.ceil(size * similarity - ROUNDING).cast("int") + 1))
        .select("doc_id", "component", size.alias("size"), F.posexplode("start").alias("place", "entry"))
        .where("entry.between")
        .select("doc_id", "component", "size", (F.col("size") - F.col("place")).alias("rest"), "entry.shingle")
    )
    a, b = first.alias("a"), first.alias("b")
    enough = similarity * (F.col("a.size") + F.col("b.size")) - ROUNDING
    met = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") < F.col("b.component"))
        & (F.least("a.rest", "b.rest") * (1 + similarity) >= enough),
    )
    return met.select(
        F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")
    ).distinct()


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar enough."""
    alike = F.pandas_udf(_similarity, "double")
    ours = texts.withColumnsRenamed({"doc_id": "id_a", "text": "text_a"})
    theirs = texts.withColumnsRenamed({"doc_id": "id_b", "text": "text_b"})
    return (
        pairs.join(ours, pairs.a == ours.id_a)
        .join(theirs, pairs.b == theirs.id_b)
        .where(alike("text_a", "text_b") >= similarity)
        .select("a", "b")
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row: the smallest id among its near duplicates, its own if it has none.

    Texts that are equal are one class and are compared with others only once.
    A null text counts as empty, and all texts without words are alike.  A row
    without an id joins the class of an equal text; otherwise its class is
    null.  Repeated rows are in the same class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    key = row_key("text")
    bands = F.pandas_udf(_bands, "array<bigint>")(word_hashes(F.col("text")))
    banded = texts.select("doc_id", key.alias("key"), bands.alias("bands"))
    different = banded.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).checkpoint()
    signed = different.where("doc_id is not null").select("doc_id", "bands")
    pairs = leader_pairs(signed.select("doc_id", F.explode("bands").alias("band")))
    classes = connected_components(_links(pairs, texts, similarity))
    unsettled = unsettled_texts(signed, classes).checkpoint()
    between = _links(rare_shingle_pairs(texts.join(unsettled, "doc_id"), similarity), texts, similarity).checkpoint()
    if not between.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(between))
    named = different.join(classes, different.doc_id == classes.node, "left").select(
        F.col("key").alias("of"), F.coalesce("component", "doc_id").alias("class_id")
    )
    members = texts.select("doc_id", key.alias("key"))
    return members.join(named, members.key == named.of).select("doc_id", "class_id")
