"""Documents that share most of their word n-grams, by a blocked sparse matrix product.

Documents are the rows and n-grams the columns of an incidence matrix.  The
product of the matrix with its transpose holds the overlap of every two
documents.  Two documents link when their overlap is at least 0.85 of their
union, so most of the product can't matter, and bounds that follow from the
rows' sizes leave it out:

* A row with too many columns of its own has no partner.  A quarter of the
  columns shows that for most rows, and only the others go on.
* Of two rows that link, each has a common column among its first ones, rarest
  first.  Only rows that meet there are multiplied.
* While a block is multiplied, a pair is discarded as soon as its overlap so far
  and the columns that are left can't reach the bound.

Rows that link are merged as they are found, so a group of copies costs about one
product per row, not one per pair.  Whatever is still apart after that is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.llm.graph import connected_components
from trackstream.llm.hashed_words import shingle_sets
from trackstream.session import ensure_checkpoint_dir, ship_package

NGRAM_WORDS = 4
#: Least overlap in percent of the union.
PERCENT = 85
#: The first block of columns: hashes below this value, a quarter of all.
FIRST_BLOCK = -(1 << 62)
#: Entries of one block of the product, and the columns (as a power of two) that it multiplies at a time.
BLOCK_ENTRIES = 400_000
COLUMN_BLOCKS = 8
#: Rounds in which each row is multiplied with so many others, before all that are still apart are.
MERGING_ROUNDS = 2
PARTNERS = 4
#: Up to so many row ids (8 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Number of n-grams of each text, and 64 bits that stand for the set of them."""
    for texts in batches:
        found = [(len(grams), _set_key(grams)) for grams in shingle_sets(texts, NGRAM_WORDS)]
        yield pd.DataFrame(found, columns=["n", "row"], index=texts.index)


def _columns(first_block_only: bool):
    """A function for texts that gives the key of each one's n-gram set and the n-grams themselves."""

    def columns(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for grams in shingle_sets(texts, NGRAM_WORDS):
                stop = np.searchsorted(grams, FIRST_BLOCK) if first_block_only else len(grams)
                found.append((_set_key(grams), grams[:stop]))
            yield pd.DataFrame(found, columns=["row", "columns"], index=texts.index)

    return F.pandas_udf(columns, "row bigint, columns array<bigint>")


def _set_key(grams: np.ndarray) -> int:
    turned = (grams ^ (grams >> 29)) * np.int64(0x2545F4914F6CDD1D)
    return int((turned ^ (turned >> 32)).sum())


def least_overlap(a: Column, b: Column) -> Column:
    """Smallest overlap with which sets of sizes ``a`` and ``b`` link."""
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT))


def rows_with_partners(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """``row``, ``n`` and ``doc_id`` of the different sets that may have a partner, by the first block of columns.

    A column that no other set has is no overlap.  A row with more than 15% of
    such columns links with nothing.
    """
    entries = docs.select(_columns(first_block_only=True)("text").alias("found")).select(
        "found.row", F.explode("found.columns").alias("column")
    )
    own = (
        entries.groupBy("column")
        .agg(F.min("row").alias("row"), F.max("row").alias("last"))
        .where("row = last")
        .groupBy("row")
        .agg(F.count("*").alias("own"))
    )
    sets = digests.where("n > 0").groupBy("row").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    may_link = 100 * F.coalesce("own", F.lit(0)) <= (100 - PERCENT) * F.col("n")
    return sets.join(own, "row", "left").where(may_link).select("row", "n", "doc_id")


def meeting_columns(incidence: DataFrame) -> DataFrame:
    """``row``, ``n``, ``column`` and ``rest`` for the columns at which a row of ``incidence(row, columns)`` meets partners.

    Rows list their shared columns rarest first.  Two rows that link have their
    first common column so early in both that enough others can follow;
    ``rest`` counts the shared columns from there on.
    """
    entries = incidence.select("row", F.size("columns").alias("n"), F.explode("columns").alias("column"))
    shared = entries.groupBy("column").agg(F.count("*").alias("rows")).where("rows > 1")
    needed = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    return (
        entries.join(shared, "column")
        .groupBy("row", "n")
        .agg(F.sort_array(F.collect_list(F.struct("rows", "column"))).alias("ordered"))
        .where(F.size("ordered") >= needed)
        .select("row", "n", F.size("ordered").alias("shared"), F.posexplode(F.slice("ordered", F.lit(1), F.size("ordered") - needed + 1)))
        .select("row", "n", "col.column", (F.col("shared") - F.col("pos")).alias("rest"))
    )


def _can_link(a: str, b: str) -> Column:
    return F.least(f"{a}.rest", f"{b}.rest") >= least_overlap(F.col(f"{a}.n"), F.col(f"{b}.n"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.row", f"{b}.row").alias("a"), F.greatest(f"{a}.row", f"{b}.row").alias("b"), (F.col(f"{a}.n") + F.col(f"{b}.n")).alias("entries")]


def few_partners_each(placed: DataFrame, turn: int) -> DataFrame:
    """Up to four pairs for each row of ``placed(row, n, column, rest, component)`` that meets other components.

    In each column, rows meet members of two components, others for each turn.
    So a column of many rows gives few pairs.  Rows with the fewest columns of
    their own are met first, since most others are like them; a hash settles ties.
    """
    ends = placed.groupBy("column")
    own = F.floor(100 * (1 - F.col("rest") / F.col("n")))
    picks = []
    for pick in range(PARTNERS):
        order = F.xxhash64("row", F.lit(turn * PARTNERS + pick))
        first = F.lit(0) if turn == 0 else F.col("component")
        place = F.struct(first.alias("first"), own.alias("own"), order.alias("order"), "component", "row", "n", "rest")
        picks += [F.struct(F.lit(pick).alias("pick"), F.min(place).alias("low"), F.max(place).alias("high"))]
    ends = ends.agg(F.array(*picks).alias("picks"), (F.min("component") < F.max("component")).alias("apart")).where("apart")
    other = F.when(F.col("component") == F.col("end.low.component"), F.col("end.high")).otherwise(F.col("end.low"))
    return (
        placed.join(ends.select("column", F.explode("picks").alias("end")), "column")
        .select(F.struct("row", "n", "rest", "component").alias("own"), other.alias("other"), "end.pick")
        .where((F.col("own.component") != F.col("other.component")) & _can_link("own", "other"))
        .groupBy("own.row", "own.n", "pick")
        .agg(F.min("other").alias("other"))
        .select(F.struct("row", "n").alias("own"), "other")
        .select(*_pair("own", "other"))
        .distinct()
    )


def all_pairs_apart(placed: DataFrame) -> DataFrame:
    """Every pair of rows of different components that meet and can link."""
    apart = placed.groupBy("column").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    meeting = placed.join(apart.select("column"), "column")
    a, b = meeting.alias("a"), meeting.alias("b")
    met = a.join(b, (F.col("a.column") == F.col("b.column")) & (F.col("a.component") < F.col("b.component")) & _can_link("a", "b"))
    return met.select(*_pair("a", "b")).distinct()


def multiply_block(pairs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Those of ``pairs(a, b)`` that link, from the product of the block's ``rows(row, columns)``.

    The overlap of each pair is added up over blocks of columns.  Pairs that the
    rest of their columns can't bring to the bound are discarded on the way.
    """
    rows = rows.drop_duplicates("row")
    numbers, entries = np.unique(np.concatenate(list(rows["columns"])), return_inverse=True)
    ends = np.cumsum(rows["columns"].map(len).to_numpy())
    matrix = dict(zip(rows["row"], np.split(entries, ends[:-1]), strict=True))
    ours, theirs = ([matrix[row] for row in pairs[side]] for side in ("a", "b"))
    edges = np.linspace(0, len(numbers), COLUMN_BLOCKS + 1).astype(np.int64)
    cuts = [np.array([np.searchsorted(row, edges) for row in side]) for side in (ours, theirs)]
    size = cuts[0][:, -1] + cuts[1][:, -1]
    overlap, alive = np.zeros(len(pairs), dtype=np.int64), np.arange(len(pairs))
    for block in range(COLUMN_BLOCKS):
        cells = []
        for side, cut in zip((ours, theirs), cuts, strict=True):
            parts = [side[pair][cut[pair, block] : cut[pair, block + 1]] for pair in alive]
            if parts:
                cells.append(np.repeat(alive, [len(part) for part in parts]) * len(numbers) + np.concatenate(parts))
        if not cells:
            break
        common = np.intersect1d(*cells, assume_unique=True) // len(numbers)
        overlap += np.bincount(common, minlength=len(pairs))
        rest = np.minimum(*[cut[alive, -1] - cut[alive, block + 1] for cut in cuts])
        alive = alive[(100 + PERCENT) * (overlap[alive] + rest) >= PERCENT * size[alive]]
    return pairs.iloc[alive][["a", "b"]]


def linked_pairs(pairs: DataFrame, incidence: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b, entries)`` whose rows of the ``incidence`` matrix link."""
    pairs = pairs.checkpoint()
    blocks = int((pairs.agg(F.sum("entries")).first()[0] or 0) // BLOCK_ENTRIES) + 1
    dealt = pairs.select("a", "b", F.pmod(F.xxhash64("a", "b"), F.lit(blocks)).alias("block"))
    needed = dealt.select("block", F.explode(F.array("a", "b")).alias("row")).distinct()
    rows = needed.join(incidence, "row").select(F.col("block").alias("part"), "row", "columns")
    return dealt.groupBy("block").cogroup(rows.groupBy("part")).applyInPandas(multiply_block, "a bigint, b bigint")


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_ngrams`` and ``component_id`` of every row of ``docs(doc_id, text)``.

    Documents link when they share at least 85% of their distinct runs of four
    words, A-Z read as a-z; a shorter text is one run.  ``component_id`` is the
    smallest id that links reach.  A null text, or one without words, has no
    n-grams and only itself.  Equal sets are one row of the matrix, so repeated
    rows are in one component.  A row without an id is in the component of an
    equal set that has one, or else in none (null).
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    digest = F.pandas_udf(_digests, "n bigint, row bigint")("text")
    digests = docs.select("doc_id", digest.alias("found")).select("doc_id", "found.*").checkpoint()
    open_rows = rows_with_partners(docs, digests).checkpoint()
    ids = open_rows.where("doc_id is not null").select("doc_id")
    # Few ids go to the texts; only many are worth shuffling the texts for.
    chosen = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    incidence = chosen.select(_columns(first_block_only=False)("text").alias("found")).select("found.*").checkpoint()
    meeting = meeting_columns(incidence).checkpoint()
    components = meeting.select("row", F.col("row").alias("component")).distinct()
    for turn in range(MERGING_ROUNDS + 1):
        placed = meeting.join(components, "row")
        pairs = few_partners_each(placed, turn) if turn < MERGING_ROUNDS else all_pairs_apart(placed)
        links = linked_pairs(pairs, incidence)
        merged = connected_components(links.union(components.select("row", "component")))
        components = (
            meeting.select("row").distinct().join(merged, F.col("row") == F.col("node"), "left")
            .select("row", F.coalesce("component", "row").alias("component")).checkpoint()
        )
    named = digests.where("n > 0").join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        named.join(smallest, "component")
        .select("doc_id", F.col("n").alias("n_ngrams"), "component_id")
        .union(digests.where("n = 0").select("doc_id", "n", "doc_id"))
    )
