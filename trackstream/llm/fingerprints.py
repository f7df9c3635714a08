"""Bottom-k document fingerprints.

A fingerprint is the ``k`` smallest distinct hashes of a text's five-word
shingles, in rising order.  Sketches of parts merge into the sketch of the
whole, and two sketches estimate how alike their texts are, how much of one
the other contains, and how many distinct shingles a text has.  A sketch of
fewer than ``k`` hashes holds them all, so its figures are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.evaluation import with_columns_once
from trackstream.llm.text import shingle_hashes, whole_text, word_hashes

SKETCH_SIZE = 128
#: Neighbouring documents are handled in groups of about this many rows, but in no more than so many groups.
GROUP_ROWS = 2000
MOST_GROUPS = 100_000


def sketch(shingles: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct hashes of an array of shingle hashes."""
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def with_sketch(df: DataFrame, text: str = "text", name: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with the sketch of its ``text`` column added; a null text counts as empty."""
    held = with_columns_once(df, {"_word_hashes": word_hashes(whole_text(text))})
    return held.withColumn(name, sketch(shingle_hashes(F.col("_word_hashes")), k)).drop("_word_hashes")


def merge_sketches(sketches: DataFrame, key: str, name: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch of all the texts that share ``key``.

    The smallest ranks are kept in each task before the shuffle, so a key
    that holds most of the rows still sends few of them.
    """
    hashes = sketches.select(key, F.explode(name).alias("_hash")).distinct()
    lowest = Window.partitionBy(key).orderBy("_hash")
    return (
        hashes.withColumn("_rank", F.row_number().over(lowest))
        .where(F.col("_rank") <= k)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("_hash")).alias(name))
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for a sketch of fewer than ``k`` hashes."""
    share = (F.get(a, F.lit(k - 1)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of shingles that two texts have in common (0 to 1); 1 for two texts without words.

    Up to the lower end of the two sketches both hold every hash of their
    text, so the hashes up to there are a fair sample of the union.
    """
    full = [F.when(F.size(side) >= k, F.get(side, F.lit(k - 1))) for side in (a, b)]
    end = F.coalesce(F.least(*full), F.lit(2**63 - 1))
    held = [F.size(F.filter(side, lambda value: value <= end)) for side in (a, b)]
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(common / (held[0] + held[1] - common))


def containment(a: Column, b: Column, alike: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1), given their resemblance."""
    both = alike * (distinct_shingles(a, k) + distinct_shingles(b, k)) / (1 + alike)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as one string of decimal numbers."""
    return F.array_join(a.cast("array<string>"), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``sketch``, and with the ``text`` and ``sketch`` of the next document in ``next``.

    The order is ascending ``doc_id``, then text, nulls first; the first row
    follows the last.  Rows are shuffled once, in groups of neighbouring ids,
    and a copy of each group's first row closes the group before.  Ids should
    be spread about evenly, as running numbers and hashes are: a dense cluster
    among sparse ids makes its group larger.
    """
    n, low, high = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    groups = min(MOST_GROUPS, n // GROUP_ROWS + 1)
    width = ((high or 0) - (low or 0)) / groups + 1
    group = F.floor((F.col("doc_id").cast("double") - (low or 0)) / width).cast("bigint")
    grouped = docs.select("doc_id", "text", F.coalesce(group, F.lit(-1)).alias("_group"), F.lit(False).alias("_copy"))
    # At most MOST_GROUPS rows, of three numbers each.
    order = Window.orderBy("_group")
    last = F.max("_group").over(Window.partitionBy())
    firsts = (
        grouped.groupBy("_group")
        .agg(F.min("doc_id").alias("_first"))
        .select("_group", "_first", F.coalesce(F.lag("_group").over(order), last).alias("_before"))
    )
    copies = grouped.join(
        F.broadcast(firsts.withColumnRenamed("_group", "_of")),
        (F.col("_group") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_first")),
    ).select("doc_id", "text", F.col("_before").alias("_group"), F.lit(True).alias("_copy"))
    together = with_sketch(grouped.union(copies).repartition("_group"))
    within = Window.partitionBy("_group").orderBy("_copy", "doc_id", "text")
    following = F.lead(F.struct("text", "sketch")).over(within)
    return together.withColumn("next", following).where("not _copy").drop("_group", "_copy")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document beside an edited copy of it and beside the next document.

    The edited copy ends in the opening of the next document (see
    :func:`with_next`) instead of its own last quarter of characters.  Returns
    ``doc_id``, ``text``, ``edited``, ``sketch``, ``edited_sketch`` and
    ``next_sketch`` for every row.  A null text counts as empty; repeated rows
    follow one another.
    """
    rows = with_next(docs.select("doc_id", whole_text("text").alias("text")))
    taken = "cast(floor(length(text) / 4) as int)"
    edited = F.expr(f"concat(left(text, length(text) - {taken}), left(next.text, {taken}))")
    compared = rows.select("doc_id", "text", edited.alias("edited"), "sketch", F.col("next.sketch").alias("next_sketch"))
    return with_sketch(compared, text="edited", name="edited_sketch")
