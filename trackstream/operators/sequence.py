"""Order-dependent context of each fix within its track, without one task per track.

A track is ordered by ``seq`` (arrival order).  Pairing a fix with its
predecessor is a ``lag`` over the track, but a window partitioned by track
alone sends a whole track to one task, and one station track can hold a large
share of all rows.  Instead every track is cut into blocks of ``seq`` ranges:

1. rows are hash-partitioned once by ``(track_id, block)`` and repeated
   deliveries of one ``(track_id, seq)`` are dropped inside those partitions;
2. ``lag``, ``row_number`` and running maxima run within each block;
3. a small per-block summary (last fix, row count, largest timestamp) is
   carried to the next non-empty block of the same track with one more window
   over the summary, whose size is rows / block size;
4. the carried values are joined back on ``(track_id, block)``, a join whose
   large side is already partitioned on that key.

The result is exact for any block size: a block boundary only decides where
the carried value comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
DEFAULT_BLOCK_ROWS = 1 << 16

KEY = "track_id"
ORDER = "seq"


def distinct_in_blocks(fixes: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the block column, hash-partition by ``(track_id, block)`` and drop repeated ``(track_id, seq)``.

    Rows equal in ``track_id`` and ``seq`` are copies of one fix, so any one
    of them stands for all.
    """
    blocked = fixes.where(F.col(KEY).isNotNull() & F.col(ORDER).isNotNull()).withColumn(
        BLOCK, F.floor(F.col(ORDER) / F.lit(int(block_rows))).cast("long")
    )
    return blocked.repartition(KEY, BLOCK).dropDuplicates([KEY, BLOCK, ORDER])


def with_sequence_context(
    blocked: DataFrame,
    carry: list[str],
    prev_name: str = "_prev",
    position_name: str | None = None,
    prior_max: str | None = None,
) -> DataFrame:
    """Add the previous fix, and optionally the position and prior maximum.

    ``blocked`` comes from :func:`distinct_in_blocks`.  ``prev_name`` is a
    struct of ``seq`` and the ``carry`` columns of the fix with the next
    smaller ``seq`` in the same track, null for a track's first fix.
    ``position_name`` is the 1-based place of the fix in its track.
    ``prior_max`` names a column whose largest value over all earlier fixes
    of the track is added as ``_prior_max`` (null for the first fix).
    """
    in_block = Window.partitionBy(KEY, BLOCK).orderBy(ORDER)
    prev_struct = F.struct(F.col(ORDER), *[F.col(c) for c in carry])
    cols = {"_prev_in_block": F.lag(prev_struct).over(in_block)}
    if position_name:
        cols["_pos_in_block"] = F.row_number().over(in_block)
    if prior_max:
        cols["_max_in_block"] = F.max(prior_max).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    ctx = blocked.withColumns(cols)

    # The last fix of the block, field by field: max_by keeps the aggregate
    # hash based, where max of a struct would need a sort.
    aggs = [F.max(ORDER).alias("_tail_seq")] + [F.max_by(c, ORDER).alias(f"_tail_{c}") for c in carry]
    if position_name:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    if prior_max:
        aggs.append(F.max(prior_max).alias("_block_max"))
    extras = (["_rows"] if position_name else []) + (["_block_max"] if prior_max else [])
    tail = F.struct(F.col("_tail_seq").alias(ORDER), *[F.col(f"_tail_{c}").alias(c) for c in carry])
    summary = blocked.groupBy(KEY, BLOCK).agg(*aggs).select(KEY, BLOCK, *extras, tail.alias("_tail"))
    across = Window.partitionBy(KEY).orderBy(BLOCK)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.lag("_tail").over(across).alias("_carry")]
    if position_name:
        carried.append(F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    if prior_max:
        carried.append(F.max("_block_max").over(before).alias("_carry_max"))
    carry_df = summary.select(KEY, BLOCK, *carried)

    joined = ctx.join(carry_df, [KEY, BLOCK], "left")
    out = {prev_name: F.coalesce(F.col("_prev_in_block"), F.col("_carry"))}
    drop = ["_prev_in_block", "_carry"]
    if position_name:
        out[position_name] = (F.col("_pos_in_block") + F.col("_offset")).cast("long")
        drop += ["_pos_in_block", "_offset"]
    if prior_max:
        out["_prior_max"] = F.greatest(F.col("_max_in_block"), F.col("_carry_max"))
        drop += ["_max_in_block", "_carry_max"]
    return joined.withColumns(out).drop(*drop)
