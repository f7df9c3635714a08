"""Interleaving of sources at target weights by proportionate-fair scheduling.

Time is a row of slots that take one block of documents each.  A source with
``share`` of every ``period`` slots may place its k-th block (from 0) no
earlier than ``k * period / share`` and must have placed it before
``(k + 1) * period / share``.  The earliest deadline among the released blocks
goes first, so after any number of slots each source is within one block of
its target.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstream.llm.text import row_key, whole_text

BLOCK_DOCUMENTS = 16
#: Rows numbered together in one group; a source of any size is split into groups of about this many.
GROUP_ROWS = 2000


def slots_of_period(shares: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots (from 0) that each source takes in one period of ``sum(shares)`` slots.

    The pattern repeats exactly, since every source has its due share at the end of a period.
    """
    common = math.gcd(*shares.values()) if shares else 1
    left = {source: share // common for source, share in shares.items() if share > 0}
    period = sum(left.values())
    names = sorted(left, key=lambda source: (source is None, source or ""))
    waiting = [(0, rank, 0) for rank in range(len(names))]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slots: dict[str | None, list[int]] = {source: [] for source in names}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, rank, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // left[names[rank]]), rank, block))
        _, rank, block = heapq.heappop(ready)
        slots[names[rank]].append(slot)
        if block + 1 < left[names[rank]]:
            heapq.heappush(waiting, ((block + 1) * period // left[names[rank]], rank, block + 1))
    return slots


def flattened_shares(docs: DataFrame, power: float = 0.5, unit: int = 1000) -> dict[str | None, int]:
    """Target shares in which a source counts with its number of documents to ``power``.

    1 keeps the sources' sizes and 0 makes all alike.  The shares add up to
    about ``unit``; every source has at least one.
    """
    sizes = {row["source"]: row["count"] ** power for row in docs.groupBy("source").count().collect()}
    whole = sum(sizes.values())
    return {source: max(1, round(unit * size / whole)) for source, size in sizes.items()}


def mix_sources(
    docs: DataFrame, shares: Mapping[str | None, int], block_documents: int = BLOCK_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """``docs`` in the order of the mix, with ``mix_slot`` and ``mix_rank`` (place in the slot's block) added.

    A source's documents are shuffled by ``seed`` and cut into blocks of
    ``block_documents``.  Every row of a source with a share is returned once:
    when a source runs dry its slots stay empty and the others go on.  Rows of
    sources without a share, or with share 0, are left out.  A null source is a
    source of its own (key None).  Repeated rows are separate documents.
    """
    slots = slots_of_period(shares)
    period = sum(map(len, slots.values()))
    # At most ``period`` numbers in all, whatever the size of the table.
    pattern = docs.sparkSession.createDataFrame(list(slots.items()), "_source string, _slots array<int>")
    bits = max(0, math.ceil(math.log2(max(1, docs.count() / GROUP_ROWS))))
    place = row_key(F.lit(seed), "doc_id", whole_text("text"))
    group = F.shiftrightunsigned(F.col("_place.a"), 64 - bits) if bits else F.lit(0).cast("bigint")
    cell = F.struct(F.col("source").isNull().alias("none"), whole_text("source").alias("source"), group.alias("group"))
    placed = docs.withColumn("_place", place).withColumn("_cell", cell)
    earlier = Window.partitionBy("_cell.none", "_cell.source").orderBy("_cell.group")
    before = F.sum("count").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    groups = placed.groupBy("_cell").count().select("_cell", F.coalesce(before, F.lit(0)).alias("_before"))
    within = Window.partitionBy("_cell").orderBy("_place")
    numbered = placed.join(groups, "_cell").withColumn("_number", F.col("_before") + F.row_number().over(within) - 1)
    block, turn = F.floor(F.col("_number") / block_documents), F.size("_slots")
    slot = F.floor(block / turn) * period + F.get("_slots", (block % turn).cast("int"))
    return (
        numbered.join(F.broadcast(pattern), numbered.source.eqNullSafe(F.col("_source")))
        .select(
            *[numbered[name] for name in docs.columns],
            slot.alias("mix_slot"),
            (F.col("_number") % block_documents).cast("int").alias("mix_rank"),
        )
        .orderBy("mix_slot", "mix_rank")
    )
