"""Benchmark passages in documents, found by exact pieces and verified by edit distance.

A passage that holds a benchmark item with at most ``k`` edits has at least
one of the item's ``k + 1`` pieces unchanged.  All pieces are looked for at
once, and around each hit the item is aligned with Myers's bit-parallel
algorithm, which keeps a column of the distance table in one integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.session import ship_package

#: Edits allowed for each character of an item.
ERROR_SHARE = 0.05
#: Benchmark items are looked for in blocks of about this many characters, which bounds the search tree of a task.
BLOCK_CHARS = 2_000_000
BLANKS = str.maketrans("\n\r\t\f\v ", "      ")


class Passage(NamedTuple):
    """An item found at ``[start, stop)`` of a text with ``edits`` edits."""

    start: int
    stop: int
    edits: int


def comparable(text: str) -> str:
    """The text in lower case with plain blanks, character for character."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(char.lower() if len(char.lower()) == 1 else char for char in text)
    return lower.translate(BLANKS)


def closest_end(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part stops."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    up, down, edits = full, 0, size
    best, stop = size, 0
    for at, char in enumerate(text, 1):
        match = places.get(char, 0)
        across = (((match & up) + up) ^ up) | match
        rise = down | (full & ~(across | up))
        fall = up & across
        if rise & top:
            edits += 1
        elif fall & top:
            edits -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        vertical = match | down
        up = fall | (full & ~(vertical | rise))
        down = rise & vertical
        if edits < best:
            best, stop = edits, at
    return best, stop


def align(item: str, text: str, around: int, budget: int) -> Passage | None:
    """The best match of ``item`` that starts within ``budget`` characters of ``around``, if within the budget."""
    if text.startswith(item, around) and around >= 0:
        return Passage(around, around + len(item), 0)
    low = max(0, around - budget)
    window = text[low : around + len(item) + budget]
    edits, stop = closest_end(item, window)
    if edits > budget:
        return None
    # Backwards from the end that was found, the same search gives the start.
    _, length = closest_end(item[::-1], window[:stop][::-1])
    return Passage(low + stop - length, low + stop, edits)


class ItemFinder:
    """Finds all benchmark items of a list in one pass over a text."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(item_id, comparable(text).strip()) for item_id, text in items]
        self.budgets = [int(len(text) * error_share) for _, text in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for index, ((_, text), budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            cuts = [len(text) * part // (budget + 1) for part in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if stop > start:
                    pieces.setdefault(text[start:stop], []).append((index, start))
        self.tree = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.tree.add_word(piece, (len(piece), uses))
        if pieces:
            self.tree.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, Passage]]:
        """The closest passage of each item that the text holds."""
        if not len(self.tree):
            return
        text = comparable(text)
        tried: set[tuple[int, int]] = set()
        best: dict[int, Passage] = {}
        for last, (length, uses) in self.tree.iter(text):
            for index, offset in uses:
                around = last + 1 - length - offset
                found = best.get(index)
                if (index, around) in tried or found and found.edits == 0:
                    continue
                tried.add((index, around))
                passage = align(self.items[index][1], text, around, self.budgets[index])
                if passage and (found is None or passage.edits < found.edits):
                    best[index] = passage
        for index, passage in best.items():
            yield self.items[index][0], passage


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of about ``block_chars`` characters; items without text are left out."""
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.where("trim(text) != ''").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def passages_column(text: Column, block: Broadcast, error_share: float) -> Column:
    """The passages of each whole text that hold an item of the block."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(block.value, error_share)
        for texts in batches:
            yield texts.map(lambda text: [(item, *passage) for item, passage in finder.find(text or "")]).astype(object)

    found = F.pandas_udf(search, "array<struct<item_id: bigint, start: int, stop: int, edits: int>>")
    # Spark would run a deterministic function a second time to filter out empty results early.
    return found.asNondeterministic()(text)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id``, ``item_id``, ``start``, ``stop`` and ``edits``.

    An item counts as held if some passage differs from it by at most
    ``error_share`` edits a character; case and the kind of blank don't matter.
    Of several such passages in one document the closest is given.  Null and
    empty texts hold nothing, and repeated rows are searched each for itself.
    The whole table is read once for each block of benchmark items.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], "doc_id long, item_id long, start int, stop int, edits int")
    for block in item_blocks(benchmark, block_chars):
        passages = passages_column(F.col("text"), spark.sparkContext.broadcast(block), error_share)
        found = found.union(docs.select("doc_id", passages.alias("passages")).select("doc_id", F.inline("passages")))
    return found
