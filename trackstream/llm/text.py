"""Column expressions over document texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def row_key(*columns: Column | str) -> Column:
    """128 bits that stand for the values of a row: equal rows have equal keys, others practically never do.

    Never null, so rows with null ids can still be joined by it.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def word_hashes(text: Column) -> Column:
    """One 64-bit hash for each word (run of non-blank characters), in order; empty for a blank text."""
    return F.transform(F.array_remove(F.split(text, r"\s+"), ""), lambda word: F.xxhash64(word))


def shingle_hashes(hashes: Column, width: int = SHINGLE_WORDS) -> Column:
    """One hash for each run of ``width`` words, given the word hashes.

    A text of fewer words is one shingle by itself; no words give no shingle.
    """
    runs = F.greatest(F.size(hashes) - (width - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(hashes, start + 1, runs).alias(f"w{start}") for start in range(width)])
    long_enough = F.transform(zipped, lambda run: F.xxhash64(run))
    return F.when(runs > 0, long_enough).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(
        F.array().cast("array<bigint>")
    )
