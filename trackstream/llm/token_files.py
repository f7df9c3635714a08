"""Token counts of the documents in flat token files.

A flat file holds token ids of a fixed width end to end, each document closed
by a separator id, and has no index.  Files are cut into blocks that are
scanned independently.  Each block reports where its separators are; running
totals over the block summaries then give every document its number and the
start that lies in an earlier block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstream.session import ensure_checkpoint_dir, ship_package

BLOCK_BYTES = 8 << 20


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def count_document_tokens(
    spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``file``, ``document`` (from 0), ``start`` (token offset) and ``tokens`` of each document under ``path``.

    Ids are little-endian and unsigned.  Separators aren't counted.  Two in a
    row enclose a document of no tokens, tokens after the last one are a
    document of their own, and an empty file has none.  Bytes at the end that
    don't fill a token are ignored.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    per_block = max(1, block_bytes // token_bytes)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for block in blocks.itertuples(index=False):
                system, name = open_filesystem(block.file)
                with system.open_input_file(name) as source:
                    source.seek(block.first * token_bytes)
                    ids = np.frombuffer(source.read((block.stop - block.first) * token_bytes), f"<u{token_bytes}")
                ends = np.flatnonzero(ids == separator) + block.first
                yield pd.DataFrame({"file": [block.file], "first": [block.first], "all": [block.all], "ends": [ends]})

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("all"))
        .where("all > 0")
    )
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("all") - 1, F.lit(per_block).cast("bigint")))
    blocks = files.select("file", "all", first.alias("first"))
    blocks = blocks.withColumn("stop", F.least(F.col("first") + per_block, "all")).repartition("file", "first")
    scanned = blocks.mapInPandas(scan, "file string, first long, all long, ends array<long>").checkpoint()

    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    stitched = summary.select(
        "file",
        "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("opened"),
    )
    # The end of a file closes a document that has no separator.
    at_end = F.col("first") + per_block >= F.col("all")
    last = F.coalesce(F.array_max("ends"), "opened")
    closed = F.when(at_end & (last < F.col("all") - 1), F.array_append("ends", F.col("all"))).otherwise(F.col("ends"))
    opens = F.concat(F.array("opened"), F.col("closes"))
    return (
        scanned.join(stitched, ["file", "first"])
        .withColumn("closes", closed)
        .select("file", "before", F.posexplode(F.arrays_zip(F.slice(opens, 1, F.size("closes")).alias("open"), "closes")))
        .select(
            "file",
            (F.col("before") + F.col("pos")).alias("document"),
            (F.col("col.open") + 1).alias("start"),
            (F.col("col.closes") - F.col("col.open") - 1).alias("tokens"),
        )
    )
