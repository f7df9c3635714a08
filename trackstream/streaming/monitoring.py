"""What a running fix stream has seen: event times, late rows and counts by hemisphere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstream.operators.statistics import window_counts
from trackstream.streaming.pipeline import WATERMARK_DELAY, WINDOW_SIZE

VERSION = "version"


def write_versions(
    df: DataFrame,
    folder: str,
    checkpoint_root: str,
    query_name: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch, or its summary, as a Parquet table of its own: ``<folder>/version=<batch id>``.

    A batch that runs again after a failure replaces its own version only, and
    readers of earlier versions are not disturbed.
    """
    target = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = summarise(batch) if summarise else batch
        kept.write.mode("overwrite").parquet(f"{target}/{VERSION}={batch_id}")

    writer = (
        df.writeStream.foreachBatch(write)
        .queryName(query_name)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{query_name}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The table that the last micro-batch wrote."""
    versions = spark.read.parquet(folder)
    last = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == F.lit(last)).drop(VERSION)


def hemisphere_counts(processed: DataFrame) -> DataFrame:
    """Running number of fixes in each quarter of the globe, for complete output."""
    return processed.groupBy("hemisphere_ns", "hemisphere_ew").agg(F.count(F.lit(1)).alias("data_points"))


def start_event_time_log(
    processed: DataFrame, folder: str, checkpoint_root: str, query_name: str = "event_times", trigger: dict | None = None
) -> StreamingQuery:
    """Log the largest event time of every micro-batch, for :func:`watermarks`."""
    return write_versions(
        processed.select("event_time"), folder, checkpoint_root, query_name, trigger=trigger,
        summarise=lambda batch: batch.agg(F.max("event_time").alias("latest")),
    )


def watermarks(spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``batch`` (from 0), ``max_event_time`` so far and ``watermark`` after each logged micro-batch.

    Both times are null until a batch has an event time.  The log has one row
    for each micro-batch, so it is small enough to be ordered in one task.
    """
    so_far = F.max("latest").over(Window.orderBy(VERSION))
    log = spark.read.schema(f"latest timestamp, {VERSION} bigint").parquet(folder)
    return log.select(F.col(VERSION).alias("batch"), so_far.alias("max_event_time")).withColumn(
        "watermark", F.col("max_event_time") - F.expr(f"interval {delay}")
    )


def late_rows(processed: DataFrame, statistics: DataFrame, delay: str = WATERMARK_DELAY,
              size: str = WINDOW_SIZE) -> DataFrame:
    """Rows per window that the statistics left out as late: ``window_start, window_end, late_rows``.

    ``processed`` and ``statistics`` are the two outputs of one finished run.
    Every row is in the processed output.  A window that ends by the final
    watermark is closed, so what its written statistics don't count came late.
    """
    final = processed.agg(F.max("event_time") - F.expr(f"interval {delay}"))
    written = statistics.select("window_start", F.col("data_points").alias("_written"))
    missing = F.col("data_points") - F.coalesce("_written", F.lit(0))
    return (
        window_counts(processed, size)
        .where(F.col("window_end") <= final.scalar())
        .join(written, "window_start", "left")
        .select("window_start", "window_end", missing.alias("late_rows"))
        .where("late_rows > 0")
    )
