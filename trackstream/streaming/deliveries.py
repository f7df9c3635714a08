"""The streaming job over an archive of deliveries, many in each micro-batch.

A live stream takes one delivery after another, and its watermark decides which
rows come too late for their window.  Replaying months of deliveries like that
needs as many micro-batches.  Here each line carries the time its delivery landed:

1. one query logs the largest event time of every delivery;
2. from that log follows, for every delivery, the watermark that a live run
   would have had when the delivery came;
3. the statistics leave out the rows behind it.

So the statistics are those of a live run, however many deliveries a micro-batch holds.
Spark's own watermark still closes the windows.  It moves once for each micro-batch,
never ahead of that of the live run, so it drops no further row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstream.operators.processed import process_fixes
from trackstream.operators.sequence import distinct_in_blocks, with_sequence_context
from trackstream.session import session_settings
from trackstream.sources.fix_records import parse_fix_lines, read_archive_stream
from trackstream.streaming.monitoring import write_versions
from trackstream.streaming.pipeline import WATERMARK_DELAY, WINDOW_SIZE, FixAnalysis, start_outputs

AVAILABLE_NOW = {"availableNow": True}
DAY_MICROS = 86_400_000_000


def process_archive(lines: DataFrame) -> DataFrame:
    """Processed fixes of archived lines, with ``landed_at`` in front."""
    return process_fixes(parse_fix_lines(lines, keep=["landed_at"]))


def _latest_times(lines: DataFrame) -> DataFrame:
    """Largest event time of each delivery, null for one without any."""
    fixes = process_archive(lines).select("landed_at", "event_time")
    landed = lines.select("landed_at", F.lit(None).cast("timestamp").alias("event_time"))
    return fixes.union(landed).groupBy("landed_at").agg(F.max("event_time").alias("latest"))


def start_delivery_log(
    lines: DataFrame, folder: str, checkpoint_root: str, query_name: str = "deliveries", trigger: dict | None = None
) -> StreamingQuery:
    """Log the largest event time of every delivery, for :func:`delivery_watermarks`."""
    return write_versions(lines, folder, checkpoint_root, query_name, trigger=trigger, summarise=_latest_times)


def delivery_watermarks(spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every logged delivery with the event times seen until then.

    Output: ``delivery`` (from 1, by ``landed_at``), ``landed_at``, ``max_event_time`` so
    far, ``watermark`` after it, and ``late_limit``, the watermark that its own rows meet: a live
    stream drops rows by the watermark after the last delivery but one.  Deliveries are ordered
    within each day, and only the summaries of the days across days.
    """
    log = spark.read.schema("landed_at timestamp, latest timestamp").parquet(folder)
    # All deliveries are one sequence, ordered by the time they landed.
    order = log.select(F.lit(0).alias("track_id"), F.unix_micros("landed_at").alias("seq"), "landed_at", "latest")
    numbered = with_sequence_context(distinct_in_blocks(order, DAY_MICROS), [], position_name="delivery", prior_max="latest")
    placed = with_sequence_context(numbered.drop("_prev"), ["_prior_max"])
    reached = F.greatest("latest", "_prior_max")
    wait = F.expr(f"interval {delay}")
    return placed.select(
        "delivery", "landed_at", reached.alias("max_event_time"), (reached - wait).alias("watermark"),
        (F.col("_prev._prior_max") - wait).alias("late_limit"),
    )


def without_late_rows(processed: DataFrame, watermarks: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Fixes whose window was still open when their delivery came.

    The progress of a stream counts the others as ``late_rows`` of the observed metrics ``late``.
    """
    # A window has ended by the limit when it lies before the window that holds the limit.
    first_open = watermarks.select("landed_at", F.window("late_limit", size)["start"].alias("_open"))
    late = F.coalesce(F.col("event_time") < F.col("_open"), F.lit(False))
    marked = processed.join(first_open, "landed_at", "left").withColumn("_late", late)
    return marked.observe("late", F.count_if("_late").alias("late_rows")).where("not _late").drop("_late", "_open")


def run_archive_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_root: str | None = None,
    console: bool = True,
    max_files_per_trigger: int | None = None,
    more_to_come: bool = False,
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    name_prefix: str = "fix",
) -> FixAnalysis:
    """Run the whole job over the archive in ``input_path``, then stop.

    Outputs, checkpoints, restarts and ``more_to_come`` are those of
    :func:`trackstream.streaming.pipeline.run_fix_analysis`.  Add no files during a run.
    """
    checkpoints = checkpoint_root or f"{output_path.rstrip('/')}/_checkpoints"
    lines = read_archive_stream(spark, input_path, max_files_per_trigger)
    limits = log_watermarks(lines, checkpoints, f"{name_prefix}_deliveries", delay)
    processed = process_archive(lines)
    with session_settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come).lower()}):
        job = start_outputs(processed.drop("landed_at"), without_late_rows(processed, limits, size), output_path,
                            checkpoints, console, AVAILABLE_NOW, delay, size, name_prefix)
    job.await_termination()
    return job


def log_watermarks(lines: DataFrame, checkpoint_root: str, query_name: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Log all deliveries that are present; their :func:`delivery_watermarks`, kept as a table beside the log."""
    folder = f"{checkpoint_root.rstrip('/')}/{query_name}-log"
    log = start_delivery_log(lines, folder, checkpoint_root, query_name, AVAILABLE_NOW)
    log.awaitTermination()
    table = f"{checkpoint_root.rstrip('/')}/{query_name}-watermarks/{uuid.uuid4().hex}"
    found = delivery_watermarks(lines.sparkSession, folder, delay)
    found.write.parquet(table)
    return lines.sparkSession.read.schema(found.schema).parquet(table)
