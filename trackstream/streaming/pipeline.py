"""The streaming job: landed fix files -> processed fixes, window statistics and a console monitor.

One source definition feeds three named queries, each with its own
checkpoint under ``<checkpoint_root>/<query name>``:

* ``processed``: every parsed line with event time, hemisphere labels and
  rounded measures, written as JSON under ``<output>/processed``; it has no
  watermark, so late rows are kept;
* ``statistics``: one-minute windows behind a 10-second watermark, each
  window written once, when the watermark passes its end, as JSON under
  ``<output>/statistics``;
* ``monitor`` (optional): the eight monitor columns on the console.

The queries start together and are awaited together: when one fails the
others are stopped and the failure is raised.  A restart on the same
checkpoints resumes from the saved offsets and state, so no output row is
lost or repeated; reprocessing from the start takes new checkpoint and
output folders and deletes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackstream.operators.processed import monitor_view, process_fixes
from trackstream.operators.statistics import window_statistics
from trackstream.session import session_settings
from trackstream.sources.fix_records import read_fix_stream
from trackstream.streaming.sinks import write_console, write_json_stream

WATERMARK_DELAY = "10 seconds"
WINDOW_SIZE = "1 minute"


def statistics_stream(processed: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE,
                      keys: list[str] | None = None) -> DataFrame:
    """Watermarked window statistics of a processed fix stream, for append output."""
    return window_statistics(processed.withWatermark("event_time", delay), size=size, keys=keys)


@dataclass
class FixAnalysis:
    """The running queries of one start of the job."""

    spark: SparkSession
    processed: StreamingQuery
    statistics: StreamingQuery
    monitor: StreamingQuery | None = None
    paths: dict = field(default_factory=dict)

    @property
    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.processed, self.statistics, self.monitor) if q is not None]

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()

    def await_termination(self, poll_seconds: float = 0.5) -> None:
        """Wait until every query has ended; the first failure stops the rest and is raised."""
        try:
            while any(q.isActive for q in self.queries):
                for q in self.queries:
                    q.awaitTermination(poll_seconds)
            for q in self.queries:
                if q.exception() is not None:
                    raise q.exception()
        except BaseException:
            self.stop()
            raise


def start_fix_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_root: str | None = None,
    console: bool = True,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    name_prefix: str = "fix",
) -> FixAnalysis:
    """Start the three queries over the JSON fix files of ``input_path``.

    ``checkpoint_root`` defaults to ``<output_path>/_checkpoints``, a folder
    readers of the outputs skip.  The state of the statistics query is
    partitioned by ``spark.sql.shuffle.partitions`` as set at its first
    start; the value is kept in the checkpoint.
    """
    processed = process_fixes(read_fix_stream(spark, input_path, max_files_per_trigger))
    return start_outputs(processed, processed, output_path, checkpoint_root, console, trigger, delay, size, name_prefix)


def start_outputs(
    processed: DataFrame,
    timely: DataFrame,
    output_path: str,
    checkpoint_root: str | None = None,
    console: bool = True,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
    size: str = WINDOW_SIZE,
    name_prefix: str = "fix",
) -> FixAnalysis:
    """Start the queries over a stream of processed fixes; the statistics read ``timely``."""
    spark = processed.sparkSession
    out = output_path.rstrip("/")
    checkpoints = checkpoint_root or f"{out}/_checkpoints"
    paths = {"processed": f"{out}/processed", "statistics": f"{out}/statistics", "checkpoints": checkpoints}
    started: list[StreamingQuery] = []
    try:
        started.append(write_json_stream(processed, paths["processed"], checkpoints, f"{name_prefix}_processed",
                                         trigger=trigger))
        started.append(write_json_stream(statistics_stream(timely, delay, size), paths["statistics"], checkpoints,
                                         f"{name_prefix}_statistics", trigger=trigger))
        if console:
            started.append(write_console(monitor_view(processed), f"{name_prefix}_monitor", checkpoints, trigger=trigger))
    except BaseException:
        for query in started:
            query.stop()
        raise
    return FixAnalysis(spark, *started, paths=paths)


def run_fix_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_root: str | None = None,
    console: bool = True,
    max_files_per_trigger: int | None = None,
    more_to_come: bool = False,
    **kwargs,
) -> FixAnalysis:
    """Process every file present in ``input_path`` (``availableNow``), then stop.

    Run it again on the same folders to pick up files landed since; give it
    new output and checkpoint folders to reprocess everything.

    A run ends by writing the windows that its last files closed.  That moves
    the limit for late rows one step ahead of where an uninterrupted run would
    have it.  With ``more_to_come`` this step is left to the next run, so that
    a job run in parts writes the same statistics as one run over everything.
    """
    with session_settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come).lower()}):
        job = start_fix_analysis(spark, input_path, output_path, checkpoint_root, console,
                                 trigger={"availableNow": True}, max_files_per_trigger=max_files_per_trigger,
                                 **kwargs)
    job.await_termination()
    return job
