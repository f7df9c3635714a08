"""Named, checkpointed stream sinks.

A file sink records the batches it committed in ``<folder>/_spark_metadata``
and skips a batch id it has already seen.  A new checkpoint restarts batch
ids at 0, so pointing one at a folder that already holds results would
silently drop new rows; such a start is refused instead.  Each query keeps
its own checkpoint folder, named after the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class SinkInUseError(RuntimeError):
    """A fresh checkpoint was pointed at an output folder that already holds results."""


def _has_entries(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds anything but hidden files, on the file system its path names."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(folder) and any(
        not entry.getPath().getName().startswith(".") for entry in system.listStatus(folder)
    )


def check_sink_matches_checkpoint(spark, output_path: str, checkpoint: str) -> None:
    """Refuse a checkpoint without progress on an output folder that already has a sink log."""
    if _has_entries(spark, f"{output_path.rstrip('/')}/_spark_metadata") and not _has_entries(
        spark, f"{checkpoint.rstrip('/')}/offsets"
    ):
        raise SinkInUseError(
            f"{output_path} already holds stream results written under another checkpoint; "
            "use a new output folder or the checkpoint that wrote it"
        )


def write_json_stream(
    df: DataFrame,
    output_path: str,
    checkpoint_root: str,
    query_name: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "json",
) -> StreamingQuery:
    """Start a named file-sink query with checkpoint ``<checkpoint_root>/<query_name>``.

    Null fields are left out of the JSON text and read back as null.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for instance
    ``{"availableNow": True}``); the default processes new data as it comes.
    """
    checkpoint = f"{checkpoint_root.rstrip('/')}/{query_name}"
    check_sink_matches_checkpoint(df.sparkSession, output_path, checkpoint)
    writer = (
        df.writeStream.format(fmt)
        .queryName(query_name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(output_path)


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch in full, fetching one partition at a time."""
    print(f"Batch {batch_id}: " + " | ".join(batch.columns))
    for row in batch.toLocalIterator():
        print(" | ".join("null" if value is None else str(value) for value in row))


def write_console(
    df: DataFrame,
    query_name: str,
    checkpoint_root: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that prints all rows of each micro-batch, cells untruncated.

    It is a monitor for an operator's screen, not a sink for data.
    """
    writer = (
        df.writeStream.foreachBatch(print_batch)
        .queryName(query_name)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{query_name}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
