"""Landing, exporting and compacting JSON fix files.

Files are written through Spark's commit protocol: a task writes to a
temporary place and its files are published when the job commits, so a
reader never sees half a file, and a lost executor's task is simply rerun.
Writes append; earlier files are never overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.session import session_settings

DEFAULT_RECORDS_PER_FILE = 1_000_000

#: For reading very many small files: thousands of them in a task instead of dozens, and listed by few tasks.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(64 << 10),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def raw_fix_records(fixes: DataFrame) -> DataFrame:
    """The eight raw fix fields in their declared order; missing ones are null."""
    cols = []
    for field in RAW_FIX_SCHEMA.fields:
        if field.name in fixes.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return fixes.select(*cols)


def land_fixes(fixes: DataFrame, folder: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Append fixes as eight-field JSON records, many per file, to ``folder``.

    A fix stream can read the folder.  Null fields are left out of the text
    and read back as null.  Never point this at a folder written by a
    streaming file sink: such a folder lists its files in ``_spark_metadata``
    and readers would ignore files added here.
    """
    (
        raw_fix_records(fixes)
        .write.mode("append")
        .option("maxRecordsPerFile", int(records_per_file))
        .json(folder)
    )


def export_processed_fixes(
    processed: DataFrame,
    folder: str,
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
) -> None:
    """Append processed fixes as JSON under one sub-folder per ``event_date``.

    Rows are gathered by date first, and Spark splits large dates and joins
    small ones by their size, so files are neither tiny nor written by one task.
    """
    (
        processed.hint("rebalance", "event_date")
        .write.mode("append")
        .option("maxRecordsPerFile", int(records_per_file))
        .partitionBy("event_date")
        .json(folder)
    )


def compact_landed_files(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    target_files: int | None = None,
    bytes_per_file: int = 128 << 20,
) -> None:
    """Rewrite the small files of ``source`` into few large files under ``target``.

    Each source file is read whole and written whole, its lines in order,
    so every record keeps its text.  The rewrite runs as a one-shot stream
    into a file sink: the sink publishes files only through its metadata
    log, so a reader of ``target`` sees whole committed files or none, and a
    rerun on the same ``checkpoint`` skips files already rewritten.  The
    source folder is only read.
    """
    with session_settings(spark, SMALL_FILE_SETTINGS):
        if target_files is None:
            total = (
                spark.read.format("binaryFile").load(source).select(F.sum("length")).first()[0] or 0
            )
            target_files = max(1, -(-int(total) // bytes_per_file))
        files = spark.readStream.format("text").option("wholetext", True).load(source)
        body = F.regexp_replace(F.col("value"), r"\n$", "")
        query = (
            files.repartition(int(target_files))
            .select(body.alias("value"))
            .writeStream.format("text")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(target)
        )
        query.awaitTermination()
