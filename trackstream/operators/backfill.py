"""Landed records of older runs brought up to the eight-field format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.geo import landmark_distance_km
from trackstream.functions.labels import orbit_phase_label
from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.sources.fix_records import parse_fix_lines

#: File numbers that are ordered together; a run of many files is spread over many tasks.
BLOCK_FILES = 1024
ORDER = ["_number", "file_name", "line_no"]


def with_latitude_before(records: DataFrame, block_files: int = BLOCK_FILES) -> DataFrame:
    """Add ``_before``: the latitude of the latest earlier record of the run that has one.

    Within a block of files the last latitude is carried from record to record;
    from block to block only the last one of each is.
    """
    in_block = Window.partitionBy("_run", "_block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    blocked = records.withColumn("_block", F.floor(F.col("_number") / block_files))
    last = F.max_by("latitude", F.when(F.col("latitude").isNotNull(), F.struct(*ORDER)))
    blocks = blocked.groupBy("_run", "_block").agg(last.alias("_last"))
    across = Window.partitionBy("_run").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        F.col("_run").alias("_of"), F.col("_block").alias("_at"), F.last("_last", ignorenulls=True).over(across).alias("_carried")
    )
    within = blocked.withColumn("_within", F.last("latitude", ignorenulls=True).over(in_block))
    same = within["_run"].eqNullSafe(carried["_of"]) & within["_block"].eqNullSafe(carried["_at"])
    return within.join(carried, same).withColumn("_before", F.coalesce("_within", "_carried"))


def complete_older_records(lines: DataFrame, block_files: int = BLOCK_FILES) -> DataFrame:
    """Records of ``lines(file_name, line_no, line)`` with distance and orbit phase filled in where they are null.

    Gives ``file_name``, ``line_no`` and the eight fields; filled fields never
    change, so completed records stay as they are.  Records of a run (the folder of the
    file) are ordered by the number at the end of the file name, then by name
    and line; rows that share file and line number are one.  A line repeated within its file takes the phase of its first copy.  Without the
    coordinates that it needs, a field stays null.  Blank and malformed lines give no row.
    """
    different = lines.dropDuplicates(["file_name", "line_no"])
    records = parse_fix_lines(different, keep=["file_name", "line_no", "line"], drop_malformed=True).withColumns(
        {
            "_run": F.regexp_extract("file_name", r"^(.*)/", 1),
            "_number": F.regexp_extract("file_name", r"(\d+)\.json$", 1).try_cast("bigint"),
        }
    )
    ordered = with_latitude_before(records, block_files)
    before = F.col("_before")
    phase = F.when(F.col("latitude").isNotNull(), orbit_phase_label(before.isNotNull(), F.col("latitude"), before))
    first_copy = Window.partitionBy("file_name", "line").orderBy("line_no")
    filled = {
        "distance_to_paris_km": F.coalesce("distance_to_paris_km", landmark_distance_km("latitude", "longitude")),
        "orbit_phase": F.coalesce("orbit_phase", F.first(phase).over(first_copy)),
    }
    return ordered.withColumns(filled).select("file_name", "line_no", *RAW_FIX_SCHEMA.names)
