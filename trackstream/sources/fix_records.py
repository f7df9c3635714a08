"""Landed fix records: one JSON object per line, read with the declared schema.

The schema is declared, never inferred, and fields match by name: a missing
field, or a value of the wrong JSON type, reads as null while the rest of the
record is kept, and unknown fields are ignored.  A line that is not one JSON
object (truncated, followed by other text, an array, or a fragment of a record
spread over several lines) reads as one all-null row.  Blank lines give no row.
Table lines, folders of files and file streams go through the same parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from trackstream.functions.evaluation import with_columns_once
from trackstream.functions.records import json_items, json_type, only_object
from trackstream.schemas import RAW_FIX_SCHEMA

# Text that an unquoted JSON value could have become.
NOT_QUOTED = r"(?s)^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)\z"
BLANK_LINE = r"^\s*$"


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(BLANK_LINE)


def parse_fix_lines(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, drop_malformed: bool = False
) -> DataFrame:
    """Parse a column of JSON text lines into the eight raw fix fields.

    ``keep`` names input columns carried in front of the parsed fields (for
    instance ``file_name``).  Blank lines are dropped, and with ``drop_malformed``
    those that aren't one JSON object.
    """
    keep = keep or []
    line = F.col(line_col)
    parsed = with_columns_once(lines.where(~is_blank(line)), {"_items": json_items(line, RAW_FIX_SCHEMA)})
    if drop_malformed:
        parsed = parsed.where(only_object(F.col("_items")).isNotNull())
    return parsed.select(*keep, *[_field_value(line, field).alias(field.name) for field in RAW_FIX_SCHEMA.fields])


def _field_value(line: Column, field: StructField) -> Column:
    """A field of the parsed record; null where the parser converted a value of another JSON type.

    Only text that looks like another JSON value, and numbers that may stem
    from a quoted name such as "NaN", need a look at the line itself.
    """
    value = only_object(F.col("_items"))[field.name]
    if field.dataType == StringType():
        other = value.rlike(NOT_QUOTED) & (json_type(line, field.name) != "STRING")
    elif field.dataType == DoubleType():
        other = (F.isnan(value) | (F.abs(value) == float("inf"))) & (json_type(line, field.name) == "STRING")
    else:
        return value
    return F.when(~F.coalesce(other, F.lit(False)), value)


def read_fix_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder of landed JSON fix files with the declared schema."""
    return parse_fix_lines(spark.read.text(path), "value")


def read_fix_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of landed JSON fix files: existing files first, then each new one.

    There is no cap per micro-batch unless ``max_files_per_trigger`` is given,
    so the first batch takes the whole backlog.  Input files are never deleted
    or moved: other queries may still need them.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return parse_fix_lines(reader.text(path), "value")


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of an archive of landed lines: Parquet files of ``landed_at, line``, many deliveries in each.

    Lines that share ``landed_at`` are one delivery.  They stand in one file, and later
    files hold later deliveries.
    """
    reader = spark.readStream.schema("landed_at timestamp, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
