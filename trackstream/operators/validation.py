"""Line and payload validation with quarantine of the rejects.

Landed lines are parsed into variants: ``try_parse_json`` gives null for
text that is not JSON, and the variant keeps each field's JSON type, so a
quoted number in a number field, or a number in a text field, can be told
from a valid value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackstream.functions.evaluation import with_columns_once
from trackstream.functions.records import json_items, json_type, only_object
from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.sources.fix_records import is_blank
from trackstream.sources.payloads import classify_position_payloads

NUMBER_FIELDS = ["latitude", "longitude", "altitude_km", "velocity_km_s", "distance_to_paris_km"]
INTEGER_FIELDS = ["timestamp"]
TEXT_FIELDS = ["fetch_time", "orbit_phase"]
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field_type(object_schema: Column, name: str, line: Column) -> Column:
    """Type of one top-level field within ``schema_of_variant`` of an object; null when absent.

    The schema text lists fields as ``name: TYPE``; a JSON null shows as
    ``VOID``.  Reading all field types from one schema string costs one
    traversal of the record instead of one per field.  Only records with
    nested objects, whose keys would look the same, are asked field by field.
    """
    t = F.regexp_extract(object_schema, rf"[<,] ?{name}: ([A-Z]+)", 1)
    nested = object_schema.rlike("(?s)^OBJECT<.*OBJECT<")
    return F.when(nested, F.regexp_extract(json_type(line, name), "^[A-Z]+", 0)).when(t != "", t)


def classify_fix_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_status`` (blank, malformed, record), ``six_field`` and ``bad_values`` to each line.

    A record is ``six_field`` when it has neither a ``distance_to_paris_km``
    nor an ``orbit_phase`` key.  It has ``bad_values`` when one of the eight
    schema fields is present but null or of the wrong JSON type; an integer
    suits a double field.
    """
    schema_text = F.schema_of_variant(F.try_parse_json(F.col(line_col)))
    # One field is enough to see whether the line is exactly one object.
    items = json_items(F.col(line_col), StructType([RAW_FIX_SCHEMA["timestamp"]]))
    parsed = with_columns_once(lines, {"_schema": schema_text, "_items": items})
    sch = F.col("_schema")
    is_object = F.coalesce(only_object(F.col("_items")).isNotNull(), F.lit(False))
    status = (
        F.when(is_blank(F.col(line_col)), F.lit("blank"))
        .when(~is_object, F.lit("malformed"))
        .otherwise(F.lit("record"))
    )
    checks = []
    for name in NUMBER_FIELDS:
        t = _field_type(sch, name, F.col(line_col))
        checks.append(t.isNotNull() & ~(t.isin(*INTEGER_TYPES) | t.isin("DECIMAL", "DOUBLE", "FLOAT")))
    for name in INTEGER_FIELDS:
        t = _field_type(sch, name, F.col(line_col))
        checks.append(t.isNotNull() & ~t.isin(*INTEGER_TYPES))
    for name in TEXT_FIELDS:
        t = _field_type(sch, name, F.col(line_col))
        checks.append(t.isNotNull() & (t != F.lit("STRING")))
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    record = status == "record"
    six = _field_type(sch, "distance_to_paris_km", F.col(line_col)).isNull() & _field_type(sch, "orbit_phase", F.col(line_col)).isNull()
    return parsed.select(
        *lines.columns,
        status.alias("line_status"),
        (record & six).alias("six_field"),
        (record & bad).alias("bad_values"),
    )


def fix_line_report(classified: DataFrame) -> DataFrame:
    """Per file: lines, blank, malformed, records, six-field records and records with bad values."""
    s = F.col("line_status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == "blank", 1)).alias("blank"),
        F.count(F.when(s == "malformed", 1)).alias("malformed"),
        F.count(F.when(s == "record", 1)).alias("records"),
        F.count(F.when(F.col("six_field"), 1)).alias("six_field"),
        F.count(F.when(F.col("bad_values"), 1)).alias("bad_values"),
    )


def payload_status(payloads: DataFrame) -> DataFrame:
    """Each distinct ``(track_id, seq)`` poll with its decoded fields and status.

    Bodies are read where they lie and blanked once accepted, so only the
    rejected ones travel to where repeats are removed.
    """
    classified = classify_position_payloads(payloads)
    kept = F.when(F.col("status") != "accepted", F.col("body"))
    return classified.withColumn("body", kept).dropDuplicates(["track_id", "seq"])


def payload_report(statuses: DataFrame) -> DataFrame:
    """Per track: polls and polls per status (accepted, not_success, bad_fields, not_json)."""
    s = F.col("status")
    return statuses.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(s == "accepted", 1)).alias("accepted"),
        F.count(F.when(s == "not_success", 1)).alias("not_success"),
        F.count(F.when(s == "bad_fields", 1)).alias("bad_fields"),
        F.count(F.when(s == "not_json", 1)).alias("not_json"),
    )


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows, with their status, to a Parquet quarantine table."""
    rejects.write.mode("append").parquet(path)


def write_outcomes(outcomes: DataFrame, path: str, status_col: str, text_col: str, accepted: str) -> None:
    """Write every classified row once, as Parquet partitioned by its status.

    The original text is kept only where the status is not ``accepted``, so
    the rejected partitions form the quarantine, while accepted rows stay
    narrow.  Reports then aggregate this table instead of parsing the input
    a second time.
    """
    kept = outcomes.withColumn(text_col, F.when(F.col(status_col) != F.lit(accepted), F.col(text_col)))
    kept.write.mode("append").partitionBy(status_col).parquet(path)
