"""Decoding raw API response bodies held in a string column.

A position body looks like
``{"message": "success", "timestamp": T, "iss_position": {"latitude": L, "longitude": G}}``
with numbers bare or quoted, keys in any order and any white space.  Bodies
that cannot be decoded are dropped, never raised: one bad body must not fail
a large job.  Leaves are read as text (a number keeps its digits, a string
its content), validated with a pattern and cast with ``try_cast``, all
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.functions.evaluation import with_columns_once
from trackstream.functions.records import json_items, only_object
from trackstream.functions.timefmt import utc_text
from trackstream.schemas import CREW_BODY_SCHEMA, CREW_TYPES_SCHEMA, POSITION_BODY_SCHEMA

# A JSON number, or a string holding only one, with optional exponent.
NUMBER = r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An integral number: digits with an optional sign.
INTEGER = r"^-?\d+\z"

NOMINAL_ALTITUDE_KM = 408.0


def _number(text: Column) -> Column:
    """A number or numeric string, read as text, as a double; else null."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _integer(text: Column) -> Column:
    """An integer or integer string, read as text, as a bigint; else null."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def classify_position_payloads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Decode each position body and give it one status.

    Adds ``message``, ``timestamp`` (bigint), ``latitude``, ``longitude``
    (double) and ``status``: ``not_json`` when the body is not one JSON
    object, ``not_success`` when ``message`` is not exactly ``success``
    (absent included), ``bad_fields`` when a required field is missing,
    null, non-numeric or (for the timestamp) not integral, else
    ``accepted``.  The decoded columns are filled for every object body,
    whatever its message.  Each body is parsed once, however the result is
    filtered later.
    """
    parsed = with_columns_once(
        payloads,
        {"_items": json_items(F.col(body_col), POSITION_BODY_SCHEMA)},
    )
    parsed = with_columns_once(parsed, {"_rec": only_object(F.col("_items"))}).withColumn("_object", F.col("_rec").isNotNull())
    rec = F.col("_rec")
    decoded = parsed.select(
        *payloads.columns,
        "_object",
        F.when(F.col("_object"), rec["message"]).alias("message"),
        F.when(F.col("_object"), _integer(rec["timestamp"])).alias("timestamp"),
        F.when(F.col("_object"), _number(rec["iss_position"]["latitude"])).alias("latitude"),
        F.when(F.col("_object"), _number(rec["iss_position"]["longitude"])).alias("longitude"),
    )
    status = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("message").isNull() | (F.col("message") != F.lit("success")), F.lit("not_success"))
        .when(F.col("timestamp").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(),
              F.lit("bad_fields"))
        .otherwise(F.lit("accepted"))
    )
    return decoded.withColumn("status", status).drop("_object")


def decode_positions(payloads: DataFrame) -> DataFrame:
    """Flat typed rows of every decodable position body, whatever its message.

    Output: ``track_id, seq, received_at, message, timestamp, latitude,
    longitude``.  A body is decodable when it is one JSON object whose
    timestamp (integral) and coordinates are numbers or numeric strings.
    """
    c = classify_position_payloads(payloads)
    decodable = (
        F.col("status").isin("accepted", "not_success")
        & F.col("timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return c.where(decodable).select(
        "track_id", "seq", "received_at", "message", "timestamp", "latitude", "longitude"
    )


def keep_success(decoded: DataFrame) -> DataFrame:
    """Keep decoded payloads whose message is exactly ``success`` (case and spaces matter).

    Apply it before any previous-fix pairing: a failed poll must be invisible
    to the pairing, not break it.
    """
    return decoded.where(F.col("message") == F.lit("success"))


def stamp_ingest(accepted: DataFrame, received_col: str = "received_at", altitude_km: float = NOMINAL_ALTITUDE_KM) -> DataFrame:
    """Add ``fetch_time`` (receipt time as UTC text with microseconds) and the constant ``altitude_km``.

    The receipt time comes from the data, never from the current clock.
    """
    return accepted.withColumns(
        {"fetch_time": utc_text(F.col(received_col)), "altitude_km": F.lit(float(altitude_km))}
    )


def _element_text(text: Column, typed: Column) -> Column:
    """JSON text of a list element: the parser strips the quotes of strings and leaves other elements as written."""
    return F.when(F.schema_of_variant(typed) == "STRING", F.to_json(typed)).otherwise(text)


def decode_crew(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Accepted crew bodies: ``poll_id, fetch_time, number, people``.

    A body is accepted when it is one JSON object with message exactly
    ``success``, ``number`` an integer (bare or quoted) and ``people`` a JSON
    array.  ``number`` is kept as reported, even when it differs from the
    list length; each element of ``people`` stays JSON text, in order and
    with its keys in their order.
    """
    parsed = with_columns_once(
        payloads,
        {
            "_items": json_items(F.col(body_col), CREW_BODY_SCHEMA),
            "_typed": json_items(F.col(body_col), CREW_TYPES_SCHEMA),
        },
    )
    parsed = with_columns_once(parsed, {"_rec": only_object(F.col("_items"))}).withColumn("_object", F.col("_rec").isNotNull())
    rec = F.col("_rec")
    number = _integer(rec["number"])
    ok = F.col("_object") & (rec["message"] == F.lit("success")) & number.isNotNull() & rec["people"].isNotNull()
    return parsed.where(ok).select(
        "poll_id",
        utc_text(F.col("received_at")).alias("fetch_time"),
        number.alias("number"),
        F.zip_with(rec["people"], F.col("_typed")[0]["people"], _element_text).alias("people"),
    )
