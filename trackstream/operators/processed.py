"""Processed fixes: event time, hemisphere labels and rounded measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.functions.labels import hemisphere_ew, hemisphere_ns
from trackstream.functions.timefmt import epoch_seconds_to_instant
from trackstream.schemas import MONITOR_COLUMNS


def with_event_time(fixes: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """``event_time`` = the instant ``timestamp`` seconds after the epoch (null stays null)."""
    return fixes.withColumn("event_time", epoch_seconds_to_instant(F.col(ts_col)))


def process_fixes(raw: DataFrame) -> DataFrame:
    """Add ``event_time``, ``hemisphere_ns`` and ``hemisphere_ew`` and round the measures.

    One projection: the labels read the unrounded coordinates, while
    latitude, longitude and velocity_km_s are replaced in place by their
    values rounded half away from zero to 4 decimals.  No row is dropped;
    an all-null record is labelled ``South`` and ``West``.
    """
    return raw.withColumns(
        {
            "latitude": F.round(F.col("latitude"), 4),
            "longitude": F.round(F.col("longitude"), 4),
            "velocity_km_s": F.round(F.col("velocity_km_s"), 4),
            "event_time": epoch_seconds_to_instant(F.col("timestamp")),
            "hemisphere_ns": hemisphere_ns("latitude"),
            "hemisphere_ew": hemisphere_ew("longitude"),
        }
    )


def round_measures(raw: DataFrame) -> DataFrame:
    """Latitude, longitude and ground speed rounded half away from zero to 4 decimals, in place."""
    return raw.withColumns({c: F.round(F.col(c), 4) for c in ("latitude", "longitude", "velocity_km_s")})


def monitor_view(processed: DataFrame) -> DataFrame:
    """The eight columns an operator watches."""
    return processed.select(*MONITOR_COLUMNS)
