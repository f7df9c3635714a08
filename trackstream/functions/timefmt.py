"""Rendering instants in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collector clock text: literal T, six fraction digits, no zone.
FETCH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _utc_wall(ts: Column) -> Column:
    # Shift the instant so that rendering it in the session zone shows UTC.
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_text(ts: Column, fmt: str = FETCH_TIME_FORMAT) -> Column:
    return F.date_format(_utc_wall(ts), fmt)


def utc_date(ts: Column) -> Column:
    return F.to_date(_utc_wall(ts))


# A timestamp is a 64-bit number of microseconds; these are its whole seconds.
MIN_EPOCH_SECONDS = -9223372036854
MAX_EPOCH_SECONDS = 9223372036854


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """The instant ``seconds`` after 1970-01-01 UTC; null when null or out of range."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
