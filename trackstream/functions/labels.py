"""Text labels derived from coordinates and from consecutive fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCENDING, DESCENDING, UNKNOWN = "ASCENDING", "DESCENDING", "UNKNOWN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hemisphere_ns(lat) -> Column:
    """``North`` when latitude >= 0, else ``South``.

    A null latitude is ``South``; NaN compares above every number in Spark, so
    it is ``North``.  Apply it to the unrounded value.
    """
    return F.when(_col(lat) >= 0, F.lit("North")).otherwise(F.lit("South"))


def hemisphere_ew(lon) -> Column:
    """``East`` when longitude >= 0, else ``West``; null is ``West``, NaN ``East``."""
    return F.when(_col(lon) >= 0, F.lit("East")).otherwise(F.lit("West"))


def orbit_phase_label(has_previous, lat, prev_lat) -> Column:
    """``UNKNOWN`` without a previous fix, ``ASCENDING`` on a strict latitude rise, else ``DESCENDING``.

    Equal latitudes and a null on either side are ``DESCENDING``.
    """
    return (
        F.when(~_col(has_previous), F.lit(UNKNOWN))
        .when(_col(lat) > _col(prev_lat), F.lit(ASCENDING))
        .otherwise(F.lit(DESCENDING))
    )
