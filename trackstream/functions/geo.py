"""Great-circle geometry as Spark column expressions.

Everything stays a JVM expression inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for all surface distances.
EARTH_RADIUS_KM = 6371.0

# Default landmark: Paris, as (latitude, longitude) in degrees.
PARIS = (48.8566, 2.3522)

DEG_TO_RAD = math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def radians(c) -> Column:
    """Degrees to radians, as one multiplication by the constant pi / 180."""
    return _col(c) * F.lit(DEG_TO_RAD)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)`` and the distance
    is ``2 R atan2(sqrt(h), sqrt(1 - h))``.  ``h`` is clamped to at most 1, so
    rounding near antipodes gives pi R instead of NaN; a null stays null.
    Longitude differences need no wrapping: the sine of half the difference
    makes 179.9 and -179.9 neighbours.
    """
    phi1, phi2 = radians(lat1), radians(lat2)
    dphi = phi2 - phi1
    dlmb = radians(lon2) - radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def landmark_distance_km(
    lat,
    lon,
    landmark: tuple[float, float] = PARIS,
    decimals: int = 2,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Surface distance from each point to one fixed landmark, rounded half to even."""
    return F.bround(haversine_km(F.lit(landmark[0]), F.lit(landmark[1]), lat, lon, radius_km), decimals)


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lmb = radians(lat), radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_distance(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere between points ``distance_km`` apart."""
    angle = min(distance_km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)
