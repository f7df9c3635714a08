"""Passes of tracks through circles around landmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.functions.geo import chord_for_distance, haversine_km, unit_vector

ALERT_RADIUS_KM = 500.0


def _cell(latitude: str, longitude: str, edge: float) -> list[Column]:
    """Cell of a point in a cubic grid over the unit sphere."""
    return [F.floor(axis / edge) for axis in unit_vector(latitude, longitude)]


def circle_entries(paired: DataFrame, landmarks: DataFrame, radius_km: float = ALERT_RADIUS_KM) -> DataFrame:
    """A row for each fix that is inside a landmark's circle while its previous fix was outside, or that has none.

    ``paired`` has ``prev_latitude`` and ``prev_longitude``.  A cell of the grid is
    as wide as a circle's radius, so a landmark is looked up only in its own cell and those
    around it, at the poles and the antimeridian as elsewhere.
    """
    edge = chord_for_distance(radius_km) * (1 + 1e-9) + 1e-9
    around = [F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)])).alias(name) for name in ("_dx", "_dy", "_dz")]
    places = landmarks.select("landmark_id", "name", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    for step in around:
        places = places.select("*", step)
    cell = _cell("_lat", "_lon", edge)
    places = places.withColumns({f"_c{axis}": cell[axis] + F.col(f"_d{'xyz'[axis]}") for axis in range(3)})
    own = _cell("latitude", "longitude", edge)
    fixes = paired.withColumns({f"_c{axis}": own[axis] for axis in range(3)})
    distance = haversine_km("_lat", "_lon", "latitude", "longitude")
    before = haversine_km("_lat", "_lon", "prev_latitude", "prev_longitude")
    entered = (distance <= radius_km) & F.coalesce(before > radius_km, F.lit(True))
    return fixes.join(places, [f"_c{axis}" for axis in range(3)]).where(entered).select(
        "track_id", "landmark_id", "name", "seq", "timestamp", F.bround(distance, 2).alias("distance_km")
    )
