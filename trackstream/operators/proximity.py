"""Close approaches between different tracks at the same event second.

Pairing every two fixes of one second would emit all pairs of a busy second.
Instead each fix gets a cell of a 3-D grid over the unit sphere whose edge
is a few times the chord of the distance limit: two fixes within the limit differ by at
most one cell along each axis, and then both are near the border between them.
One side of the self-join keeps its own cell, the other is copied to its own cell and to
those of the 13 neighbours "ahead" of it (first non-zero offset positive) that
begin within the limit; any two neighbouring cells then meet
exactly once, in one orientation or the other, and the equi-join on
``(timestamp, cell)`` pairs only fixes of nearby cells.  Every pair within
the limit is found; no candidate is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.functions.geo import EARTH_RADIUS_KM, chord_for_distance, haversine_km, unit_vector

NEIGHBOUR_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
# The own cell and the 13 offsets whose first non-zero component is positive.
FORWARD_OFFSETS = [o for o in NEIGHBOUR_OFFSETS if o == (0, 0, 0) or next(c for c in o if c != 0) > 0]

# Edge of a cell in chords of the limit.  Wider cells need fewer copies and bring more pairs together.
CELL_CHORDS = 4


def _reaches(place: Column, step: Column) -> Column:
    """Whether the next cell one ``step`` along an axis begins within a chord of ``place``, given in cells."""
    inside = place - F.floor(place)
    near = (1.0 + 1e-6) / CELL_CHORDS
    return (step == 0) | ((step == 1) & (1 - inside <= near)) | ((step == -1) & (inside <= near))


def close_approaches(fixes: DataFrame, limit_km: float = 50.0, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs of different tracks within ``limit_km`` at one timestamp.

    Output: ``track_a < track_b, timestamp, min_distance_km`` (rounded half
    to even to 2 decimals).  Only seconds reported by two or more tracks can
    pair, so those are found first with a partial aggregate and the rest is
    dropped before the grid copies.
    """
    located = (
        fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("track_id", "seq", "timestamp", "latitude", "longitude")
        .dropDuplicates(["track_id", "seq"])
    )
    # Two or more tracks report in a second exactly when its smallest and
    # largest track differ: one partial aggregate, no distinct count.
    shared = (
        located.groupBy("timestamp")
        .agg(F.min("track_id").alias("_lo"), F.max("track_id").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("timestamp")
    )
    candidates = located.join(shared, "timestamp", "left_semi")
    edge = chord_for_distance(limit_km, radius_km) * (1.0 + 1e-9) * CELL_CHORDS
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    cells = candidates.withColumns(
        {
            "_cx": F.floor(x / F.lit(edge)).cast("long"),
            "_cy": F.floor(y / F.lit(edge)).cast("long"),
            "_cz": F.floor(z / F.lit(edge)).cast("long"),
            "_at": F.array(x / F.lit(edge), y / F.lit(edge), z / F.lit(edge)),
        }
    )
    a = cells.select(
        F.col("track_id").alias("track_a"), "timestamp",
        F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
        "_cx", "_cy", "_cz",
    )
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in FORWARD_OFFSETS])
    b = cells.select(
        F.col("track_id").alias("track_b"), "timestamp",
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
        F.explode(offsets).alias("_o"), "_at", "_cx", "_cy", "_cz",
    ).where(
        _reaches(F.col("_at")[0], F.col("_o")[0])
        & _reaches(F.col("_at")[1], F.col("_o")[1])
        & _reaches(F.col("_at")[2], F.col("_o")[2])
    ).select(
        "track_b", "timestamp", "lat_b", "lon_b",
        (F.col("_cx") + F.col("_o")[0]).alias("_cx"),
        (F.col("_cy") + F.col("_o")[1]).alias("_cy"),
        (F.col("_cz") + F.col("_o")[2]).alias("_cz"),
    )
    pairs = a.join(b, ["timestamp", "_cx", "_cy", "_cz"]).where(F.col("track_a") != F.col("track_b"))
    # Measure from the smaller track to the larger one, whichever side found the pair.
    first = F.col("track_a") < F.col("track_b")
    dist = haversine_km(
        F.when(first, F.col("lat_a")).otherwise(F.col("lat_b")),
        F.when(first, F.col("lon_a")).otherwise(F.col("lon_b")),
        F.when(first, F.col("lat_b")).otherwise(F.col("lat_a")),
        F.when(first, F.col("lon_b")).otherwise(F.col("lon_a")),
        radius_km,
    )
    near = pairs.select(
        F.least("track_a", "track_b").alias("track_a"),
        F.greatest("track_a", "track_b").alias("track_b"),
        "timestamp",
        dist.alias("_d"),
    ).where(F.col("_d") <= F.lit(float(limit_km)))
    return near.groupBy("track_a", "track_b", "timestamp").agg(
        F.bround(F.min("_d"), 2).alias("min_distance_km")
    )
