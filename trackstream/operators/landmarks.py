"""Distances between fixes and a table of reference points.

For the nearest landmark a fix is compared only with those that can be nearest
somewhere in its part of the map; a large landmark table goes through an exact grid join.
Reports on every pair join over a salt: each landmark is copied to all salts
and each row takes one, so Spark picks the join by size and no key is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackstream.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from trackstream.operators.proximity import NEIGHBOUR_OFFSETS
from trackstream.operators.sequence import DEFAULT_BLOCK_ROWS
from trackstream.session import ensure_checkpoint_dir

MAX_LANDMARKS = 4096
CELL_DEGREES = 2
SALTS = 64


def with_every_landmark(rows: DataFrame, landmarks: DataFrame, *key: str) -> DataFrame:
    """Each row with each landmark as ``_l``; rows are dealt over the salts by a hash of ``key``."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    marks = landmarks.select(F.struct("landmark_id", "latitude", "longitude").alias("_l"), salts.alias("_salt"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(SALTS)).cast("int"))
    return salted.join(marks, "_salt").drop("_salt")


def landmark_array(landmarks: DataFrame, max_rows: int = MAX_LANDMARKS) -> Column:
    """The landmark table as an array literal of ``struct(landmark_id, latitude, longitude)``.

    The table is read once; a table larger than ``max_rows`` raises, since
    the array is copied into every task's plan.
    """
    rows = landmarks.select("landmark_id", "latitude", "longitude").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"landmark table holds more than {max_rows} rows; compare it with a spatial join")
    rows = sorted(rows, key=lambda r: r["landmark_id"])
    return F.array(
        *[
            F.struct(
                F.lit(int(r["landmark_id"])).cast("long").alias("landmark_id"),
                F.lit(float(r["latitude"])).alias("latitude"),
                F.lit(float(r["longitude"])).alias("longitude"),
            )
            for r in rows
        ]
    )


def _distances(lat: Column, lon: Column, marks: Column, radius_km: float) -> Column:
    return F.transform(
        marks,
        lambda m: F.struct(
            haversine_km(lat, lon, m["latitude"], m["longitude"], radius_km).alias("distance_km"),
            m["landmark_id"].alias("landmark_id"),
        ),
    )


def _map_cell(lat: Column, lon: Column) -> Column:
    """Number of a position's cell in a map of ``CELL_DEGREES``; null off the map and on its upper edges."""
    row, place = F.floor((lat + 90) / CELL_DEGREES), F.floor((lon + 180) / CELL_DEGREES)
    on_map = (lat >= -90) & (lat < 90) & (lon >= -180) & (lon < 180)
    return F.when(on_map, row * (360 // CELL_DEGREES) + place)


def nearest_candidates(spark: SparkSession, marks: Column, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each cell of the map, the landmarks that are nearest to some point in it: ``_cell, _marks``.

    No point of a cell is farther from its centre than half its height and half its
    width together.  So a landmark that is nearest somewhere is at most twice that farther
    from the centre than the centre's own nearest one.
    """
    rows, places = 180 // CELL_DEGREES, 360 // CELL_DEGREES
    cells = spark.range(rows * places).select(
        F.col("id").alias("_cell"),
        (F.floor(F.col("id") / places) * CELL_DEGREES - 90 + CELL_DEGREES / 2).alias("_lat"),
        (F.col("id") % places * CELL_DEGREES - 180 + CELL_DEGREES / 2).alias("_lon"),
        F.explode(marks).alias("_m"),
    )
    away = haversine_km("_lat", "_lon", F.col("_m.latitude"), F.col("_m.longitude"), radius_km)
    reach = 2 * radius_km * math.radians(CELL_DEGREES) * (1 + 1e-6)
    near = cells.withColumn("_away", away).withColumn("_least", F.min("_away").over(Window.partitionBy("_cell")))
    return near.where(F.col("_away") <= F.col("_least") + reach).groupBy("_cell").agg(F.collect_list("_m").alias("_marks"))


def nearest_landmark(
    fixes: DataFrame,
    landmarks: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    max_literal: int = MAX_LANDMARKS,
) -> DataFrame:
    """Nearest landmark of every distinct fix: ``track_id, seq, landmark_id, distance_km``.

    The smallest unrounded distance wins and ties go to the smaller
    ``landmark_id`` (the minimum of ``(distance, id)`` pairs); the distance is
    then rounded half to even to 2 decimals.  Both are null for a fix
    without coordinates.  With a landmark table of up to ``max_literal`` rows a fix is
    compared with the :func:`nearest_candidates` of its cell; a larger one goes through
    :func:`nearest_landmark_by_grid`.
    """
    distinct = fixes.select("track_id", "seq", "latitude", "longitude").dropDuplicates(["track_id", "seq"])
    if landmarks.limit(max_literal + 1).count() > max_literal:
        return nearest_landmark_by_grid(distinct, landmarks, radius_km)
    marks = landmark_array(landmarks, max_literal)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    candidates = nearest_candidates(fixes.sparkSession, marks, radius_km)
    placed = distinct.withColumn("_cell", _map_cell(F.col("latitude"), F.col("longitude")))
    near = F.coalesce("_marks", marks)
    best = F.array_min(_distances(F.col("latitude"), F.col("longitude"), near, radius_km))
    out = placed.join(F.broadcast(candidates), "_cell", "left").withColumn("_best", F.when(located, best))
    return out.select(
        "track_id",
        "seq",
        F.col("_best.landmark_id").alias("landmark_id"),
        F.bround(F.col("_best.distance_km"), 2).alias("distance_km"),
    )


def landmark_closest_approach(
    fixes: DataFrame,
    landmarks: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Closest distance each track came to each landmark, with the fix that reached it.

    Every located fix is measured against each landmark.  First only the least distance is
    kept for each landmark and block of a track, a number that needs no sorting.
    Then the minimum of ``(distance, seq, timestamp)`` is taken over the few fixes that reach
    it.  A block lies in one task, so what is shuffled besides the fixes themselves is about
    a row per block and landmark.  Ties go to the smallest ``seq``.
    """
    located = fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    block = F.floor(F.col("seq") / F.lit(DEFAULT_BLOCK_ROWS)).alias("_block")
    located = located.select("track_id", block, "seq", "timestamp", "latitude", "longitude")
    located = located.repartition("track_id", "_block")
    dist = haversine_km("latitude", "longitude", F.col("_l.latitude"), F.col("_l.longitude"), radius_km)
    per_mark = with_every_landmark(located, landmarks, "track_id", "seq")
    least = per_mark.groupBy("track_id", "_block", "_l.landmark_id", "_l.latitude", "_l.longitude").agg(F.min(dist).alias("least"))
    reached = least.groupBy("track_id", "_block").agg(
        F.collect_list(F.struct("landmark_id", "latitude", "longitude", "least")).alias("_marks")
    )
    # The slack covers processors that differ in the last bits of a distance.
    closest = located.join(reached, ["track_id", "_block"]).withColumn("_l", F.explode("_marks")).where(
        dist <= F.col("_l.least") * (1 + 1e-9) + 1e-6
    )
    best = closest.groupBy("track_id", F.col("_l.landmark_id").alias("landmark_id")).agg(
        F.min(F.struct(dist.alias("d"), F.col("seq").alias("s"), F.col("timestamp").alias("t"))).alias("_m")
    )
    return best.select(
        "track_id",
        "landmark_id",
        F.bround(F.col("_m.d"), 2).alias("min_distance_km"),
        F.col("_m.t").alias("at_timestamp"),
        F.col("_m.s").alias("at_seq"),
    )


def landmark_pair_distances(landmarks: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Distance between every ordered pair of landmarks, itself included: ``from_id, to_id, distance_km``."""
    pairs = with_every_landmark(landmarks.select("landmark_id", "latitude", "longitude"), landmarks, "landmark_id")
    return pairs.select(
        F.col("landmark_id").alias("from_id"),
        F.col("_l.landmark_id").alias("to_id"),
        haversine_km("latitude", "longitude", F.col("_l.latitude"), F.col("_l.longitude"), radius_km).alias("distance_km"),
    )


def _cells(df: DataFrame, lat: str, lon: str, edge: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns(
        {
            "_cx": F.floor(x / F.lit(edge)).cast("long"),
            "_cy": F.floor(y / F.lit(edge)).cast("long"),
            "_cz": F.floor(z / F.lit(edge)).cast("long"),
        }
    )


def nearest_landmark_by_grid(
    fixes: DataFrame,
    landmarks: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    landmarks_per_cell: float = 4.0,
) -> DataFrame:
    """Exact nearest landmark for a landmark table of any size, by a grid on the unit sphere.

    At each level the sphere is cut into cubes of edge ``c``; a fix is
    compared with the landmarks of its 27 neighbouring cubes, which hold
    every landmark within chord ``c`` of it.  When the best candidate lies
    within that chord it is the true nearest (ties included) and the fix is
    done; the others move to a level with cubes twice as large.  An edge of
    2 covers the whole sphere, so every located fix is resolved.  Each level
    is an equi-join on the cube, and the fixes still open are checkpointed
    so the plan does not grow from level to level.
    """
    ensure_checkpoint_dir(fixes.sparkSession)
    n = max(1, landmarks.count())
    edge = min(2.0, math.sqrt(4.0 * math.pi * landmarks_per_cell / n))
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in NEIGHBOUR_OFFSETS])
    located = fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pending = located.select("track_id", "seq", "latitude", "longitude")
    done = []
    while True:
        marks = _cells(landmarks.select("landmark_id", F.col("latitude").alias("l_lat"),
                                        F.col("longitude").alias("l_lon")), "l_lat", "l_lon", edge)
        marks = marks.select("landmark_id", "l_lat", "l_lon", F.explode(offsets).alias("_o"), "_cx", "_cy", "_cz").select(
            "landmark_id", "l_lat", "l_lon",
            (F.col("_cx") + F.col("_o")[0]).alias("_cx"),
            (F.col("_cy") + F.col("_o")[1]).alias("_cy"),
            (F.col("_cz") + F.col("_o")[2]).alias("_cz"),
        )
        cand = _cells(pending, "latitude", "longitude", edge).join(marks, ["_cx", "_cy", "_cz"])
        dist = haversine_km("latitude", "longitude", "l_lat", "l_lon", radius_km)
        best = cand.groupBy("track_id", "seq").agg(
            F.min(F.struct(dist.alias("distance_km"), F.col("landmark_id"))).alias("_best")
        )
        reach_km = 2.0 * radius_km * math.asin(min(1.0, edge / 2.0))
        if edge >= 2.0:
            done.append(best)
            break
        resolved = best.where(F.col("_best.distance_km") <= F.lit(reach_km * (1.0 - 1e-9))).checkpoint(eager=True)
        done.append(resolved)
        pending = pending.join(resolved.select("track_id", "seq"), ["track_id", "seq"], "left_anti").checkpoint(
            eager=True
        )
        edge = min(2.0, edge * 2.0)
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return fixes.select("track_id", "seq").join(found, ["track_id", "seq"], "left").select(
        "track_id",
        "seq",
        F.col("_best.landmark_id").alias("landmark_id"),
        F.bround(F.col("_best.distance_km"), 2).alias("distance_km"),
    )
