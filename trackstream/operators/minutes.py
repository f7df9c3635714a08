"""Positions of all tracks on one clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.functions.evaluation import with_columns_once
from trackstream.functions.geo import DEG_TO_RAD, unit_vector
from trackstream.functions.timefmt import epoch_seconds_to_instant
from trackstream.operators.sequence import distinct_in_blocks, with_sequence_context

MAX_GAP_S = 300


def move_along_great_circle(steps: DataFrame, share: Column) -> DataFrame:
    """``steps`` with ``_latitude`` and ``_longitude``: the point at a ``share`` of the way from ``_prev`` to the row's own.

    Points on the circle are weighted sums of the two unit vectors, so neither the
    antimeridian nor a pole is special.  The angle comes from the chord, which is exact for near points.
    """
    ends = {f"_{end}{axis}": value for end, place in (("a", "_prev."), ("b", ""))
            for axis, value in zip("xyz", unit_vector(f"{place}latitude", f"{place}longitude"), strict=True)}
    found = with_columns_once(steps, {**ends, "_share": share})
    chord = F.sqrt(sum(F.pow(F.col(f"_b{axis}") - F.col(f"_a{axis}"), 2) for axis in "xyz"))
    found = with_columns_once(found, {"_angle": 2 * F.asin(F.least(chord / 2, F.lit(1.0)))})
    angle, share = F.col("_angle"), F.col("_share")
    weights = {
        "_from": F.when(angle == 0, 1 - share).otherwise(F.sin((1 - share) * angle) / F.sin(angle)),
        "_to": F.when(angle == 0, share).otherwise(F.sin(share * angle) / F.sin(angle)),
    }
    found = with_columns_once(found, weights)
    x, y, z = (F.col("_from") * F.col(f"_a{axis}") + F.col("_to") * F.col(f"_b{axis}") for axis in "xyz")
    return found.withColumns(
        {"_latitude": F.atan2(z, F.sqrt(x * x + y * y)) / DEG_TO_RAD, "_longitude": F.atan2(y, x) / DEG_TO_RAD}
    )


def minute_positions(positions: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """``track_id, minute, latitude, longitude, gap_s`` for each whole minute that a track's fixes reach.

    Fixes are ordered by ``timestamp``; of equal ones the smallest ``seq`` counts,
    and fixes without both coordinates don't.  At a fix its own position is
    given, with gap 0.  Between two fixes at most ``max_gap_s`` apart the track
    moves along the great circle at constant speed; ``gap_s`` is their distance in time.
    """
    known = positions.where("track_id is not null and timestamp is not null and latitude is not null and longitude is not null")
    place = F.struct("latitude", "longitude")
    fixes = known.groupBy("track_id", "timestamp").agg(F.min_by(place, F.struct("seq", place)).alias("at"))
    # The ordered context works on any rising number; here it is the time.
    timed = fixes.select("track_id", F.col("timestamp").alias("seq"), "at.latitude", "at.longitude")
    paired = with_sequence_context(distinct_in_blocks(timed), ["latitude", "longitude"])
    now, before = F.col("seq"), F.col("_prev.seq")
    gap = now - before
    own = F.when(now % 60 == 0, F.array(now))
    first = 60 * (F.floor(before / 60) + 1)
    last = 60 * (F.ceil(now / 60) - 1)
    between = F.when((gap <= max_gap_s) & (first <= last), F.sequence(first, last, F.lit(60).cast("bigint")))
    nothing = F.array().cast("array<bigint>")
    minutes = F.concat(F.coalesce(between, nothing), F.coalesce(own, nothing))
    reached = paired.select("track_id", now.alias("now"), "latitude", "longitude", "_prev", F.explode(minutes).alias("at"))
    at_fix = F.col("at") == F.col("now")
    share = (F.col("at") - F.col("_prev.seq")) / (F.col("now") - F.col("_prev.seq"))
    return move_along_great_circle(reached, share).select(
        "track_id",
        epoch_seconds_to_instant(F.col("at")).alias("minute"),
        F.when(at_fix, F.col("latitude")).otherwise(F.col("_latitude")).alias("latitude"),
        F.when(at_fix, F.col("longitude")).otherwise(F.col("_longitude")).alias("longitude"),
        F.when(at_fix, F.lit(0)).otherwise(F.col("now") - F.col("_prev.seq")).cast("bigint").alias("gap_s"),
    )
