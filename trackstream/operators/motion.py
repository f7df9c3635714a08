"""Learned motion of each track, for its position at any later time.

A satellite moves along a circle that stands still among the stars while the
Earth turns under it; an aircraft or a vessel follows a circle on the Earth
itself, or keeps to one compass course.  So there are three candidates: a great
circle passed at a constant rate, in a frame that turns with the Earth or
doesn't, and a constant course at constant speed.  Each is fitted to a track's
whole history and the closest is kept.  An error of rounding in one fix is not
carried on for hours, as it is by dead reckoning.

Each track is fitted on at most ``2 * SAMPLES`` of its fixes, spread evenly
over its history, so a long track is no more work for a task than a short one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.geo import DEG_TO_RAD, haversine_km
from trackstream.session import ship_package

#: Parts of a history that each give one pair of neighbouring fixes to the fit.
SAMPLES = 256
#: The share of a track's fixes that is held out is one in so many.
HELD_OUT = 5
#: Seconds of a track that are ordered in one task.
BLOCK_SECONDS = 1 << 20
#: Turn of the Earth among the stars, and the fastest possible orbit, in radians a second.
EARTH_RATE = 2 * math.pi / 86_164.0905
FASTEST = 2 * math.pi / 5_000
#: Error of a direction between two fixes, in radians, from coordinates with four decimals.
FIX_ERROR = 3e-5
#: Rates whose fit is within this share of the best one can't be told apart.
AS_GOOD = 0.999

MOTION_SCHEMA = (
    "track_id long, epoch long, rate double, frame_rate double, "
    "ax double, ay double, az double, bx double, by double, bz double, "
    "latitude_0 double, longitude_0 double, north_rate double, east_rate double"
)
#: On a constant course the poles are never reached; latitudes stay this far from them, in radians.
POLE_MARGIN = 1e-6
#: Changes of latitude, in radians, below which a course counts as due east or west.
LEVEL = 1e-7


def fixes_by_time(positions: DataFrame) -> DataFrame:
    """Distinct located fixes with ``number`` (place in the track by time, from 1), ``total`` and ``before``.

    Equal times are ordered by ``seq``.  ``before`` is the fix before in the
    same block of time; the first of a block has none.
    """
    located = "latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)"
    known = positions.where("track_id is not null and timestamp is not null").where(located)
    fixes = known.select("track_id", "seq", "timestamp", "latitude", "longitude").dropDuplicates(["track_id", "seq"])
    blocked = fixes.withColumn("_block", F.floor(F.col("timestamp") / BLOCK_SECONDS))
    track = Window.partitionBy("track_id")
    earlier = track.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("track_id", "_block").count().select(
        "track_id", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"), F.sum("count").over(track).alias("total")
    )
    in_block = Window.partitionBy("track_id", "_block").orderBy("timestamp", "seq")
    placed = blocked.withColumns(
        {"_place": F.row_number().over(in_block), "before": F.lag(F.struct("timestamp", "latitude", "longitude")).over(in_block)}
    )
    return placed.join(blocks, ["track_id", "_block"]).withColumn("number", F.col("_earlier") + F.col("_place")).drop(
        "_block", "_earlier", "_place"
    )


def directions(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Unit vectors, one a row, of points given in radians."""
    return np.column_stack((np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)))


def best_rate(time: np.ndarray, phase: np.ndarray) -> float:
    """The constant rate at which ``phase`` (radians, known up to whole turns) grows with ``time``.

    Neighbouring fixes give a first value if no whole turn fits between them;
    otherwise every possible rate is tried.  Of rates that fit equally well,
    as they do for fixes at equal steps, the fastest is taken.
    """
    steps = np.diff(time)
    span, shortest = time[-1] - time[0], steps.min()
    if shortest * FASTEST < math.pi:
        near = steps <= 2 * shortest
        turned = np.angle(np.exp(1j * np.diff(phase)[near])) / steps[near]
        middle, reach = np.median(turned), min(max(FIX_ERROR / shortest, 2 / span), FASTEST)
    else:
        middle, reach = 0.0, FASTEST
    rates = middle + np.linspace(-reach, reach, 2 * math.ceil(2 * reach * span) + 1)
    fit = np.array([abs(np.exp(1j * (phase - rate * time)).mean()) for rate in rates])
    peaks = rates[fit >= 0.8 * fit.max()]
    refined = [refined_rate(time, phase, rate) for rate in peaks]
    best = max(score for score, _ in refined)
    return max((rate for score, rate in refined if score >= AS_GOOD * best), key=abs)


def refined_rate(time: np.ndarray, phase: np.ndarray, rate: float) -> tuple[float, float]:
    """``rate`` corrected by the trend of what it leaves unexplained, and how well it fits (1 is exact)."""
    centred = time - time.mean()
    for _ in range(4):
        left = np.exp(1j * (phase - rate * time))
        left = np.angle(left * np.conj(left.sum()))
        rate += (left @ centred) / (centred @ centred)
    return float(abs(np.exp(1j * (phase - rate * time)).mean())), float(rate)


def fit_course(time: np.ndarray, latitude: np.ndarray, longitude: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Start (time 0), northward and eastward rate of a constant course, and its median error, all in radians."""
    limit = math.pi / 2 - POLE_MARGIN
    north, start = np.polyfit(time, latitude, 1)
    start = min(max(start, -limit), limit)
    reached = np.clip(start + north * time, -limit, limit)
    level = np.abs(reached - start) < LEVEL
    # Longitude grows with the stretched latitude of a Mercator map, on which such a course is a straight line.
    stretched = np.arcsinh(np.tan(reached)) - math.asinh(math.tan(start))
    eastward = np.where(level, time / math.cos(start), stretched / (north or 1.0))
    east, start_longitude = np.polyfit(eastward, np.unwrap(longitude), 1)
    error = directions(reached, start_longitude + east * eastward) - directions(latitude, longitude)
    return (start, start_longitude, north, east), float(np.median(np.linalg.norm(error, axis=1)))


def fit_motion(fixes: pd.DataFrame) -> pd.DataFrame:
    """The motion of one track from a sample of its fixes; a track without two different times stands still."""
    fixes = fixes.drop_duplicates("timestamp").sort_values("timestamp")
    epoch = int(fixes["timestamp"].iloc[-1])
    time = (fixes["timestamp"] - epoch).to_numpy(float)
    latitude, longitude = np.radians(fixes["latitude"].to_numpy(float)), np.radians(fixes["longitude"].to_numpy(float))
    last = directions(latitude[-1:], longitude[-1:])[0]
    found, smallest = (0.0, 0.0, *last, 0.0, 0.0, 0.0), math.inf
    for frame_rate in (0.0, EARTH_RATE) if len(time) > 1 else ():
        points = directions(latitude, longitude + frame_rate * time)
        # The axis of the circle is the direction in which the points extend least.
        axis = np.linalg.eigh(points.T @ points)[1][:, 0]
        ahead = last - axis * (axis @ last)
        ahead /= np.linalg.norm(ahead)
        aside = np.cross(axis, ahead)
        phase = np.arctan2(points @ aside, points @ ahead)
        rate = best_rate(time, phase)
        start = np.angle(np.exp(1j * (phase - rate * time)).sum())
        a, b = math.cos(start) * ahead + math.sin(start) * aside, math.cos(start) * aside - math.sin(start) * ahead
        reached = np.outer(np.cos(rate * time), a) + np.outer(np.sin(rate * time), b)
        error = np.median(np.linalg.norm(reached - points, axis=1))
        if error < smallest:
            found, smallest = (rate, frame_rate, *a, *b), error
    course = (None,) * 4
    if len(time) > 1:
        fitted, error = fit_course(time, latitude, longitude)
        if error < smallest:
            course = fitted
    names = [column.split()[0] for column in MOTION_SCHEMA.split(", ")]
    return pd.DataFrame([(fixes["track_id"].iloc[0], epoch, *found, *course)], columns=names)


def learn_motion(history: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """One row of motion for each track in ``history``, which comes from :func:`fixes_by_time`.

    Save it as a table and pass it to :func:`predict_positions` for any time.
    """
    ship_package(history.sparkSession)
    step = F.col("timestamp") - F.col("before.timestamp")
    own = F.struct("timestamp", "latitude", "longitude")
    # In each part the two fixes that are closest in time, since they show the rate without whole turns between them.
    rank = F.struct(F.when(step > 0, 0).otherwise(1), step, "number")
    part = F.floor((F.col("number") - 1) * samples / F.col("total"))
    sampled = history.groupBy("track_id", part.alias("part")).agg(F.min_by(F.array("before", own), rank).alias("pair"))
    fixes = sampled.select("track_id", F.explode("pair").alias("fix")).where("fix is not null").select("track_id", "fix.*")
    return fixes.groupBy("track_id").applyInPandas(fit_motion, MOTION_SCHEMA)


def predict_positions(times: DataFrame, motion: DataFrame) -> DataFrame:
    """``times(track_id, timestamp, ...)`` with ``predicted_latitude`` and ``predicted_longitude`` added.

    Rows of tracks without a learned motion are left out.
    """
    joined = times.join(motion, "track_id")
    since = F.col("timestamp") - F.col("epoch")
    x, y, z = (F.cos(F.col("rate") * since) * F.col(f"a{axis}") + F.sin(F.col("rate") * since) * F.col(f"b{axis}") for axis in "xyz")
    limit = math.pi / 2 - POLE_MARGIN
    start, north = F.col("latitude_0"), F.col("north_rate")
    reached = F.greatest(F.least(start + north * since, F.lit(limit)), F.lit(-limit))
    stretched = (F.asinh(F.tan(reached)) - F.asinh(F.tan(start))) / F.nullif(north, F.lit(0.0))
    eastward = F.when(F.abs(reached - start) < LEVEL, since / F.cos(start)).otherwise(stretched)
    on_course = north.isNotNull()
    latitude = F.when(on_course, reached).otherwise(F.atan2(z, F.sqrt(x * x + y * y)))
    longitude = F.when(on_course, F.col("longitude_0") + F.col("east_rate") * eastward).otherwise(
        F.atan2(y, x) - F.col("frame_rate") * since
    ) / DEG_TO_RAD
    return joined.select(
        *[times[name] for name in times.columns],
        (latitude / DEG_TO_RAD).alias("predicted_latitude"),
        (F.pmod(longitude + 180, F.lit(360.0)) - 180).alias("predicted_longitude"),
    )


def recent_and_history(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last fifth of each track's fixes, rounded down, and those before."""
    kept = F.col("total") - F.floor(F.col("total") / HELD_OUT)
    return fixes.where(F.col("number") > kept), fixes.where(F.col("number") <= kept)


def prediction_errors(recent: DataFrame, motion: DataFrame) -> DataFrame:
    """Where each fix of ``recent`` was expected and how many km it was from there."""
    error = haversine_km("predicted_latitude", "predicted_longitude", "latitude", "longitude")
    return predict_positions(recent, motion).select(
        "track_id", "seq", "timestamp", "predicted_latitude", "predicted_longitude", error.alias("error_km")
    )
