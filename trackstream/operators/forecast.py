"""Next-position forecast by dead reckoning along a great circle.

From a track's last two located fixes with a positive time step, the
forecast keeps the direction and the angular speed of that step and moves
the last fix on along the same great circle for one more step (or for a
given horizon).  It is the simplest physical model of a body in orbit or in
cruise over a few seconds, and it runs as column expressions after one
partial aggregate per track.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.functions.geo import DEG_TO_RAD, EARTH_RADIUS_KM, haversine_km, radians
from trackstream.operators.sequence import DEFAULT_BLOCK_ROWS, distinct_in_blocks, with_sequence_context
from trackstream.operators.track import previous_fix


def destination(lat, lon, bearing, angle):
    """Point reached from (lat, lon) in degrees along ``bearing`` (radians) over ``angle`` (radians)."""
    phi, lmb = radians(lat), radians(lon)
    phi2 = F.asin(F.sin(phi) * F.cos(angle) + F.cos(phi) * F.sin(angle) * F.cos(bearing))
    lmb2 = lmb + F.atan2(
        F.sin(bearing) * F.sin(angle) * F.cos(phi), F.cos(angle) - F.sin(phi) * F.sin(phi2)
    )
    lon2 = F.pmod(lmb2 / F.lit(DEG_TO_RAD) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return phi2 / F.lit(DEG_TO_RAD), lon2


def final_bearing(lat1, lon1, lat2, lon2):
    """Direction of travel (radians from north) on arrival at point 2 coming from point 1."""
    p1, p2 = radians(lat1), radians(lat2)
    d = radians(lon1) - radians(lon2)
    back = F.atan2(F.sin(d) * F.cos(p1), F.cos(p2) * F.sin(p1) - F.sin(p2) * F.cos(p1) * F.cos(d))
    return back + F.lit(math.pi)


def predict(prev_lat, prev_lon, lat, lon, dt, horizon, radius_km: float = EARTH_RADIUS_KM):
    """Position ``horizon`` seconds after (lat, lon), continuing the step from (prev_lat, prev_lon) taken in ``dt``."""
    dist = haversine_km(prev_lat, prev_lon, lat, lon, radius_km)
    angle = dist / F.lit(radius_km) * horizon / dt
    return destination(lat, lon, final_bearing(prev_lat, prev_lon, lat, lon), angle)


def forecast_next_position(
    positions: DataFrame,
    horizon_s: int | None = None,
    radius_km: float = EARTH_RADIUS_KM,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Forecast of each track's next position.

    Output: ``track_id, last_seq, last_timestamp, horizon_s,
    predicted_timestamp, predicted_latitude, predicted_longitude,
    speed_km_s``.  ``horizon_s`` defaults to the last step's duration.
    Tracks without two located fixes a positive time apart give no row.
    """
    paired = previous_fix(positions, block_rows)
    steps = paired.where(
        (F.col("dt") > 0)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull()
    )
    last = steps.groupBy("track_id").agg(
        F.max_by(
            F.struct("seq", "timestamp", "latitude", "longitude", "prev_latitude", "prev_longitude", "dt"),
            "seq",
        ).alias("_s")
    ).select("track_id", "_s.*")
    horizon = F.col("dt") if horizon_s is None else F.lit(int(horizon_s)).cast("long")
    dist = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude", radius_km)
    lat2, lon2 = predict(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"),
                         F.col("dt"), horizon, radius_km)
    return last.select(
        "track_id",
        F.col("seq").alias("last_seq"),
        F.col("timestamp").alias("last_timestamp"),
        horizon.alias("horizon_s"),
        (F.col("timestamp") + horizon).alias("predicted_timestamp"),
        lat2.alias("predicted_latitude"),
        lon2.alias("predicted_longitude"),
        (dist / F.col("dt")).alias("speed_km_s"),
    )


def forecast_backtest(
    positions: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Held-out accuracy of the forecast on each track's own history.

    Every fix whose two predecessors are located, with positive time steps,
    is predicted from those two alone and compared with where it was.  The
    baseline is standing still at the previous fix.  Output: ``track_id,
    scored, mean_error_km, median_error_km, median_baseline_km``.
    """
    blocked = distinct_in_blocks(positions.select("track_id", "seq", "timestamp", "latitude", "longitude"),
                                 block_rows)
    first = with_sequence_context(blocked, ["timestamp", "latitude", "longitude"])
    first = first.withColumns(
        {"p_ts": F.col("_prev.timestamp"), "p_lat": F.col("_prev.latitude"), "p_lon": F.col("_prev.longitude")}
    ).drop("_prev")
    second = with_sequence_context(first, ["p_ts", "p_lat", "p_lon"])
    scored = second.where(
        (F.col("timestamp") > F.col("p_ts"))
        & (F.col("p_ts") > F.col("_prev.p_ts"))
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()
        & F.col("_prev.p_lat").isNotNull() & F.col("_prev.p_lon").isNotNull()
    )
    lat2, lon2 = predict(F.col("_prev.p_lat"), F.col("_prev.p_lon"), F.col("p_lat"), F.col("p_lon"),
                         F.col("p_ts") - F.col("_prev.p_ts"), F.col("timestamp") - F.col("p_ts"), radius_km)
    errors = scored.select(
        "track_id",
        haversine_km(lat2, lon2, F.col("latitude"), F.col("longitude"), radius_km).alias("_err"),
        haversine_km("p_lat", "p_lon", "latitude", "longitude", radius_km).alias("_base"),
    )
    return errors.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("_err").alias("mean_error_km"),
        F.percentile_approx("_err", 0.5, accuracy).alias("median_error_km"),
        F.percentile_approx("_base", 0.5, accuracy).alias("median_baseline_km"),
    )
