"""Event-time window statistics of processed fixes.

Windows are tumbling, epoch aligned and half open, ``[start, start + size)``.
Rows with a null event time fall in no window, and empty windows give no row.
The aggregate is partial before the shuffle and final after it, so a hot key
never brings its raw rows to one task.  Means are exact: the 4-decimal values
are summed as whole numbers of 1e-4 units, unless a window holds NaN or a very
large value, which only floating point can carry.  Longitude is averaged plainly, so
179.9 and -179.9 average to 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.functions.rounding import exact_mean, exact_or_plain, exact_stddev_samp, scaled_units
from trackstream.schemas import STATISTICS_COLUMNS


def _units_aggs(col: str, prefix: str, squares: bool = False) -> list:
    k = scaled_units(F.col(col))
    aggs = [
        F.sum(k).alias(f"_{prefix}_s"),
        F.count(k).alias(f"_{prefix}_n"),
        F.count(col).alias(f"_{prefix}_all"),
        F.avg(col).alias(f"_{prefix}_avg"),
    ]
    if squares:
        aggs.append(F.stddev_samp(col).alias(f"_{prefix}_dev"))
        kd = k.cast("decimal(38,0)")
        aggs.append(F.sum(kd * kd).alias(f"_{prefix}_q"))
    return aggs


def _mean(prefix: str) -> Column:
    exact = exact_mean(f"_{prefix}_s", f"_{prefix}_n")
    return exact_or_plain(exact, f"_{prefix}_avg", f"_{prefix}_n", f"_{prefix}_all")


def window_statistics(
    processed: DataFrame,
    size: str = "1 minute",
    keys: list[str] | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Count, means, speed extremes and speed spread per window (and per ``keys``).

    Output: ``*keys, window_start, window_end, data_points, avg_latitude,
    avg_longitude, avg_velocity, max_velocity, min_velocity,
    velocity_stddev``.  ``data_points`` counts every row, nulls included; the
    other columns skip nulls and are null when no value is left.
    """
    keys = list(keys or [])
    grouped = processed.groupBy(F.window(F.col(time_col), size).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("data_points"),
        *_units_aggs("latitude", "lat"),
        *_units_aggs("longitude", "lon"),
        *_units_aggs("velocity_km_s", "vel", squares=True),
        F.max("velocity_km_s").alias("max_velocity"),
        F.min("velocity_km_s").alias("min_velocity"),
    )
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "data_points",
        _mean("lat").alias("avg_latitude"),
        _mean("lon").alias("avg_longitude"),
        _mean("vel").alias("avg_velocity"),
        "max_velocity",
        "min_velocity",
        exact_or_plain(exact_stddev_samp("_vel_s", "_vel_q", "_vel_n"), "_vel_dev", "_vel_n", "_vel_all").alias(
            "velocity_stddev"
        ),
    )


def window_counts(processed: DataFrame, size: str = "1 minute", keys: list[str] | None = None,
                  time_col: str = "event_time") -> DataFrame:
    """Rows per window (and per ``keys``): ``window_start, window_end, *keys, data_points``."""
    keys = list(keys or [])
    return processed.groupBy(F.window(F.col(time_col), size).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("data_points")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             *keys, "data_points")


__all__ = ["STATISTICS_COLUMNS", "window_counts", "window_statistics"]
