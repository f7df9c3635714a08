"""Approximate aggregates with mergeable sketches.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size sketch
per group that merges map side, so a group holding a third of all rows costs
no more memory in its final task than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.functions.timefmt import epoch_seconds_to_instant

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def speed_quantiles(enriched: DataFrame, size: str = "1 minute", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of ground speed per window."""
    speeds = enriched.where(F.col("velocity_km_s").isNotNull()).withColumn(
        "event_time", epoch_seconds_to_instant(F.col("timestamp"))
    )
    agg = speeds.groupBy(F.window("event_time", size).alias("window")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("velocity_km_s", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
    )


def distinct_tracks(positions: DataFrame, size: str = "1 hour", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct tracks per event-time window."""
    agg = positions.groupBy(F.window(epoch_seconds_to_instant(F.col("timestamp")), size).alias("window")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows", "tracks"
    )


def track_speed_median(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median ground speed per track."""
    return (
        enriched.where(F.col("velocity_km_s").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("velocity_km_s", 0.5, accuracy).alias("median"),
        )
    )
