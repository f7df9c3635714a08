"""Fleet-level summaries of enriched fixes: per object kind and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.rounding import exact_mean, exact_or_plain, scaled_units
from trackstream.functions.timefmt import epoch_seconds_to_instant, utc_date


def _with_kind(per_track: DataFrame, runs: DataFrame) -> DataFrame:
    # Fixes are aggregated per track before they meet the runs, a dimension
    # with one row per collector run; tracks without a run are left out.
    return per_track.join(runs.select("track_id", "object_kind"), "track_id", "inner")


def _mean_speed() -> Column:
    return exact_or_plain(exact_mean("_s", "_c"), F.col("_f") / F.when(F.col("_all") > 0, F.col("_all")), "_c", "_all")


def kind_window_statistics(enriched: DataFrame, runs: DataFrame, size: str = "1 hour") -> DataFrame:
    """Fixes, distinct tracks, mean and largest ground speed per object kind and window.

    The exact distinct count is the number of ``(kind, window, track)``
    groups, obtained by aggregating per track first; that first aggregate
    also carries the speed sums, so the raw fixes are read once.
    """
    fixes = enriched.withColumn("event_time", epoch_seconds_to_instant(F.col("timestamp")))
    k = scaled_units(F.col("velocity_km_s"))
    per_track = fixes.groupBy(F.window("event_time", size).alias("window"), "track_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(k).alias("_s"),
        F.count(k).alias("_c"),
        F.count("velocity_km_s").alias("_all"),
        F.sum("velocity_km_s").alias("_f"),
        F.max("velocity_km_s").alias("_m"),
    )
    agg = _with_kind(per_track, runs).groupBy("object_kind", "window").agg(
        F.sum("_n").alias("data_points"),
        F.count(F.lit(1)).alias("tracks"),
        F.sum("_s").alias("_s"),
        F.sum("_c").alias("_c"),
        F.sum("_all").alias("_all"),
        F.sum("_f").alias("_f"),
        F.max("_m").alias("max_velocity"),
    )
    return agg.select(
        "object_kind",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("data_points").cast("long").alias("data_points"),
        "tracks",
        _mean_speed().alias("avg_velocity"),
        "max_velocity",
    )


def speed_by_kind(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Tracks, fixes, exact mean and largest ground speed per object kind."""
    k = scaled_units(F.col("velocity_km_s"))
    per_track = enriched.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(k).alias("_s"), F.count(k).alias("_c"),
        F.count("velocity_km_s").alias("_all"), F.sum("velocity_km_s").alias("_f"), F.max("velocity_km_s").alias("_m"),
    )
    agg = _with_kind(per_track, runs).groupBy("object_kind").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("_n").cast("long").alias("fixes"),
        F.sum("_s").alias("_s"),
        F.sum("_c").alias("_c"),
        F.sum("_all").alias("_all"),
        F.sum("_f").alias("_f"),
        F.max("_m").alias("max_velocity"),
    )
    return agg.select("object_kind", "tracks", "fixes", _mean_speed().alias("avg_velocity"), "max_velocity")


def daily_activity(enriched: DataFrame) -> DataFrame:
    """Per UTC day of event time: active tracks, fixes and fixes per orbit phase."""
    day = utc_date(epoch_seconds_to_instant(F.col("timestamp")))
    per_track = enriched.groupBy(day.alias("day"), "track_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("orbit_phase") == "ASCENDING", 1)).alias("_a"),
        F.count(F.when(F.col("orbit_phase") == "DESCENDING", 1)).alias("_d"),
        F.count(F.when(F.col("orbit_phase") == "UNKNOWN", 1)).alias("_u"),
    )
    return per_track.groupBy("day").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("_n").cast("long").alias("fixes"),
        F.sum("_a").cast("long").alias("ascending"),
        F.sum("_d").cast("long").alias("descending"),
        F.sum("_u").cast("long").alias("unknown"),
    )


def coverage_gaps(positions: DataFrame, runs: DataFrame) -> DataFrame:
    """Stretches of whole minutes without a fix, per object kind: ``object_kind, gap_start, gap_end, minutes``.

    The span reaches from the earliest to the latest minute of all fixes, the
    same for every kind; a kind without fixes has one gap over all of it.
    Fixes are reduced to the minutes they fall in before anything is ordered,
    so the rows to sort grow with time and not with the number of fixes.
    """
    minute = F.floor(F.col("timestamp") / 60)
    span = positions.agg(F.min(minute).alias("low"), F.max(minute).alias("high")).where("low is not null")
    held = (
        positions.select("track_id", minute.alias("minute")).distinct()
        .join(runs.select("track_id", "object_kind"), "track_id")
        .select("object_kind", "minute")
        .distinct()
    )
    # One row: a minute before the span and one after it close the outer gaps.
    ends = runs.select("object_kind").distinct().join(F.broadcast(span)).select(
        "object_kind", F.explode(F.array(F.col("low") - 1, F.col("high") + 1)).alias("minute")
    )
    following = F.lead("minute").over(Window.partitionBy("object_kind").orderBy("minute"))
    return (
        held.union(ends)
        .withColumn("following", following)
        .where("following > minute + 1")
        .select(
            "object_kind",
            F.timestamp_seconds((F.col("minute") + 1) * 60).alias("gap_start"),
            F.timestamp_seconds(F.col("following") * 60).alias("gap_end"),
            (F.col("following") - F.col("minute") - 1).alias("minutes"),
        )
    )
