"""Per-track reports built on the ordered context of each fix.

Every report reads distinct fixes (a repeated ``(track_id, seq)`` counts
once) in ``seq`` order and aggregates per track with partial aggregation, so
a hot track is combined map side before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackstream.functions.labels import orbit_phase_label
from trackstream.operators.sequence import BLOCK, DEFAULT_BLOCK_ROWS, distinct_in_blocks
from trackstream.operators.track import previous_fix


def track_summary(positions: DataFrame, runs: DataFrame) -> DataFrame:
    """Fixes, first and last timestamp, elapsed seconds and collection rate per track.

    ``elapsed_s = last - first + interval_s``: the run's poll interval closes
    the last step, so one fix gives one interval.  ``rate`` is fixes per
    second rounded half to even to 2 decimals, null when ``elapsed_s`` is
    null or not positive.  Runs are a small dimension joined after the
    aggregate, so only one row per track crosses the join.
    """
    per_track = (
        positions.select("track_id", "seq", "timestamp")
        .dropDuplicates(["track_id", "seq"])
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    joined = per_track.join(runs.select("track_id", "interval_s"), "track_id", "left")
    elapsed = F.col("last_timestamp") - F.col("first_timestamp") + F.col("interval_s").cast("long")
    return joined.select(
        "track_id",
        "fixes",
        "first_timestamp",
        "last_timestamp",
        elapsed.alias("elapsed_s"),
        F.when(elapsed > 0, F.bround(F.col("fixes") / elapsed, 2)).alias("rate"),
    )


def distance_travelled(positions: DataFrame, radius_km: float = EARTH_RADIUS_KM,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Steps with both fixes located, and the sum of their surface distances, per track."""
    paired = previous_fix(positions, block_rows)
    located = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull()
    )
    # Summed as decimals: the total does not depend on how rows are split
    # over tasks, which a floating-point sum would.
    dist = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude", radius_km)
    total = F.sum(F.when(located, dist.cast("decimal(38,18)")))
    return paired.groupBy("track_id").agg(
        F.count(F.when(located, F.lit(1))).alias("steps"),
        F.coalesce(total.cast("double"), F.lit(0.0)).alias("distance_km"),
    )


def equator_crossings(positions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Northward (previous < 0 <= current) and southward crossings between consecutive fixes."""
    paired = previous_fix(positions, block_rows)
    lat, prev = F.col("latitude"), F.col("prev_latitude")
    north = prev.isNotNull() & lat.isNotNull() & (prev < 0) & (lat >= 0)
    south = prev.isNotNull() & lat.isNotNull() & (prev >= 0) & (lat < 0)
    agg = paired.groupBy("track_id").agg(
        F.count(F.when(north, F.lit(1))).alias("northward"),
        F.count(F.when(south, F.lit(1))).alias("southward"),
    )
    return agg.withColumn("crossings", F.col("northward") + F.col("southward"))


def antimeridian_crossings(positions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Crossings of the 180th meridian: consecutive longitudes more than 180 degrees apart."""
    paired = previous_fix(positions, block_rows)
    lon, prev = F.col("longitude"), F.col("prev_longitude")
    crosses = prev.isNotNull() & lon.isNotNull() & (F.abs(lon - prev) > 180)
    agg = paired.groupBy("track_id").agg(
        F.count(F.when(crosses & (prev > 0) & (lon < 0), F.lit(1))).alias("eastward"),
        F.count(F.when(crosses & (prev < 0) & (lon > 0), F.lit(1))).alias("westward"),
    )
    return agg.withColumn("crossings", F.col("eastward") + F.col("westward"))


def time_step_anomalies(positions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Steps, zero and negative time steps, and fixes stamped before an earlier-arrived fix, per track."""
    paired = previous_fix(positions, block_rows, prior_max="timestamp")
    dt = F.col("dt")
    return paired.groupBy("track_id").agg(
        F.count(F.when(F.col("has_prev"), F.lit(1))).alias("steps"),
        F.count(F.when(dt == 0, F.lit(1))).alias("zero_steps"),
        F.count(F.when(dt < 0, F.lit(1))).alias("negative_steps"),
        F.count(F.when(F.col("timestamp") < F.col("_prior_max"), F.lit(1))).alias("out_of_order"),
    )


def track_gaps(positions: DataFrame, runs: DataFrame, factor: float = 3.0,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Steps longer than ``factor`` times the run's poll interval: ``track_id, seq, prev_seq, dt, interval_s``.

    Tracks missing from ``runs`` give no rows.  The runs table has one row
    per collector run; the join is a broadcast only when Spark's size
    estimate allows it.
    """
    paired = previous_fix(positions, block_rows)
    joined = paired.join(runs.select("track_id", "interval_s"), "track_id", "inner")
    return joined.where(F.col("dt") > F.lit(float(factor)) * F.col("interval_s")).select(
        "track_id", "seq", "prev_seq", "dt", "interval_s"
    )


def receipt_latency(positions: DataFrame) -> DataFrame:
    """Fixes, mean and largest seconds from event time to receipt, per track (microsecond precision)."""
    latency_us = F.try_subtract(F.unix_micros(F.col("received_at")), F.try_multiply(F.col("timestamp"), F.lit(1_000_000)))
    return (
        positions.select("track_id", "seq", "timestamp", "received_at")
        .dropDuplicates(["track_id", "seq"])
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            (F.avg(latency_us) / F.lit(1e6)).alias("avg_latency_s"),
            (F.max(latency_us) / F.lit(1e6)).alias("max_latency_s"),
        )
    )


def repeated_deliveries(positions: DataFrame) -> DataFrame:
    """All rows, distinct ``seq`` values and redeliveries per track.

    Distinct ``seq`` per track is counted by grouping on ``(track_id, seq)``
    first, which combines map side, then counting per track.
    """
    per_seq = positions.groupBy("track_id", "seq").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_seq.groupBy("track_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("fixes")
    )
    return agg.select("track_id", "rows", "fixes", (F.col("rows") - F.col("fixes")).alias("repeated"))


def orbit_phase_segments(positions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Maximal runs of seq-adjacent fixes of one track sharing one orbit phase.

    Runs are found inside blocks of ``seq`` in one ordered pass.  Only the
    first fix of a block, whose phase depends on the block before, and the
    runs beside it and at the block's end can reach over a border; these few
    rows are joined up along the track, and all other runs are segments as
    they are.  Output: ``track_id, first_seq, last_seq, orbit_phase, fixes,
    start_timestamp, end_timestamp``.
    """
    runs = _phase_runs(distinct_in_blocks(positions.select("track_id", "seq", "timestamp", "latitude"), block_rows))
    # Runs at borders, at most three for each block, are ordered along the track; all others stay with their block.
    inner_block = F.when((F.col("_run") > 1) & ~F.col("_closes_block"), F.col(BLOCK))
    placed = runs.withColumn("_inner_block", inner_block)
    along = Window.partitionBy("track_id", "_inner_block").orderBy("first_seq")
    phase = orbit_phase_label(
        F.lag("first_seq").over(along).isNotNull(), F.col("_end_latitude"), F.lag("_end_latitude").over(along)
    )
    phased = placed.withColumn("orbit_phase", F.coalesce("orbit_phase", phase))
    # Within a block a later run always differs from the one before it.
    before = F.lag("orbit_phase").over(along)
    opens = (F.col("_run") > 1) | before.isNull() | (before != F.col("orbit_phase"))
    numbered = phased.withColumn("_opens", opens.cast("int")).withColumn("_segment", F.sum("_opens").over(along))
    return numbered.groupBy("track_id", "_inner_block", "_segment", "orbit_phase").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("fixes").alias("fixes"),
        F.min_by("start_timestamp", "first_seq").alias("start_timestamp"),
        F.max_by("end_timestamp", "first_seq").alias("end_timestamp"),
    ).select("track_id", "first_seq", "last_seq", "orbit_phase", "fixes", "start_timestamp", "end_timestamp")


def _phase_runs(blocked: DataFrame) -> DataFrame:
    """Runs of one phase inside each block; run 0 is the block's first fix alone, its phase still null."""
    in_block = Window.partitionBy("track_id", BLOCK).orderBy("seq")
    placed = blocked.select(
        "*",
        F.row_number().over(in_block).alias("_at"),
        F.lag("latitude", 1).over(in_block).alias("_lat_1"),
        F.lag("latitude", 2).over(in_block).alias("_lat_2"),
        F.lead("seq").over(in_block).isNull().alias("_last"),
    )
    known = F.lit(True)
    phase = F.when(F.col("_at") > 1, orbit_phase_label(known, F.col("latitude"), F.col("_lat_1")))
    changes = (F.col("_at") == 2) | (
        (F.col("_at") > 2) & (F.col("orbit_phase") != orbit_phase_label(known, F.col("_lat_1"), F.col("_lat_2")))
    )
    numbered = placed.withColumn("orbit_phase", phase).withColumn("_run", F.sum(changes.cast("int")).over(in_block))
    return numbered.groupBy("track_id", BLOCK, "_run", "orbit_phase").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("fixes"),
        F.min_by("timestamp", "seq").alias("start_timestamp"),
        F.max_by("timestamp", "seq").alias("end_timestamp"),
        F.max_by("latitude", "seq").alias("_end_latitude"),
        F.max("_last").alias("_closes_block"),
    )


def orbit_period(positions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Orbital period per track from successive northward equator crossings.

    A crossing's time is the timestamp of the fix at or north of the
    equator.  Differences between consecutive crossings (in ``seq`` order)
    are summarised by their lower median.  Crossings are one per orbit, so a
    track contributes about sixteen values a day to its group.
    """
    paired = previous_fix(positions.select("track_id", "seq", "timestamp", "latitude", "longitude"), block_rows)
    lat, prev = F.col("latitude"), F.col("prev_latitude")
    crossings = paired.where(prev.isNotNull() & lat.isNotNull() & (prev < 0) & (lat >= 0)).select(
        "track_id", "seq", "timestamp"
    )
    w = Window.partitionBy("track_id").orderBy("seq")
    diffs = crossings.withColumn("_diff", F.col("timestamp") - F.lag("timestamp").over(w))
    return diffs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("crossings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _diff)").cast("long").alias("period_s"),
    ).where(F.col("crossings") >= 2)


def run_coverage(runs: DataFrame, positions: DataFrame, payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """For each registered run: distinct position seqs, distinct polls and landed lines.

    The run id of a landed line is the decimal digits of ``raw/run-<id>/``
    at the start of its file name.  Each raw table is aggregated to one row
    per track before it meets the runs table.
    """
    pos = (positions.select("track_id", "seq").distinct().groupBy("track_id")
           .agg(F.count(F.lit(1)).alias("positions")))
    polls = (payloads.select("track_id", "seq").distinct().groupBy("track_id")
             .agg(F.count(F.lit(1)).alias("polls")))
    run_id = F.regexp_extract(F.col("file_name"), r"^raw/run-(\d+)/", 1)
    landed = (
        lines.select(run_id.alias("_run"))
        .where(F.col("_run") != "")
        .groupBy("_run")
        .agg(F.count(F.lit(1)).alias("landed_lines"))
    )
    out = (
        runs.select("track_id", "object_kind")
        .join(pos, "track_id", "left")
        .join(polls, "track_id", "left")
        .join(landed, F.col("track_id").cast("string") == F.col("_run"), "left")
    )
    return out.select(
        "track_id",
        "object_kind",
        F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
        F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        F.coalesce("landed_lines", F.lit(0)).cast("long").alias("landed_lines"),
    )


__all__ = [
    "antimeridian_crossings",
    "distance_travelled",
    "equator_crossings",
    "orbit_period",
    "orbit_phase_segments",
    "receipt_latency",
    "repeated_deliveries",
    "run_coverage",
    "time_step_anomalies",
    "track_gaps",
    "track_summary",
]
