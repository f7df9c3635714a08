import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import compare
from tests.conftest import positions_df
from trackstream.functions.geo import haversine_km
from trackstream.operators.forecast import forecast_next_position
from trackstream.sources.tables import read_table


def test_great_circle_motion_is_extrapolated_exactly(spark):
    # A body moving along the equator and one along a meridian, 0.5 degree per step.
    rows = [(1, s, 100 + 10 * s, 0.0, 170.0 + 0.5 * s) for s in range(1, 20)]
    rows += [(2, s, 100 + 10 * s, -60.0 + 0.5 * s, 30.0) for s in range(1, 20)]
    got = {r.track_id: r for r in forecast_next_position(positions_df(spark, rows)).collect()}
    assert got[1].predicted_timestamp == 100 + 10 * 20
    assert math.isclose(got[1].predicted_latitude, 0.0, abs_tol=1e-9)
    assert math.isclose(got[1].predicted_longitude, -180.0, abs_tol=1e-6)
    assert math.isclose(got[2].predicted_latitude, -60.0 + 10.0, abs_tol=1e-9)
    assert math.isclose(got[2].predicted_longitude, 30.0, abs_tol=1e-9)


def test_held_out_fix_is_predicted_better_than_standing_still(spark):
    pos = read_table(spark, compare.data_dir("sf0.01"), "track_positions").dropDuplicates(["track_id", "seq"])
    last = F.row_number().over(Window.partitionBy("track_id").orderBy(F.desc("seq")))
    ranked = pos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn("_r", last)
    held = ranked.where("_r = 1").drop("_r")
    history = ranked.where("_r > 1").drop("_r")
    prev = history.groupBy("track_id").agg(F.max_by(F.struct("timestamp", "latitude", "longitude"), "seq").alias("p"))
    probe = held.join(prev, "track_id").where(F.col("timestamp") > F.col("p.timestamp"))
    fc = forecast_next_position(history)
    scored = probe.join(fc, "track_id").select(
        haversine_km("latitude", "longitude", "predicted_latitude", "predicted_longitude").alias("model"),
        haversine_km("latitude", "longitude", "p.latitude", "p.longitude").alias("naive"),
        (F.col("timestamp") - F.col("p.timestamp")).alias("gap"),
        "horizon_s",
    ).where(F.col("gap") == F.col("horizon_s"))
    stats = scored.agg(F.percentile_approx("model", 0.5).alias("m"), F.percentile_approx("naive", 0.5).alias("n"),
                       F.count("*").alias("k")).first()
    assert stats.k >= 5
    assert stats.m < 0.25 * stats.n


def test_backtest_scores_every_fix_with_two_located_predecessors(spark):
    from trackstream.operators.forecast import forecast_backtest

    # Constant motion along the equator, then one fix off course, and a gap in the coordinates.
    rows = [(1, s, 10 * s, 0.0, 0.5 * s) for s in range(1, 11)] + [(1, 11, 110, 1.0, 5.5), (1, 12, 120, None, 6.0)]
    r = forecast_backtest(positions_df(spark, rows)).first()
    assert r.scored == 9
    assert r.median_error_km < 1e-6
    assert r.median_baseline_km > 50


def test_backtest_beats_standing_still_on_real_tracks(spark):
    from trackstream.operators.forecast import forecast_backtest

    pos = read_table(spark, compare.data_dir("sf0.01"), "track_positions")
    rows = forecast_backtest(pos).collect()
    assert len(rows) > 10
    better = sum(r.median_error_km < r.median_baseline_km for r in rows)
    assert better >= 0.9 * len(rows)
