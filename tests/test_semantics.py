"""Semantics kept on purpose: plain longitude means, surface distances, malformed lines."""

import datetime as dt
import math
import os
import time

from pyspark.sql import functions as F

from tests.conftest import positions_df
from trackstream.operators.landmarks import landmark_closest_approach, landmark_pair_distances, nearest_landmark
from trackstream.operators.processed import process_fixes
from trackstream.operators.statistics import window_statistics
from trackstream.operators.track import enrich_track
from trackstream.operators.validation import classify_fix_lines
from trackstream.sources.fix_records import parse_fix_lines, read_fix_files
from trackstream.streaming.pipeline import run_fix_analysis


def test_longitude_is_averaged_plainly_across_the_antimeridian(spark):
    rows = [(1, 1, 60, 0.0, 179.9), (1, 2, 61, 0.0, -179.9)]
    s = window_statistics(process_fixes(enrich_track(positions_df(spark, rows)))).first()
    assert s.avg_longitude == 0.0
    e = {r.seq: r.velocity_km_s for r in enrich_track(positions_df(spark, rows)).collect()}
    assert e[2] == 22.239


def test_radius_is_a_parameter(spark):
    rows = [(1, 1, 0, 0.0, 0.0), (1, 2, 10, 0.0, 1.0)]
    earth = {r.seq: r.velocity_km_s for r in enrich_track(positions_df(spark, rows)).collect()}
    orbit = {r.seq: r.velocity_km_s for r in enrich_track(positions_df(spark, rows), radius_km=6371.0 + 408.0).collect()}
    assert earth[2] == 11.1195 and orbit[2] > earth[2]


def test_malformed_line_is_processed_but_in_no_window(spark):
    # A truncated record, made up for the test.
    lines = spark.createDataFrame([('{"latitude": 1.0, "timestamp": 60}',), ('{"latitude": 2.0, "timest',)], "line string")
    processed = process_fixes(parse_fix_lines(lines))
    bad = processed.where(F.col("timestamp").isNull()).first()
    assert (bad.hemisphere_ns, bad.hemisphere_ew, bad.event_time) == ("South", "West", None)
    stats = window_statistics(processed).collect()
    assert [s.data_points for s in stats] == [1]


def test_stream_statistics_equal_batch_on_closed_windows(spark, tmp_dir, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/fix_lines.parquet").orderBy("landed_at", "file_name", "line_no")
    rows = [r.line for r in lines.collect()]
    inp = f"{tmp_dir}/in"
    os.makedirs(inp)
    with open(f"{inp}/all.json", "w") as f:
        f.write("\n".join(rows) + "\n")
    os.utime(f"{inp}/all.json", (time.time() - 10, time.time() - 10))
    job = run_fix_analysis(spark, inp, f"{tmp_dir}/out", console=False)
    stream = spark.read.json(job.paths["statistics"]).select(
        F.to_timestamp("window_start").alias("window_start"), "data_points", "avg_latitude", "avg_velocity",
        "velocity_stddev")
    processed = process_fixes(read_fix_files(spark, inp))
    watermark = processed.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=10)
    closed = window_statistics(processed).where(F.col("window_end") <= F.lit(watermark)).select(
        "window_start", "data_points", "avg_latitude", "avg_velocity", "velocity_stddev")
    # One micro-batch holds every line, so no row is late and every closed window is written.
    s = {tuple(r) for r in stream.collect()}
    b = {tuple(r) for r in closed.collect()}
    assert s == b and len(b) > 0


def test_dirty_values_neither_fail_a_job_nor_vanish(spark):
    # Records made up for the test: NaN, huge speeds, milliseconds and timestamps beyond any calendar.
    lines = [
        '{"latitude": NaN, "longitude": 1.0, "timestamp": 60, "velocity_km_s": 1e300}',
        '{"latitude": 1.0, "longitude": 2.0, "timestamp": 99999999999999999, "velocity_km_s": 7.0}',
        '{"latitude": 1.0, "longitude": 2.0, "timestamp": 1766320531000, "velocity_km_s": 7.0}',
        '{"latitude": 3.0, "longitude": 4.0, "timestamp": 61, "velocity_km_s": 5.0}',
        '{"latitude": 3.0, "longitude": 4.0, "timestamp": 121, "velocity_km_s": 8e14}',
        '{"latitude": 3.0, "longitude": 4.0, "timestamp": 122, "velocity_km_s": 0.0}',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    processed = process_fixes(parse_fix_lines(df))
    assert processed.where(F.col("event_time").isNull()).count() == 1
    stats = window_statistics(processed).orderBy("window_start").drop("window_start", "window_end").collect()
    assert [s.data_points for s in stats] == [2, 2, 1]
    assert math.isnan(stats[0].avg_latitude) and stats[0].avg_velocity == 5e299
    assert stats[1].avg_velocity == 4e14 and stats[1].velocity_stddev > 5e14


def test_lines_and_files_take_exactly_one_object(spark, tmp_dir):
    # Corrupted lines made up for the test.
    good = '{"latitude": 1.5, "timestamp": 60, "orbit_phase": "ASCENDING"}'
    lines = [good, f"[{good}]", f"{good} trailing", good + good, f"{good},{good}", good[:-4], "7"]
    typed = ['{"latitude": "NaN", "longitude": 2.0, "orbit_phase": 5}', '{"latitude": "1.5", "orbit_phase": "5"}']
    df = spark.createDataFrame([(s,) for s in [*lines, *typed]], "line string")
    df.write.text(f"{tmp_dir}/files")
    for rows in (parse_fix_lines(df).collect(), read_fix_files(spark, f"{tmp_dir}/files").collect()):
        assert sum(row.timestamp == 60 for row in rows) == 1
        assert sum(all(value is None for value in row) for row in rows) == 6
        assert {(row.latitude, row.longitude, row.orbit_phase) for row in rows} == {
            (1.5, None, "ASCENDING"), (None, None, None), (None, 2.0, None), (None, None, "5")}


def test_line_checks_look_at_top_level_keys_only(spark):
    # Records made up for the test.
    lines = ['{"latitude": 1.5, "extra": {"orbit_phase": 5, "timestamp": "x"}}', '{"latitude": "1"}', '{"latitude": 1} trailing']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    rows = {r.line_no: (r.line_status, r.six_field, r.bad_values) for r in classify_fix_lines(df).collect()}
    assert rows == {0: ("record", True, False), 1: ("record", True, True), 2: ("malformed", False, False)}


def test_landmark_reports_take_large_tables(spark):
    marks = spark.range(5000).select(
        F.col("id").alias("landmark_id"), (F.col("id") % 170 - 85.0).alias("latitude"), (F.col("id") % 359 - 179.0).alias("longitude"))
    fixes = positions_df(spark, [(1, 1, 60, 3.0, 4.0), (1, 2, 61, -40.0, 100.0), (1, 3, 62, None, 1.0)])
    closest = landmark_closest_approach(fixes, marks)
    assert closest.count() == 5000
    nearest = {r.seq: r.distance_km for r in nearest_landmark(fixes, marks).collect()}
    assert min(nearest[1], nearest[2]) == closest.agg(F.min("min_distance_km")).first()[0]
    assert landmark_pair_distances(marks.limit(5000)).where("from_id = 7").count() == 5000
