import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import positions_df
from tests.golden import GOLDEN_TRACKS, GOLDEN_WINDOWS, SIX_FIELD_RECORD
from trackstream.operators.processed import process_fixes
from trackstream.operators.statistics import window_statistics
from trackstream.operators.track import enrich_track
from trackstream.sources.fix_records import parse_fix_lines


def _positions(spark):
    return positions_df(spark, [r[:5] for r in GOLDEN_TRACKS])


def test_enrichment_reproduces_published_speeds_distances_and_phases(spark):
    got = {(r.track_id, r.seq): r for r in enrich_track(_positions(spark)).collect()}
    assert len(got) == len(GOLDEN_TRACKS)
    for track, seq, _, _, _, speed, dist, phase in GOLDEN_TRACKS:
        row = got[(track, seq)]
        assert row.velocity_km_s == speed
        if dist is not None:
            assert row.distance_to_paris_km == dist
            assert row.orbit_phase == phase


def test_small_blocks_give_the_same_enrichment(spark):
    full = sorted(map(tuple, enrich_track(_positions(spark)).collect()))
    for block_rows in (1, 2, 3):
        assert sorted(map(tuple, enrich_track(_positions(spark), block_rows=block_rows).collect())) == full


def test_minute_statistics_reproduce_published_window(spark):
    stats = window_statistics(process_fixes(enrich_track(_positions(spark)))).collect()
    got = {r.window_start.strftime("%H:%M"): r for r in stats}
    assert len(got) == 4
    for start, n, lat, lon, vel, vmax, vmin, sd in GOLDEN_WINDOWS:
        r = got[start]
        assert (r.data_points, r.avg_latitude, r.avg_longitude, r.avg_velocity) == (n, lat, lon, vel)
        assert (r.max_velocity, r.min_velocity, r.velocity_stddev) == (vmax, vmin, sd)
        assert r.window_end - r.window_start == dt.timedelta(minutes=1)


def test_six_field_record_reads_with_two_nulls_and_processes(spark):
    lines = spark.createDataFrame([(SIX_FIELD_RECORD,)], "line string")
    row = process_fixes(parse_fix_lines(lines)).first()
    assert row.distance_to_paris_km is None and row.orbit_phase is None
    assert row.latitude == 47.6153 and row.fetch_time == "2025-12-21T13:35:30.588242"
    assert row.event_time == dt.datetime(2025, 12, 21, 12, 35, 31)
    assert (row.hemisphere_ns, row.hemisphere_ew) == ("North", "West")


def test_repartitioning_changes_no_statistic(spark):
    base = process_fixes(enrich_track(_positions(spark)))
    a = sorted(map(tuple, window_statistics(base).collect()))
    b = sorted(map(tuple, window_statistics(base.repartition(7, F.rand(3))).collect()))
    assert a == b
