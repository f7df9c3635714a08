from tests.conftest import positions_df
from trackstream.operators.processed import process_fixes
from trackstream.operators.statistics import window_statistics
from trackstream.operators.track import enrich_track, number_fixes, previous_fix


def _by_key(df):
    return {(r.track_id, r.seq): r for r in df.collect()}


def test_single_fix_track(spark):
    df = positions_df(spark, [(7, 1, 1000, 10.0, 20.0)])
    row = enrich_track(df).first()
    assert (row.velocity_km_s, row.orbit_phase) == (0.0, "UNKNOWN")
    assert row.distance_to_paris_km is not None
    stats = window_statistics(process_fixes(enrich_track(df))).first()
    assert stats.data_points == 1 and stats.velocity_stddev is None


def test_phase_rise_equal_and_non_positive_steps(spark):
    rows = [
        (1, 1, 100, 10.0, 0.0),
        (1, 2, 110, 10.5, 0.1),  # rises
        (1, 3, 120, 10.5, 0.2),  # equal latitude
        (1, 4, 120, 11.0, 0.3),  # dt = 0, rises
        (1, 5, 119, 10.0, 0.4),  # dt = -1, falls
    ]
    got = _by_key(enrich_track(positions_df(spark, rows)))
    assert [got[(1, s)].orbit_phase for s in range(1, 6)] == [
        "UNKNOWN", "ASCENDING", "DESCENDING", "ASCENDING", "DESCENDING"]
    assert got[(1, 4)].velocity_km_s == 0.0 and got[(1, 5)].velocity_km_s == 0.0
    assert got[(1, 2)].velocity_km_s > 0


def test_interleaved_tracks_never_pair(spark):
    rows = [(1, 1, 0, 0.0, 0.0), (2, 1, 1, 50.0, 50.0), (1, 2, 10, 0.0, 0.1), (2, 2, 11, 50.0, 50.1)]
    got = _by_key(previous_fix(positions_df(spark, rows)))
    assert got[(1, 2)].prev_latitude == 0.0 and got[(2, 2)].prev_latitude == 50.0
    assert got[(1, 1)].prev_seq is None and got[(2, 1)].dt is None


def test_previous_is_arrival_order_across_gaps_and_copies(spark):
    rows = [(3, 10, 500, 1.0, 1.0), (3, 2, 100, 2.0, 2.0), (3, 10, 500, 1.0, 1.0), (3, 7000, 400, None, 3.0)]
    for block in (1, 4, 1 << 16):
        got = _by_key(previous_fix(positions_df(spark, rows), block_rows=block))
        assert len(got) == 3
        assert got[(3, 10)].prev_seq == 2 and got[(3, 10)].dt == 400
        assert got[(3, 7000)].prev_seq == 10 and got[(3, 7000)].dt == -100


def test_null_coordinate_speed_is_null_only_for_positive_steps(spark):
    rows = [(4, 1, 0, 1.0, 1.0), (4, 2, 10, None, 1.1), (4, 3, 10, 1.2, 1.2), (4, 4, 20, 1.3, 1.3)]
    got = _by_key(enrich_track(positions_df(spark, rows)))
    assert got[(4, 2)].velocity_km_s is None
    assert got[(4, 3)].velocity_km_s == 0.0
    assert got[(4, 2)].orbit_phase == "DESCENDING" and got[(4, 3)].orbit_phase == "DESCENDING"
    assert got[(4, 2)].distance_to_paris_km is None


def test_fix_numbers_count_accepted_fixes_only(spark):
    rows = [(1, s, s, 0.0, 0.0) for s in (3, 9, 4, 9, 20)] + [(2, 5, 5, 0.0, 0.0)]
    for block in (2, 1 << 16):
        got = {(r.track_id, r.seq): r.fix_number for r in number_fixes(positions_df(spark, rows), block).collect()}
        assert got == {(1, 3): 1, (1, 4): 2, (1, 9): 3, (1, 20): 4, (2, 5): 1}


def test_block_size_does_not_change_real_tracks(spark, data_root):
    from trackstream.sources.tables import read_table

    pos = read_table(spark, f"{data_root}/odd", "track_positions")
    small = sorted(map(tuple, enrich_track(pos, block_rows=97).collect()))
    assert small == sorted(map(tuple, enrich_track(pos).collect()))


def test_segments_do_not_depend_on_block_size(spark, data_root):
    from trackstream.operators.reports import orbit_phase_segments
    from trackstream.sources.tables import read_table

    pos = read_table(spark, f"{data_root}/odd", "track_positions")
    small = sorted(map(tuple, orbit_phase_segments(pos, block_rows=5).collect()))
    assert small == sorted(map(tuple, orbit_phase_segments(pos).collect()))
    assert sum(r[4] for r in small) == pos.select("track_id", "seq").distinct().count()
