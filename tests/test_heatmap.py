"""Map cells at their edges, and counts that agree over all zoom levels."""

import math
import re
from collections import defaultdict

from tests.conftest import positions_df
from trackstream.operators.heatmap import position_heatmap

BELOW_ZERO = -1e-17
ROWS = [
    (1, 1, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0), (1, 2, 0, BELOW_ZERO, BELOW_ZERO), (1, 3, 0, 90.0, 180.0),
    (2, 1, 0, -90.0, -180.0), (2, 2, 0, 45.0, 90.0), (2, 3, 0, math.nextafter(45.0, 0), math.nextafter(90.0, 0)),
    (3, 1, 0, 91.0, 0.0), (3, 2, 0, None, 0.0), (3, 3, 0, 0.0, float("nan")),
]


def test_cells_include_their_west_and_south_edges(spark):
    found = {(r.zoom, r.west, r.south): (r.fixes, r.tracks) for r in position_heatmap(positions_df(spark, ROWS), 3).collect()}
    want = defaultdict(list)
    for track, _, _, latitude, longitude in set(ROWS[:7]):
        for zoom in range(4):
            size = 180 / 2**zoom
            wests = [-180 + n * size for n in range(2 * 2**zoom)]
            souths = [-90 + n * size for n in range(2**zoom)]
            west = max(edge for edge in wests if edge <= (-180 if longitude == 180 else longitude))
            want[zoom, west, max(edge for edge in souths if edge <= latitude)].append(track)
    assert found == {cell: (len(tracks), len(set(tracks))) for cell, tracks in want.items()}


def test_no_valid_fix_gives_no_cell(spark):
    assert position_heatmap(positions_df(spark, ROWS[7:])).count() == 0


def test_rows_without_a_track_or_seq_and_repeated_rows(spark):
    """Fixes without a track count as fixes only, and all those of a track without ``seq`` as one."""
    rows = [(None, 1, 0, 1.0, 1.0), (None, 2, 0, 1.0, 1.0), (5, None, 0, 1.0, 1.0), (5, None, 0, 1.0, 1.0), (5, 5000, 0, 1.0, 1.0)]
    found = position_heatmap(positions_df(spark, rows * 2), 1).collect()
    assert {(r.zoom, r.fixes, r.tracks) for r in found} == {(0, 4, 1), (1, 4, 1)}


def test_a_track_that_returns_to_a_cell_counts_once(spark):
    """Back and forth between cells that only the coarser levels join, over several thousand fixes."""
    rows = [(track, seq, 0, 80.0 - 40 * (seq % 4), -170.0 + 50 * (seq % 7)) for track in (1, 2) for seq in range(0, 5600, 50)]
    want = defaultdict(list)
    for track, _, _, latitude, longitude in rows:
        for zoom in range(9):
            size = 180 / 2**zoom
            want[zoom, (longitude + 180) // size * size - 180, (latitude + 90) // size * size - 90].append(track)
    found = {(r.zoom, r.west, r.south): (r.fixes, r.tracks) for r in position_heatmap(positions_df(spark, rows)).collect()}
    assert found == {cell: (len(tracks), len(set(tracks))) for cell, tracks in want.items()}


def test_only_large_cells_shuffle_a_row_for_each_track(spark):
    plan = position_heatmap(positions_df(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    shuffles = [keys for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) if keys.startswith("zoom")]
    assert shuffles, plan
    assert not any(re.search(r", track_id#\d+L?$", keys) for keys in shuffles), plan
