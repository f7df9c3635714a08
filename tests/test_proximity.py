import itertools
import math
import random

import pytest

from tests.conftest import positions_df
from trackstream.functions.geo import EARTH_RADIUS_KM
from trackstream.operators.landmarks import landmark_closest_approach, landmark_pair_distances, nearest_landmark
from trackstream.operators.proximity import close_approaches


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    h = min(h, 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _random_fixes(seed, n_tracks=12, seconds=6):
    rnd = random.Random(seed)
    rows = []
    for t in range(n_tracks):
        for s in range(seconds):
            # Clustered near a pole, the antimeridian and the equator, where grids break easily.
            centre = [(89.9, 0.0), (0.0, 179.95), (0.0, 0.0), (-45.0, -120.0)][t % 4]
            lat = max(-90.0, min(90.0, centre[0] + rnd.uniform(-0.5, 0.5)))
            lon = ((centre[1] + rnd.uniform(-0.6, 0.6) + 180.0) % 360.0) - 180.0
            rows.append((t, s, 1000 + s % 3, round(lat, 4), round(lon, 4)))
    rows.append((99, 0, 1000, None, 1.0))
    return rows


@pytest.mark.parametrize("limit", [5.0, 50.0, 120.0])
def test_close_approaches_equal_brute_force(spark, limit):
    rows = _random_fixes(7)
    got = {(r.track_a, r.track_b, r.timestamp): r.min_distance_km
           for r in close_approaches(positions_df(spark, rows), limit).collect()}
    located = [r for r in rows if r[3] is not None and r[4] is not None]
    want = {}
    for a, b in itertools.combinations(located, 2):
        if a[2] != b[2] or a[0] == b[0]:
            continue
        d = _hav(a[3], a[4], b[3], b[4])
        if d <= limit:
            key = (min(a[0], b[0]), max(a[0], b[0]), a[2])
            want[key] = min(want.get(key, math.inf), d)
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(round(d, 2), abs=0.011)


def _landmarks(spark):
    rows = [(1, "A", 48.8566, 2.3522), (2, "B", 0.0, 179.99), (3, "C", 0.0, -179.99), (4, "D", -33.9, 18.4)]
    return spark.createDataFrame(rows, "landmark_id long, name string, latitude double, longitude double")


def test_nearest_landmark_brute_force_and_ties(spark):
    fixes = [(1, 1, 0, 0.0, 180.0), (1, 2, 1, 48.0, 2.0), (1, 3, 2, None, 0.0), (2, 1, 0, -30.0, 20.0)]
    got = {(r.track_id, r.seq): (r.landmark_id, r.distance_km)
           for r in nearest_landmark(positions_df(spark, fixes), _landmarks(spark)).collect()}
    assert got[(1, 1)][0] == 2  # equally far from 2 and 3: the smaller id wins
    assert got[(1, 2)][0] == 1 and got[(2, 1)][0] == 4
    assert got[(1, 3)] == (None, None)


def test_closest_approach_brute_force(spark):
    fixes = [(1, s, 100 + s, 40.0 + s, 2.0) for s in range(10)] + [(2, 1, 5, 0.0, 179.0), (2, 2, 6, None, 1.0)]
    got = {(r.track_id, r.landmark_id): r for r in landmark_closest_approach(
        positions_df(spark, fixes), _landmarks(spark)).collect()}
    assert len(got) == 8
    assert got[(1, 1)].at_seq == 9 and got[(1, 1)].at_timestamp == 109
    assert got[(2, 2)].min_distance_km == round(_hav(0.0, 179.0, 0.0, 179.99), 2)


def test_pair_distances_are_symmetric_with_zero_diagonal(spark):
    d = {(r.from_id, r.to_id): r.distance_km for r in landmark_pair_distances(_landmarks(spark)).collect()}
    assert len(d) == 16
    for (a, b), v in d.items():
        assert v == pytest.approx(d[(b, a)], abs=1e-9)
        assert (v == 0.0) == (a == b)
    assert d[(2, 3)] == pytest.approx(2.2239, abs=1e-4)


def test_grid_nearest_landmark_equals_the_literal_comparison(spark):
    from trackstream.operators.landmarks import nearest_landmark_by_grid

    rnd = random.Random(11)
    marks = [(i, f"m{i}", round(rnd.uniform(-89.9, 89.9), 4), round(rnd.uniform(-180, 179.99), 4)) for i in range(300)]
    marks += [(1000, "pole", 90.0, 0.0), (1001, "dateline", 0.0, 179.9999), (1002, "twin", marks[0][2], marks[0][3])]
    lm = spark.createDataFrame(marks, "landmark_id long, name string, latitude double, longitude double")
    fixes = [(1, s, s, round(rnd.uniform(-90, 90), 4), round(rnd.uniform(-180, 180), 4)) for s in range(400)]
    fixes += [(2, 1, 0, marks[0][2], marks[0][3]), (2, 2, 1, 89.99, 120.0), (2, 3, 2, None, 5.0)]
    df = positions_df(spark, fixes)
    by_literal = sorted(map(tuple, nearest_landmark(df, lm).collect()), key=str)
    by_grid = sorted(map(tuple, nearest_landmark_by_grid(df, lm, landmarks_per_cell=0.5).collect()), key=str)
    assert by_grid == by_literal
    assert dict(((r[0], r[1]), r[2]) for r in by_grid)[(2, 1)] == 0
