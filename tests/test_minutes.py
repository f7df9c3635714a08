"""Interpolated minute positions on small tracks with known answers."""

import math

import pytest

from tests.conftest import positions_df
from trackstream.operators.minutes import minute_positions


def _found(spark, rows, **options):
    found = minute_positions(positions_df(spark, rows), **options)
    return {(r.track_id, r.second): (r.latitude, r.longitude, r.gap_s)
            for r in found.selectExpr("*", "unix_timestamp(minute) as second").collect()}


def test_antimeridian_is_crossed_the_short_way(spark):
    (latitude, longitude, gap), = _found(spark, [(1, 1, 30, 0.0, 179.0), (1, 2, 90, 0.0, -179.0)]).values()
    assert latitude == pytest.approx(0) and abs(longitude) == pytest.approx(180) and gap == 60


def test_a_pole_is_passed_over(spark):
    found = _found(spark, [(1, 1, 20, 89.0, 10.0), (1, 2, 140, 89.0, -170.0)])
    assert found[1, 60][:2] == pytest.approx((90 - 1 / 3, 10))
    assert found[1, 120][:2] == pytest.approx((90 - 2 / 3, -170))


def test_gap_limit_fixes_on_the_minute_and_ties(spark):
    rows = [(1, 5, 0, 1.0, 1.0), (1, 3, 0, 2.0, 2.0), (1, 4, 300, 3.0, 2.0), (1, 6, 601, 4.0, 2.0),
            (1, 7, 630, None, 2.0), (2, 1, 61, 5.0, 5.0)]
    found = _found(spark, rows)
    # The gap from 300 to 601 is one second too long; of two fixes at 0 the smaller seq counts.
    assert sorted(found) == [(1, 60 * m) for m in range(6)]
    assert found[1, 0] == (2.0, 2.0, 0) and found[1, 300] == (3.0, 2.0, 0)
    assert found[1, 60][0] == pytest.approx(2.2) and found[1, 60][2] == 300
    assert len(_found(spark, rows, max_gap_s=301)) == 11


def test_equals_a_plain_version_on_a_slanted_arc(spark):
    a, b = (10.0, 20.0), (-35.0, 95.0)
    found = _found(spark, [(1, 1, 0, *a), (1, 2, 240, *b)])

    def vector(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    u, v = vector(a), vector(b)
    angle = math.acos(sum(x * y for x, y in zip(u, v, strict=True)))
    for minute in (1, 2, 3):
        f = minute / 4
        x, y, z = ((math.sin((1 - f) * angle) * p + math.sin(f * angle) * q) / math.sin(angle) for p, q in zip(u, v, strict=True))
        want = math.degrees(math.asin(z)), math.degrees(math.atan2(y, x))
        assert found[1, 60 * minute][:2] == pytest.approx(want)
