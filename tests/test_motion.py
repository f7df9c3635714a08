"""Learned motion on made-up tracks whose true course is known."""

import math

import pytest

from tests import compare
from tests.conftest import positions_df
from trackstream.operators.motion import EARTH_RATE, fixes_by_time, learn_motion, predict_positions, prediction_errors, recent_and_history
from trackstream.plans import batch

START = 1_767_225_600


def orbit(second, period=5_574, inclination=51.6):
    """Latitude and longitude, with four decimals, of a satellite above the turning Earth."""
    angle, tilt = 2 * math.pi * second / period, math.radians(inclination)
    x, y, z = math.cos(angle), math.sin(angle) * math.cos(tilt), math.sin(angle) * math.sin(tilt)
    longitude = math.degrees(math.atan2(y, x) - EARTH_RATE * second)
    return round(math.degrees(math.asin(z)), 4), round((longitude + 180) % 360 - 180, 4)


def track(number, seconds, place):
    return [(number, seq, START + second, *place(second)) for seq, second in enumerate(seconds, 1)]


def cruise(second):
    """Along the equator, over the antimeridian."""
    return 0.0, round((179.5 + 0.002 * second + 180) % 360 - 180, 4)


def north_east(second):
    """North-east by compass, at a constant speed."""
    latitude = 40 + 0.0015 * second
    stretched = [math.asinh(math.tan(math.radians(degrees))) for degrees in (40, latitude)]
    return round(latitude, 4), round(-20 + math.degrees(stretched[1] - stretched[0]), 4)


def test_predicts_hours_and_days_ahead(spark):
    rows = [
        *track(1, range(0, 3000, 10), orbit),
        # Polls further apart than one revolution, and all equally far.
        *track(2, range(0, 9_720 * 200, 9_720), orbit),
        *track(3, range(0, 600, 5), cruise),
        *track(4, range(0, 6000, 30), north_east),
    ]
    motion = learn_motion(fixes_by_time(positions_df(spark, rows)))
    later = [(1, 3 * 3600, orbit), (2, 30 * 86_400 + 1234, orbit), (3, 3600, cruise), (4, 18_000, north_east)]
    wanted = positions_df(spark, [(number, 1, START + second, *place(second)) for number, second, place in later])
    errors = {row.track_id: row.error_km for row in prediction_errors(wanted, motion).collect()}
    assert errors[1] < 1 and errors[2] < 5 and errors[3] < 0.1 and errors[4] < 0.1


def test_tracks_that_show_no_motion_stand_still(spark):
    rows = [(1, 1, START, 10.0, 20.0), (2, 1, START, 90.0, 0.0), (2, 2, START, 90.0, 0.0), (2, 2, START, 90.0, 0.0),
            *[(3, n, START + n, -33.0, 180.0) for n in range(5)], (4, 1, START, None, 1.0), (5, 1, START, float("nan"), 1.0)]
    motion = learn_motion(fixes_by_time(positions_df(spark, rows)))
    times = spark.createDataFrame([(n, START + 5000) for n in range(1, 6)], "track_id long, timestamp long")
    found = {row.track_id: (row.predicted_latitude, row.predicted_longitude) for row in predict_positions(times, motion).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1] == pytest.approx((10, 20)) and found[2][0] == pytest.approx(90)
    assert found[3][0] == pytest.approx(-33) and abs(found[3][1]) == pytest.approx(180)


def test_holds_out_the_last_fifth_by_time(spark):
    rows = [(1, 20 - n, START + 10 * (n // 2) * 200_000, 1.0, 1.0) for n in range(14)]
    recent, history = recent_and_history(fixes_by_time(positions_df(spark, [*rows, rows[3]])))
    ordered = [seq for _, seq in sorted((row[2], row[1]) for row in rows)]
    assert sorted(row.seq for row in recent.collect()) == sorted(ordered[12:])
    assert sorted(row.seq for row in history.collect()) == sorted(ordered[:12])


def test_beats_dead_reckoning_and_never_sees_what_is_held_out(spark, tmp_path):
    folder = compare.data_dir("sf0.01")
    found = batch.trajectory_model(spark, folder, str(tmp_path / "motion")).toPandas()
    assert found.notna().all(axis=None) and found["predicted_latitude"].between(-90, 90).all()
    assert found["predicted_longitude"].between(-180, 180).all()
    # Carrying on from the last two fixes of the history misses by about 20 km here.
    assert found["error_km"].median() < 0.05
    recent, history = recent_and_history(fixes_by_time(batch.positions(spark, folder)))
    moved = history.unionByName(recent.selectExpr("* except (latitude, longitude)", "0D as latitude", "0D as longitude"))
    again = prediction_errors(*_fitted(recent_and_history(fixes_by_time(moved)))).toPandas()
    columns = ["track_id", "seq", "timestamp", "predicted_latitude", "predicted_longitude"]
    both = [rows[columns].sort_values(["track_id", "seq"]).reset_index(drop=True) for rows in (found, again)]
    assert both[0].equals(both[1])


def _fitted(parts):
    recent, history = parts
    return recent, learn_motion(history)
