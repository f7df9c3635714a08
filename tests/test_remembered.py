"""Stream jobs with memory: any split into micro-batches, and a restart, give what one batch gives."""

import random

import pytest

from tests.conftest import positions_df
from trackstream.functions.geo import haversine_km
from trackstream.operators.passes import circle_entries
from trackstream.operators.track import enrich_track, previous_fix
from trackstream.streaming import monitoring
from trackstream.streaming.remembered import start_board, start_enrichment, start_pass_alerts

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def fixes():
    pick = random.Random(4)
    rows = [(track, seq, 1000 + 30 * seq - (100 if seq % 7 == 0 else 0),
             None if seq % 9 == 4 else pick.uniform(-90, 90), pick.uniform(-180, 180))
            for seq in range(1, 25) for track in (1, 2, 3)]
    return rows + rows[20:24]


@pytest.fixture
def landmarks(spark):
    # Made-up places: near a pole, at the antimeridian, and two whose circles overlap.
    rows = [(1, "pole ", 89.0, 0.0), (2, "line", 0.0, 179.9), (3, "a", 40.0, 10.0), (4, "b", 45.0, 20.0)]
    return spark.createDataFrame(rows, "landmark_id long, name string, latitude double, longitude double")


def _run_in_parts(spark, tmp_dir, fixes, start, cuts):
    """Land a file for each part and run the job after each but the first, on one checkpoint."""
    edges = [0, *cuts, len(fixes)]
    for at, (begin, end) in enumerate(zip(edges, edges[1:], strict=False)):
        positions_df(spark, fixes[begin:end]).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        if at or len(edges) == 2:
            stream = spark.readStream.schema(positions_df(spark, []).schema).option("maxFilesPerTrigger", 1)
            start(stream.parquet(f"{tmp_dir}/in")).awaitTermination()


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("cuts", [[], [1, 30, 50]])
def test_enrichment_equals_the_batch(spark, tmp_dir, fixes, cuts):
    _run_in_parts(spark, tmp_dir, fixes, lambda s: start_enrichment(s, f"{tmp_dir}/out", f"{tmp_dir}/chk", trigger=ONCE), cuts)
    assert _rows(spark.read.parquet(f"{tmp_dir}/out").drop("version")) == _rows(enrich_track(positions_df(spark, fixes)))


@pytest.mark.parametrize("cuts", [[], [10, 11, 60]])
def test_each_entry_alerts_once(spark, tmp_dir, fixes, landmarks, cuts):
    radius = 6000.0
    _run_in_parts(spark, tmp_dir, fixes,
                  lambda s: start_pass_alerts(s, landmarks, radius, f"{tmp_dir}/out", f"{tmp_dir}/chk", trigger=ONCE), cuts)
    known = positions_df(spark, fixes).where("latitude is not null")
    pairs = previous_fix(known).crossJoin(landmarks.selectExpr("landmark_id", "latitude as la", "longitude as lo"))
    plain = pairs.where(haversine_km("la", "lo", "latitude", "longitude") <= radius).where(
        haversine_km("la", "lo", "prev_latitude", "prev_longitude").isNull()
        | (haversine_km("la", "lo", "prev_latitude", "prev_longitude") > radius))
    keys = ["track_id", "landmark_id", "seq"]
    found = spark.read.parquet(f"{tmp_dir}/out").select(*keys)
    assert found.count() > 10
    assert _rows(found) == _rows(plain.select(*keys))


def test_small_circles_use_neighbouring_cells_only(spark, landmarks):
    near = positions_df(spark, [(1, 1, 0, 89.5, 170.0), (2, 1, 0, 0.5, -179.9), (3, 1, 0, 42.0, 15.0), (4, 1, 0, 0.0, 0.0)])
    found = circle_entries(previous_fix(near), landmarks, 500.0)
    assert sorted((r.track_id, r.landmark_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("cuts", [[], [5, 33]])
def test_the_board_shows_the_latest_fix_by_event_time(spark, tmp_dir, fixes, cuts):
    _run_in_parts(spark, tmp_dir, fixes, lambda s: start_board(s, f"{tmp_dir}/board", f"{tmp_dir}/chk", trigger=ONCE), cuts)
    board = monitoring.latest_version(spark, f"{tmp_dir}/board")
    want = {}
    for track, seq, second, latitude, _ in fixes:
        if latitude is not None:
            want[track] = max(want.get(track, (0, 0)), (second, seq))
    assert {r.track_id: (r.timestamp, r.seq) for r in board.collect()} == want
