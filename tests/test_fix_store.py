"""The lasting store: any order, grouping or repetition of loads gives the same rows."""

import json
import random

import pytest

from trackstream.sinks.fix_store import FixStore

LINES = "file_name string, line_no int, landed_at timestamp, line string"


def _line(track, second, latitude, number, line_no, landed):
    # Made-up records for the test.
    record = json.dumps({"latitude": latitude, "longitude": 10.0, "timestamp": second})
    return (f"raw/run-{track}/fixes-a-{number}.json", line_no, f"2026-01-0{landed} 00:00:00", record)


@pytest.fixture(scope="module")
def deliveries():
    rows = [_line(t, 1_767_225_600 + 40_000 * s, float(t + s + n), n, 1 + s, 1 + (t + n) % 5)
            for t in (1, 2, 3) for s in range(6) for n in range(3)]
    rows += [("raw/run-1/fixes-b-1.json", 1, "2026-01-02 00:00:00", '{"latitude": 1.5}'),
             ("raw/run-1/fixes-b-1.json", 2, "2026-01-02 00:00:00", '{"timestamp": 5}] trailing'),
             ("elsewhere/fixes-b-1.json", 3, "2026-01-02 00:00:00", '{"timestamp": 5}'),
             ("raw/run-1/fixes-b-1.json", 4, "2026-01-02 00:00:00", "  ")]
    return rows


def _rows(df):
    return sorted(map(str, df.collect()))


def _load(spark, path, parts):
    store = FixStore(spark, path)
    for part in parts:
        store.load(spark.createDataFrame(part, "file_name string, line_no int, landed string, line string").selectExpr(
            "file_name", "line_no", "cast(landed as timestamp) as landed_at", "line"))
    return store


def test_store_equals_a_plain_version(spark, tmp_dir, deliveries):
    best = {}
    for name, line_no, landed, line in deliveries:
        if name.startswith("raw/run-") and '"timestamp"' in line and "trailing" not in line:
            key = (int(name.split("/")[1][4:]), json.loads(line)["timestamp"])
            best[key] = max(best.get(key, ("",)), (landed, name, line_no, json.loads(line)["latitude"]))
    store = _load(spark, tmp_dir, [deliveries])
    assert {(r.track_id, r.timestamp): r.latitude for r in store.read().collect()} == {k: v[3] for k, v in best.items()}
    assert sorted((r.file_name, r.line_no) for r in store.quarantine().collect()) == [
        ("elsewhere/fixes-b-1.json", 3), ("raw/run-1/fixes-b-1.json", 1), ("raw/run-1/fixes-b-1.json", 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_grouping_and_repetition_change_nothing(spark, tmp_dir, deliveries, seed):
    once = _load(spark, f"{tmp_dir}/once", [deliveries])
    shuffled = random.Random(seed).sample(deliveries, len(deliveries))
    parts = [shuffled[:20], shuffled[15:40], shuffled[40:], shuffled[:5]]
    again = _load(spark, f"{tmp_dir}/parts", parts)
    assert _rows(again.read()) == _rows(once.read())
    assert _rows(again.quarantine()) == _rows(once.quarantine())


def test_a_load_rewrites_only_the_parts_it_touches(spark, tmp_dir, deliveries):
    store = _load(spark, tmp_dir, [deliveries])
    before, rows = store._fixes._parts(), _rows(store.read())
    _load(spark, tmp_dir, [[_line(1, 1_767_225_600, 80.0, 9, 1, 9)]])
    after = store._fixes._parts()
    assert sum(before[part] != after[part] for part in before) == 1
    assert _rows(store._fixes.read(version=1).select(*store.read().columns)) == rows
    assert 80.0 in [r.latitude for r in store.read().collect()]


def test_an_empty_store_has_no_rows(spark, tmp_dir):
    store = FixStore(spark, tmp_dir)
    store.load(spark.createDataFrame([], LINES))
    assert store.read().count() == 0 and store.quarantine().count() == 0
