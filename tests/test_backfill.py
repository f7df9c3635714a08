"""Completion of older records, with small blocks so that latitudes are carried across them."""

import json

import pytest

from trackstream.operators.backfill import complete_older_records


def _lines(spark, records):
    # Made-up landed records: (run, file number, line number, fields).
    rows = [(f"raw/run-{run}/fixes-{number}.json", line_no, fields if isinstance(fields, str) else json.dumps(fields))
            for run, number, line_no, fields in records]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


RECORDS = [
    (1, 2, 1, {"latitude": 5.0, "longitude": 1.0}),
    (1, 10, 1, {"latitude": 4.0, "longitude": 1.0}),
    (1, 3, 1, {"longitude": 1.0}),
    (1, 11, 1, {"latitude": 4.5, "orbit_phase": "DESCENDING", "distance_to_paris_km": 1.0}),
    (1, 11, 2, {"latitude": 4.75}),
    (1, 11, 3, {"latitude": 4.75}),
    (1, 11, 4, "{truncated"),
    (2, 1, 1, {"latitude": 1.0, "longitude": 2.0}),
]
PHASES = {(2, 1): "UNKNOWN", (10, 1): "DESCENDING", (3, 1): None, (11, 1): "DESCENDING", (11, 2): "ASCENDING", (11, 3): "ASCENDING"}


@pytest.mark.parametrize("block_files", [1, 4, 1024])
def test_phases_follow_the_file_numbers_across_blocks(spark, block_files):
    found = complete_older_records(_lines(spark, RECORDS), block_files).where("file_name like 'raw/run-1/%'").collect()
    assert {(int(r.file_name[16:-5]), r.line_no): r.orbit_phase for r in found} == PHASES
    kept = next(r for r in found if r.file_name.endswith("-11.json") and r.line_no == 1)
    assert kept.distance_to_paris_km == 1.0


def test_a_second_run_changes_nothing(spark):
    once = complete_older_records(_lines(spark, RECORDS))
    again = complete_older_records(once.selectExpr(
        "file_name", "line_no",
        "to_json(struct(latitude, longitude, timestamp, fetch_time, altitude_km, velocity_km_s, distance_to_paris_km, orbit_phase)) as line"))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
