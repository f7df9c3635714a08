"""Stays of people aboard, on polls that are made up for the test."""

import json

from trackstream.operators.crew import crew_stays


def test_stays_end_with_a_poll_that_leaves_the_person_out(spark):
    listed = [["Ann", "Bo"], ["Ann", "Ann", None], ["Ann", "Bo"], [], ["Bo"], ["Bo", "Ann"]]
    # Three polls a day; the second and third share a time and are ordered by poll_id.
    times = ["01T10", "01T11", "01T11", "02T09", "03T10", "04T10"]
    rows = [(n, f"2026-01-{time}:00:00.000000", [json.dumps({"name": name}) for name in names])
            for n, (time, names) in enumerate(zip(times, listed, strict=True), 1)]
    polls = spark.createDataFrame([*rows, rows[2]], "poll_id long, fetch_time string, people array<string>")
    found = {(r.name, r.first_poll_id, r.last_poll_id, r.polls, r.aboard) for r in crew_stays(polls).collect()}
    assert found == {("Ann", 1, 3, 3, False), ("Bo", 1, 1, 1, False), ("Bo", 3, 3, 1, False), ("Bo", 5, 6, 2, True), ("Ann", 6, 6, 1, True)}
    assert crew_stays(polls.limit(0)).count() == 0


def test_a_stay_runs_on_over_midnight(spark):
    rows = [(n, f"2026-01-{n:02}T23:59:59.999999", ['{"name": "Ann"}']) for n in range(1, 10)]
    polls = spark.createDataFrame(rows, "poll_id long, fetch_time string, people array<string>")
    stay, = crew_stays(polls).selectExpr("*", "unix_micros(last_seen) - unix_micros(first_seen) as lasted").collect()
    assert (stay.polls, stay.aboard, stay.lasted) == (9, True, 8 * 86_400 * 1_000_000)
