import datetime as dt
import json

from pyspark.sql import functions as F

from trackstream.operators.crew import crew_count_check, crew_members
from trackstream.operators.validation import payload_report, payload_status
from trackstream.sources.payloads import (
    classify_position_payloads,
    decode_crew,
    decode_positions,
    keep_success,
    stamp_ingest,
)

RECEIVED = dt.datetime(2026, 1, 2, 3, 4, 5, 60700, tzinfo=dt.timezone.utc)

# Response bodies made up for the test, in the shapes the position API uses.
BODIES = [
    ('{"message":"success","timestamp":1766320531,"iss_position":{"latitude":"47.6153","longitude":"-60.4797"}}',
     "accepted"),
    ('{"message":"success","timestamp":"1766320531","iss_position":{"latitude":47.6153,"longitude":-60.4797}}',
     "accepted"),
    ('{\n "iss_position": {"longitude": -60.4797, "latitude": 47.6153},\n "timestamp": 1766320531,'
     ' "message": "success", "extra": [1, 2]\n}', "accepted"),
    ('{"message":"failure"}', "not_success"),
    ('{"message":"Success","timestamp":1,"iss_position":{"latitude":"1","longitude":"2"}}', "not_success"),
    ('{"timestamp":1,"iss_position":{"latitude":"1","longitude":"2"}}', "not_success"),
    ('{"message":"success","timestamp":1,"iss_position":{"latitude":"x"}}', "bad_fields"),
    ('{"message":"success","timestamp":1,"iss_position":{"latitude":null,"longitude":"2"}}', "bad_fields"),
    ('{"message":"success","timestamp":1.5,"iss_position":{"latitude":"1","longitude":"2"}}', "bad_fields"),
    ('{"message":"success","timestamp":1,"iss_position":{"latitude":" 1","longitude":"2"}}', "bad_fields"),
    ('{"message":"success","timestamp":1,"iss_position":{"latitude":"N/A","longitude":"2"}}', "bad_fields"),
    ("not json", "not_json"),
    ("", "not_json"),
    ('{"message":"succ', "not_json"),
    ("<html><body><h1>502 Bad Gateway</h1></body></html>", "not_json"),
    ('["success"]', "not_json"),
]


def _payloads(spark):
    rows = [(1, i, RECEIVED, body) for i, (body, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "track_id long, seq long, received_at timestamp, body string")


def test_every_body_gets_its_status(spark):
    got = {r.seq: r.status for r in payload_status(_payloads(spark)).collect()}
    assert [got[i] for i in range(len(BODIES))] == [s for _, s in BODIES]


def test_decode_keeps_decodable_bodies_and_success_filter_keeps_exact_success(spark):
    decoded = decode_positions(_payloads(spark))
    assert sorted(r.seq for r in decoded.collect()) == [0, 1, 2, 4, 5]
    accepted = keep_success(decoded).collect()
    assert sorted(r.seq for r in accepted) == [0, 1, 2]
    assert {(r.timestamp, r.latitude, r.longitude) for r in accepted} == {(1766320531, 47.6153, -60.4797)}


def test_ingest_stamp_renders_receipt_time_in_utc(spark):
    row = stamp_ingest(keep_success(decode_positions(_payloads(spark)))).first()
    assert row.fetch_time == "2026-01-02T03:04:05.060700" and row.altitude_km == 408.0


def test_report_counts_sum_to_polls(spark):
    r = payload_report(payload_status(_payloads(spark))).first()
    assert (r.polls, r.accepted, r.not_success, r.bad_fields, r.not_json) == (16, 3, 3, 5, 5)


def test_crew_decoding_members_and_counts(spark):
    # Crew lists made up for the test.
    bodies = [
        (1, '{"message":"success","number":2,"people":[{"name":"A","craft":"Skiff"},{"name":" B\\u00e9 ","craft":"x"}]}'),
        (2, '{"message":"success","number":"3","people":[]}'),
        (3, '{"message":"success","number":0,"people":"none"}'),
        (4, '{"message":"failure"}'),
        (5, '{"message":"success","number":1,"people":[5, {"craft":"y"}]}'),
        (1, '{"message":"success","number":2,"people":[{"name":"A","craft":"Skiff"},{"name":" B\\u00e9 ","craft":"x"}]}'),
        (6, '{"mess'),
    ]
    df = spark.createDataFrame([(p, RECEIVED, b) for p, b in bodies], "poll_id long, received_at timestamp, body string")
    decoded = decode_crew(df)
    assert sorted(r.poll_id for r in decoded.collect()) == [1, 1, 2, 5]
    members = sorted(tuple(r) for r in crew_members(decoded).collect())
    assert members == [(1, 1, "A", "Skiff"), (1, 2, " Bé ", "x"), (5, 1, None, None), (5, 2, None, "y")]
    checks = {r.poll_id: (r.number, r.listed, r.consistent) for r in crew_count_check(decoded).collect()}
    assert checks == {1: (2, 2, True), 2: (3, 0, False), 5: (1, 2, False)}


def test_outcome_table_holds_every_poll_and_quarantines_rejects(spark, tmp_dir):
    import glob

    from trackstream.operators.validation import write_outcomes

    statuses = payload_status(_payloads(spark)).select("track_id", "seq", "received_at", "body", "status")
    write_outcomes(statuses, tmp_dir, "status", "body", "accepted")
    back = spark.read.parquet(tmp_dir)
    assert back.count() == len(BODIES)
    assert back.where("status = 'accepted' AND body IS NOT NULL").count() == 0
    assert back.where("status <> 'accepted' AND body IS NULL").count() == 0
    assert sorted(p.split("=")[-1] for p in glob.glob(f"{tmp_dir}/status=*")) == [
        "accepted", "bad_fields", "not_json", "not_success"]


def test_bodies_are_exactly_one_object(spark):
    # Corrupted bodies made up for the test.
    good = '{"message": "success", "timestamp": 5, "iss_position": {"latitude": "1", "longitude": "2"}}'
    bodies = [good, good + "<html>", f"[{good}]", good.replace('"1"', '"1\\n"')]
    df = spark.createDataFrame([(n, b) for n, b in enumerate(bodies)], "seq long, body string")
    status = {r.seq: r.status for r in classify_position_payloads(df).collect()}
    assert status == {0: "accepted", 1: "not_json", 2: "not_json", 3: "bad_fields"}


def test_crew_elements_keep_their_json_text(spark):
    body = '{"message": "success", "number": 2, "people": ["Bob", {"name": "Eve", "craft": "X"}]}'
    df = spark.createDataFrame([(1, body)], "poll_id long, body string").withColumn("received_at", F.current_timestamp())
    people = decode_crew(df).first().people
    assert people[0] == '"Bob"' and json.loads(people[1]) == {"name": "Eve", "craft": "X"}
