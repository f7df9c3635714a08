import pyspark.sql.functions as F

import pytest
from trackstream.operators.validation import classify_fix_lines, fix_line_report
from trackstream.sources.fix_records import parse_fix_lines, read_fix_files

# Landed lines made up for the test, deliberately including damaged ones.
LINES = [
    '{"latitude": 1.5, "longitude": -2.0, "timestamp": 100, "fetch_time": "t", "altitude_km": 408.0, '
    '"velocity_km_s": 7.0, "distance_to_paris_km": 10.25, "orbit_phase": "ASCENDING"}',
    '{"latitude": "1.5", "longitude": 3, "timestamp": 101, "source": "relay-1"}',
    '{"latitude": 2.0, "longitude": 3.0, "timestamp": 102, "fetch_time": "t", "altitude_km": 1.0, '
    '"velocity_km_s": null}',
    "",
    "   ",
    '{"latit',
    "{",
    '  "latitude": 76.1625,',
    "}",
]


def test_parse_keeps_fields_by_name_and_nulls_what_it_cannot_type(spark):
    lines = spark.createDataFrame([(s,) for s in LINES], "line string")
    rows = parse_fix_lines(lines).collect()
    assert len(rows) == 7
    assert rows[0].distance_to_paris_km == 10.25 and rows[0].orbit_phase == "ASCENDING"
    assert rows[1].latitude is None and rows[1].longitude == 3.0 and rows[1].timestamp == 101
    assert rows[2].orbit_phase is None and rows[2].velocity_km_s is None
    assert all(all(v is None for v in r) for r in rows[3:])


def test_files_read_like_lines_whatever_the_split(spark, tmp_dir):
    for i, chunk in enumerate((LINES[:2], LINES[2:6], LINES[6:])):
        with open(f"{tmp_dir}/f{i}.json", "w") as f:
            f.write("\n".join(chunk) + "\n")
    from_files = sorted(map(str, read_fix_files(spark, tmp_dir).collect()))
    from_lines = sorted(map(str, parse_fix_lines(spark.createDataFrame([(s,) for s in LINES], "line string")).collect()))
    assert from_files == from_lines


def test_line_validation(spark):
    lines = spark.createDataFrame([("f", i, s) for i, s in enumerate(LINES)], "file_name string, line_no int, line string")
    classified = {r.line_no: r for r in classify_fix_lines(lines).collect()}
    assert [classified[i].line_status for i in range(len(LINES))] == [
        "record", "record", "record", "blank", "blank", "malformed", "malformed", "malformed", "malformed"]
    assert [classified[i].six_field for i in range(3)] == [False, True, True]
    assert [classified[i].bad_values for i in range(3)] == [False, True, True]
    r = fix_line_report(classify_fix_lines(lines)).first()
    assert (r.lines, r.blank, r.malformed, r.records, r.six_field, r.bad_values) == (9, 2, 4, 3, 2, 2)
    assert r.blank + r.malformed + r.records == r.lines


def test_number_in_text_field_and_float_timestamp_are_bad_values(spark):
    rows = [("f", 1, '{"latitude": 1, "longitude": 2, "timestamp": 3.5}'),
            ("f", 2, '{"latitude": 1, "longitude": 2, "timestamp": 3, "orbit_phase": 5}')]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert [r.bad_values for r in classify_fix_lines(lines).orderBy("line_no").collect()] == [True, True]
    assert classify_fix_lines(lines).where(F.col("six_field")).count() == 1


@pytest.mark.parametrize("line", [
    '{"latitude": 1.5}]', '{"latitude": 1.5}] trailing', "{'latitude': 1.5}", '{"latitude": 1.5},{"_end": 1}',
    '{"latitude": 1.5} trailing', '{"latitude": 1.5}{"latitude": 1.5}', '[{"latitude": 1.5}]',
])
def test_a_line_that_is_not_one_object_is_no_record(spark, tmp_dir, line):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert parse_fix_lines(lines).first().latitude is None
    assert classify_fix_lines(lines).first().line_status == "malformed"
    assert parse_fix_lines(lines, drop_malformed=True).count() == 0
    with open(f"{tmp_dir}/f.json", "w") as file:
        file.write(line + "\n")
    assert read_fix_files(spark, tmp_dir).first().latitude is None
