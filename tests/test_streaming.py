import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import positions_df
from trackstream.operators.track import enrich_track
from trackstream.operators.processed import process_fixes
from trackstream.sources.fix_records import read_fix_files, read_fix_stream
from trackstream.streaming import monitoring
from trackstream.streaming.collector import accepted_positions, start_collector
from trackstream.streaming.pipeline import run_fix_analysis, start_fix_analysis
from trackstream.streaming.sinks import SinkInUseError, write_json_stream
from trackstream.streaming.state import TRACK_GROUPS, enrich_track_stream

BASE = 1704067200


def _land(folder, name, records, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for r in records:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")
    os.utime(path, (mtime, mtime))


def _fix(t, lat=1.0, lon=2.0, v=7.0):
    return {"latitude": lat, "longitude": lon, "timestamp": BASE + t, "velocity_km_s": v}


def _stats(spark, job):
    return {r.window_start.strftime("%M"): r.data_points for r in spark.read.json(job.paths["statistics"])
            .select(F.to_timestamp("window_start").alias("window_start"), "data_points").collect()}


def test_watermark_closes_windows_and_drops_late_rows(spark, tmp_dir):
    inp, now = f"{tmp_dir}/in", time.time() - 100
    for i, batch in enumerate([[0, 30, 59], [5], [60, 70], [10], [20], [130]]):
        _land(inp, f"f{i}.json", [_fix(t) for t in batch], now + i)
    job = run_fix_analysis(spark, inp, f"{tmp_dir}/out", console=False, max_files_per_trigger=1)
    assert _stats(spark, job) == {"00": 5, "01": 2}
    dropped = sum(s["numRowsDroppedByWatermark"] for p in job.statistics.recentProgress for s in p["stateOperators"])
    assert dropped == 1
    assert spark.read.json(job.paths["processed"]).count() == 9


def test_restart_resumes_without_loss_or_repeat_and_refuses_foreign_checkpoint(spark, tmp_dir):
    inp, out, now = f"{tmp_dir}/in", f"{tmp_dir}/out", time.time() - 100
    _land(inp, "a.json", [_fix(t) for t in (0, 20, 40)] + ["", '{"latit'], now)
    run_fix_analysis(spark, inp, out, console=False)
    _land(inp, "b.json", [_fix(t) for t in (61, 125, 200)], now + 1)
    job = run_fix_analysis(spark, inp, out, console=False)
    processed = spark.read.json(job.paths["processed"])
    assert processed.count() == 7
    assert processed.where(F.col("timestamp").isNull()).count() == 1
    assert _stats(spark, job) == {"00": 3, "01": 1, "02": 1}
    with pytest.raises(SinkInUseError):
        start_fix_analysis(spark, inp, out, checkpoint_root=f"{tmp_dir}/other", console=False)
    assert sorted(os.listdir(inp)) == ["a.json", "b.json"]


def test_reprocess_into_new_folders_reads_everything_again(spark, tmp_dir):
    inp, now = f"{tmp_dir}/in", time.time() - 100
    _land(inp, "a.json", [_fix(t) for t in (0, 1, 2)], now)
    first = run_fix_analysis(spark, inp, f"{tmp_dir}/first", console=False)
    again = run_fix_analysis(spark, inp, f"{tmp_dir}/again", console=False)
    assert spark.read.json(first.paths["processed"]).count() == 3
    assert spark.read.json(again.paths["processed"]).count() == 3
    assert os.path.exists(f"{tmp_dir}/first/processed/_spark_metadata")


def test_console_monitor_prints_every_row(spark, tmp_dir, capsys):
    inp = f"{tmp_dir}/in"
    _land(inp, "a.json", [_fix(t) for t in range(25)], time.time() - 10)
    job = run_fix_analysis(spark, inp, f"{tmp_dir}/out", console=True)
    assert sum(p["numInputRows"] for p in job.monitor.recentProgress) == 25
    assert sum(" | " in line for line in capsys.readouterr().out.splitlines() if not line.startswith("Batch")) == 25


def test_a_console_that_cannot_start_stops_the_others(spark, tmp_dir, monkeypatch):
    def refuse(*args, **kwargs):
        raise RuntimeError("no console")

    monkeypatch.setattr("trackstream.streaming.pipeline.write_console", refuse)
    inp = f"{tmp_dir}/in"
    _land(inp, "a.json", [_fix(0)], time.time() - 10)
    with pytest.raises(RuntimeError, match="no console"):
        start_fix_analysis(spark, inp, f"{tmp_dir}/out", trigger={"processingTime": "1 second"})
    assert not spark.streams.active


def test_a_query_that_cannot_start_stops_the_started_ones(spark, tmp_dir):
    inp, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    _land(inp, "a.json", [_fix(t) for t in (0, 100)], time.time() - 10)
    os.makedirs(out)
    with open(f"{out}/statistics", "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        start_fix_analysis(spark, inp, out, console=False, trigger={"processingTime": "1 second"})
    assert not [q for q in spark.streams.active if q.name and q.name.startswith("fix_")]


def test_a_failing_query_stops_the_others_and_raises(spark, tmp_dir):
    inp = f"{tmp_dir}/in"
    _land(inp, "a.json", [_fix(t) for t in (0, 100)], time.time() - 10)
    job = start_fix_analysis(spark, inp, f"{tmp_dir}/out", console=False, trigger={"processingTime": "1 second"},
                             name_prefix="doomed")

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    failing = (spark.readStream.schema(read_fix_files(spark, inp).schema).json(inp).writeStream
               .option("checkpointLocation", f"{tmp_dir}/chk-fail").foreachBatch(fail).start())
    job.monitor = failing
    with pytest.raises(Exception):
        job.await_termination()
    assert not job.processed.isActive and not job.statistics.isActive


def _land_positions(spark, rows, folder, mtime):
    df = positions_df(spark, rows).coalesce(1)
    df.write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        if name.startswith("part-") and os.path.getmtime(os.path.join(folder, name)) > mtime:
            os.utime(os.path.join(folder, name), (mtime, mtime))


def test_stream_enrichment_equals_batch_across_batches_and_restart(spark, tmp_dir):
    rows = []
    for track in (1, 2, 3):
        for seq in range(1, 13):
            rows.append((track, seq * 2, 1000 + seq * 5 - (seq % 4 == 0) * 7, (seq * 1.7) % 20 - 10, seq * 0.3))
    rows.append((2, 4, 1000 + 2 * 5, (2 * 1.7) % 20 - 10, 0.6))  # a redelivered copy
    chunks = [sorted(rows, key=lambda r: r[1])[i::1] for i in range(1)][0]
    parts = [[r for r in chunks if r[1] <= 8], [r for r in chunks if 8 < r[1] <= 16], [r for r in chunks if r[1] > 16]]
    inp, out, chk = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/chk"
    now = time.time() - 100
    schema = positions_df(spark, rows[:1]).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inp)
        q = write_json_stream(enrich_track_stream(stream), out, chk, "enriched_positions",
                              trigger={"availableNow": True}, fmt="parquet")
        q.awaitTermination()

    _land_positions(spark, parts[0], inp, now)
    _land_positions(spark, parts[1], inp, now + 1)
    run()
    _land_positions(spark, parts[2], inp, now + 2)
    run()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, enrich_track(positions_df(spark, rows)).collect()))
    assert got == want


def test_stream_enrichment_pairs_many_tracks_at_once(spark, tmp_dir):
    tracks, now = 4 * TRACK_GROUPS, time.time() - 100
    rows = [(track, seq, seq * 10 + track % 7, None if seq == 2 else seq * 1.5, track * 0.1)
            for seq in range(1, 7) for track in range(tracks) if (track + seq) % 3]
    _land_positions(spark, [r for r in rows if r[1] <= 3], f"{tmp_dir}/in", now)
    _land_positions(spark, [r for r in rows if r[1] >= 3], f"{tmp_dir}/in", now + 1)
    stream = spark.readStream.schema(positions_df(spark, rows[:1]).schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in")
    query = write_json_stream(enrich_track_stream(stream), f"{tmp_dir}/out", f"{tmp_dir}/chk", "many_tracks",
                              trigger={"availableNow": True}, fmt="parquet")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= TRACK_GROUPS
    order = ["track_id", "seq"]
    got = spark.read.parquet(f"{tmp_dir}/out").orderBy(*order).collect()
    assert got == enrich_track(positions_df(spark, rows)).orderBy(*order).collect()


def test_fix_files_read_back_from_a_stream_sink_once_each(spark, tmp_dir):
    inp, now = f"{tmp_dir}/in", time.time() - 100
    _land(inp, "a.json", [_fix(1), _fix(1), {"latitude": None, "timestamp": BASE}], now)
    stream = spark.readStream.schema(read_fix_files(spark, inp).schema).json(inp)
    write_json_stream(stream, f"{tmp_dir}/out", f"{tmp_dir}/chk", "copy", trigger={"availableNow": True}).awaitTermination()
    back = read_fix_files(spark, f"{tmp_dir}/out")
    assert back.count() == 3 and back.where(F.col("latitude").isNull()).count() == 1
    text = "".join(open(os.path.join(f"{tmp_dir}/out", n)).read() for n in os.listdir(f"{tmp_dir}/out")
                   if n.endswith(".json"))
    assert "null" not in text


ONCE = {"availableNow": True}


def test_a_run_in_parts_writes_the_statistics_of_one_run(spark, tmp_dir):
    # The fix at 50 s is late only for a limit that moved ahead when the first part stopped.
    deliveries, now = [[0, 30], [140], [50], [400]], time.time() - 100
    for i, batch in enumerate(deliveries):
        _land(f"{tmp_dir}/all", f"f{i}.json", [_fix(t) for t in batch], now + i)
    whole = run_fix_analysis(spark, f"{tmp_dir}/all", f"{tmp_dir}/whole", console=False, max_files_per_trigger=1)
    for part in (range(2), range(2, 4)):
        for i in part:
            _land(f"{tmp_dir}/in", f"f{i}.json", [_fix(t) for t in deliveries[i]], now + i)
        job = run_fix_analysis(spark, f"{tmp_dir}/in", f"{tmp_dir}/parts", console=False, max_files_per_trigger=1,
                               more_to_come=part.stop == 2)
    assert _stats(spark, job) == _stats(spark, whole) == {"00": 3, "02": 1}


def test_event_time_log_gives_the_watermark_after_each_batch(spark, tmp_dir):
    now = time.time() - 100
    for i, batch in enumerate([['{"latit'], [_fix(30)], [_fix(10)], [_fix(90), _fix(60)]]):
        _land(f"{tmp_dir}/in", f"f{i}.json", batch, now + i)
    processed = process_fixes(read_fix_stream(spark, f"{tmp_dir}/in", 1))
    monitoring.start_event_time_log(processed, f"{tmp_dir}/log", f"{tmp_dir}/chk", trigger=ONCE).awaitTermination()
    seconds = [F.unix_seconds(c) - BASE for c in ("max_event_time", "watermark")]
    found = monitoring.watermarks(spark, f"{tmp_dir}/log").orderBy("batch").select("batch", *seconds).collect()
    assert list(map(tuple, found)) == [(0, None, None), (1, 30, 20), (2, 30, 20), (3, 90, 80)]


def test_late_rows_are_those_the_statistics_dropped(spark, tmp_dir):
    now = time.time() - 100
    for i, batch in enumerate([[0, 59], [130], [140], [20, 21], [300]]):
        _land(f"{tmp_dir}/in", f"f{i}.json", [_fix(t) for t in batch], now + i)
    job = run_fix_analysis(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", console=False, max_files_per_trigger=1)
    processed = spark.read.schema("event_time timestamp").json(job.paths["processed"])
    statistics = spark.read.schema("window_start timestamp, data_points long").json(job.paths["statistics"])
    late = monitoring.late_rows(processed, statistics).collect()
    dropped = sum(s["numRowsDroppedByWatermark"] for p in job.statistics.recentProgress for s in p["stateOperators"])
    assert [(row.window_start.strftime("%M"), row.late_rows) for row in late] == [("00", 2)]
    assert dropped >= 1


def test_hemisphere_counts_keep_running(spark, tmp_dir):
    now = time.time() - 100
    for i, batch in enumerate([[_fix(0, 1.0, 1.0)], [_fix(1, 1.0, 1.0), _fix(2, -1.0, 1.0)]]):
        _land(f"{tmp_dir}/in", f"f{i}.json", batch, now + i)
    counts = monitoring.hemisphere_counts(process_fixes(read_fix_stream(spark, f"{tmp_dir}/in", 1)))
    monitoring.write_versions(counts, f"{tmp_dir}/out", f"{tmp_dir}/chk", "counts", "complete", ONCE).awaitTermination()
    latest = monitoring.latest_version(spark, f"{tmp_dir}/out")
    assert sorted(map(tuple, latest.collect())) == [("North", "East", 2), ("South", "East", 1)]


def test_collector_stream_lands_the_fixes_of_successful_polls(spark, tmp_dir):
    def body(seq, message="success"):  # a made-up API response
        place = {"latitude": str(seq * 0.5), "longitude": seq * 0.25}
        return json.dumps({"message": message, "timestamp": 1000 + seq * 5, "iss_position": place})

    rows = [(track, seq, body(seq, "failure" if seq == 3 else "success")) for track in (1, 2) for seq in range(1, 7)]
    rows += [(1, 7, "<html>busy</html>"), (1, 6, body(6))]
    payloads = spark.createDataFrame(rows, "track_id long, seq long, body string").withColumn(
        "received_at", F.timestamp_seconds(F.col("seq") * 5 + 1001))
    payloads.coalesce(1).write.parquet(f"{tmp_dir}/in")
    stream = spark.readStream.schema(payloads.schema).parquet(f"{tmp_dir}/in")
    start_collector(stream, f"{tmp_dir}/out", f"{tmp_dir}/chk", trigger=ONCE).awaitTermination()
    want = enrich_track(accepted_positions(payloads))
    got = spark.read.schema(want.schema).json(f"{tmp_dir}/out")
    assert got.count() == 10
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
