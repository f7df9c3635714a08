import json
import os
import time

from pyspark.sql import functions as F

from trackstream.streaming.deliveries import delivery_watermarks, run_archive_analysis
from trackstream.streaming.pipeline import run_fix_analysis

BASE = 1704067200
# Seconds of the fixes in each delivery; None is a blank line.
DELIVERIES = [[0, 59], [130], [140], [20, 21, 150], [None], [300], [135, 310], [190, 500], [700]]


def _line(second):
    return "" if second is None else json.dumps({"latitude": 1.0, "longitude": 2.0, "timestamp": BASE + second, "velocity_km_s": 7.0})


def _archive(spark, folder, deliveries, first=0):
    """Three deliveries in each file."""
    os.makedirs(folder, exist_ok=True)
    for start in range(0, len(deliveries), 3):
        rows = [(BASE + first + start + k, _line(t)) for k, times in enumerate(deliveries[start : start + 3]) for t in times]
        lines = spark.createDataFrame(rows, "landed long, line string").select(F.timestamp_seconds("landed").alias("landed_at"), "line")
        lines.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)


def _written(spark, job):
    rows = spark.read.json(job.paths["statistics"]).select("window_start", "data_points").collect()
    return sorted(map(tuple, rows))


def test_an_archive_gives_the_statistics_of_a_live_run(spark, tmp_dir):
    now = time.time() - 100
    os.makedirs(f"{tmp_dir}/live")
    for number, times in enumerate(DELIVERIES):
        with open(f"{tmp_dir}/live/{number}.json", "w") as f:
            f.write("".join(_line(t) + "\n" for t in times))
        os.utime(f"{tmp_dir}/live/{number}.json", (now + number, now + number))
    live = run_fix_analysis(spark, f"{tmp_dir}/live", f"{tmp_dir}/out", console=False, max_files_per_trigger=1)

    _archive(spark, f"{tmp_dir}/archive", DELIVERIES)
    at_once = run_archive_analysis(spark, f"{tmp_dir}/archive", f"{tmp_dir}/at-once", console=False)
    late = sum(p["observedMetrics"]["late"]["late_rows"] for p in at_once.statistics.recentProgress if "late" in p["observedMetrics"])

    _archive(spark, f"{tmp_dir}/parts", DELIVERIES[:3])
    run_archive_analysis(spark, f"{tmp_dir}/parts", f"{tmp_dir}/resumed", console=False, max_files_per_trigger=1, more_to_come=True)
    _archive(spark, f"{tmp_dir}/parts", DELIVERIES[3:], first=3)
    resumed = run_archive_analysis(spark, f"{tmp_dir}/parts", f"{tmp_dir}/resumed", console=False, max_files_per_trigger=1)

    assert _written(spark, at_once) == _written(spark, live) == _written(spark, resumed)
    assert late == 3
    assert spark.read.json(at_once.paths["processed"]).count() == 13


def test_watermarks_follow_the_deliveries_across_days(spark, tmp_dir):
    day = 86400
    rows = [(0, 50), (1, None), (day, 40), (2 * day, 90), (2 * day + 1, 95)]
    log = spark.createDataFrame(rows, "landed long, latest long")
    log.select(F.timestamp_seconds("landed").alias("landed_at"), F.timestamp_seconds("latest").alias("latest")).write.parquet(f"{tmp_dir}/log")
    seconds = [F.unix_seconds(c) for c in ("max_event_time", "watermark", "late_limit")]
    found = delivery_watermarks(spark, f"{tmp_dir}/log").orderBy("delivery").select("delivery", *seconds).collect()
    assert list(map(tuple, found)) == [(1, 50, 40, None), (2, 50, 40, None), (3, 50, 40, 40), (4, 90, 80, 40), (5, 95, 85, 40)]
