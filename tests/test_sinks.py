import glob
import os

from pyspark.sql import functions as F

from tests import compare
from trackstream.plans import batch
from trackstream.sinks.files import compact_landed_files, land_fixes
from trackstream.sources.fix_records import read_fix_files
from trackstream.sources.tables import read_table


def test_landing_appends_many_records_per_file(spark, tmp_dir):
    fixes = batch.enriched_positions(spark, compare.data_dir("sf0.001"))
    n = fixes.count()
    land_fixes(fixes, tmp_dir)
    first_files = set(glob.glob(f"{tmp_dir}/*.json"))
    land_fixes(fixes, tmp_dir)
    back = read_fix_files(spark, tmp_dir)
    assert back.count() == 2 * n
    assert first_files <= set(glob.glob(f"{tmp_dir}/*.json"))
    assert len(first_files) < n / 10
    assert back.where(F.col("fetch_time").isNotNull() | F.col("altitude_km").isNotNull()).count() == 0


def test_compaction_keeps_records_and_sources(spark, tmp_dir):
    lines = read_table(spark, compare.data_dir("sf0.001"), "fix_lines")
    src = f"{tmp_dir}/src"
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    os.makedirs(src)
    for i, (name, body) in enumerate(sorted(files.items())):
        with open(f"{src}/{i:04d}.json", "w") as f:
            f.write("\n".join(body) + "\n")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{src}/*")}
    compact_landed_files(spark, src, f"{tmp_dir}/dst", f"{tmp_dir}/chk", target_files=3)
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{src}/*")} == before
    assert len(glob.glob(f"{tmp_dir}/dst/part-*")) <= 3 < len(before)
    a = sorted(map(str, read_fix_files(spark, f"{tmp_dir}/dst").collect()))
    b = sorted(map(str, read_fix_files(spark, src).collect()))
    assert a == b


def test_export_is_partitioned_by_event_date(spark, tmp_dir):
    out = batch.processed_fix_export(spark, compare.data_dir("sf0.001"), export=tmp_dir)
    dirs = glob.glob(f"{tmp_dir}/run-*/event_date=*")
    assert len(dirs) == out.select("event_date").distinct().count() > 1


def test_a_second_run_into_one_folder_gives_the_same_result(spark, tmp_dir):
    folder = compare.data_dir("sf0.001")
    exports = [batch.processed_fix_export(spark, folder, export=f"{tmp_dir}/export").count() for _ in range(2)]
    assert exports[0] == exports[1] > 0
    polls = [batch.payload_validation(spark, folder, outcomes=f"{tmp_dir}/polls").groupBy().sum("polls").first() for _ in range(2)]
    assert polls[0] == polls[1]
