"""Plan shape: built-in expressions only, pruned scans, one shuffle of the positions."""

import re

import pytest

from tests import compare
from trackstream.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "minute_statistics_from_positions", "enriched_track", "decode_positions_query", "window_statistics_query",
    "orbit_phase_segments", "close_approaches", "nearest_landmark", "fix_line_validation",
])
def test_batch_plans_run_no_python(spark, name):
    df = getattr(batch, name)(spark, compare.data_dir("sf0.001"))
    text = _plan(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_scans_read_only_needed_columns(spark):
    text = _plan(batch.track_summary(spark, compare.data_dir("sf0.001")))
    assert "ReadSchema: struct<track_id:bigint,seq:bigint,timestamp:bigint>" in text
    assert "received_at" not in text.split("collector_runs")[0]


def test_enrichment_shuffles_the_positions_once(spark):
    df = batch.enriched_track(spark, compare.data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    # One scan and one shuffle of the positions; the block summary reuses it.
    assert final.count("FileScan parquet") == 1, final
    shuffles = set(re.findall(r"REPARTITION_BY_COL, \[plan_id=(\d+)\]", final))
    assert len(shuffles) == 1, final
    assert "ReusedExchange" in final, final
