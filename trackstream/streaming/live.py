"""Collector and analysis at work together: one lands fixes while the other reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.streaming.collector import start_collector
from trackstream.streaming.pipeline import FixAnalysis, run_fix_analysis

AVAILABLE_NOW = {"availableNow": True}


def run_collection_and_analysis(
    payloads: DataFrame, landing_path: str, output_path: str, checkpoint_root: str, name_prefix: str = "live"
) -> FixAnalysis:
    """Collect all ``payloads`` that are present into ``landing_path``, and analyse what lands until nothing is left.

    The analysis takes up the landed files again and again while the collector
    runs, and once more after it has ended.  It sees only files that the
    collector has committed.  Both keep their own checkpoints, so after a stop of
    either one, the same call goes on without losing or repeating a row.  A
    failure of one stops the other and is raised.
    """
    spark = payloads.sparkSession
    landing = spark._jvm.org.apache.hadoop.fs.Path(landing_path)
    landing.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(landing)

    def analyse(more_to_come: bool) -> FixAnalysis:
        return run_fix_analysis(
            spark, landing_path, output_path, f"{checkpoint_root}/analysis", console=False,
            more_to_come=more_to_come, name_prefix=name_prefix,
        )

    collector = start_collector(
        payloads, landing_path, checkpoint_root, f"{name_prefix}_collector", AVAILABLE_NOW, RAW_FIX_SCHEMA.names
    )
    try:
        while collector.isActive:
            analyse(more_to_come=True)
    finally:
        if collector.isActive:
            collector.stop()
    collector.awaitTermination()
    return analyse(more_to_come=False)
