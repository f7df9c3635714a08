"""The corpus pipeline: from raw documents to a clean training mix.

Each stage takes the documents that its predecessor kept and decides on all of
them.  ``run`` writes every stage's result as Parquet under the session's
shared checkpoint folder and reads it again for the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstream.llm.contamination import benchmark_passages
from trackstream.llm.mixing import flattened_shares, mix_sources
from trackstream.llm.near_duplicates import near_duplicate_classes
from trackstream.llm.quality import fit_quality, quality_score
from trackstream.llm.repeated_lines import remove_repeated_lines
from trackstream.session import scratch_dir
from trackstream.sources import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all labelled documents of the folder."""
    classes = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "quality")
    return docs.where(quality_score(F.col("text"), classes) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that came before; ``n_chars`` follows, and documents of which nothing is left are dropped."""
    cut = remove_repeated_lines(docs).where("size(removed_ranges) = 0 or trim(text) != ''")
    return cut.withColumn(
        "n_chars", F.when(F.size("removed_ranges") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each class of near duplicates, and one row of exact repeats.

    A row without an id stays unless it repeats another row without one.
    """
    others = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; rows without an id can't be named and stay."""
    leaks = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, sources mixed by the square root of their size."""
    return mix_sources(docs, flattened_shares(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("mix_slot", "mix_rank")
