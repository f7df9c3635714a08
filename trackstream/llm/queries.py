"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, folder)`` and returns the operator's result for
every row of its table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstream.llm import (
    contamination,
    fingerprints,
    main_text,
    merkle_log,
    mixing,
    near_duplicates,
    ngram_join,
    quality,
    repeated_lines,
    spelling,
    toxicity,
    url_rules,
)
from trackstream.sources import read_table

URL_RULES = (
    url_rules.UrlRule("allow", "com"),
    url_rules.UrlRule("block", "example.com", "/en/"),
    url_rules.UrlRule("allow", "www.example.com", "/en/"),
    url_rules.UrlRule("block", "net", "/es/"),
    url_rules.UrlRule("block", "net", "/fr/"),
)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls in the fold that is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is kept out of training to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(folds=5, fold=0)
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out), "toxic")
    return _scored(docs, held_out, toxicity.toxicity_score(F.col("text"), model))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a third of the ids is kept out of training to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(folds=3, fold=1)
    classes = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    return _scored(docs, held_out, quality.quality_score(F.col("text"), classes))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with a few edits."""
    return contamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the URL rules; aliases that no rule fits follow their resource."""
    pages = read_table(spark, folder, "pages")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), URL_RULES, url_rules.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document."""
    found = fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))
    own, edited, following = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    compared = found.withColumns(
        {"near_edited": fingerprints.resemblance(own, edited), "near_next": fingerprints.resemblance(own, following)},
    )
    return compared.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        fingerprints.containment(edited, own, F.col("near_edited")).alias("edited_from_own"),
        fingerprints.distinct_shingles(own).alias("distinct_shingles"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return repeated_lines.remove_repeated_lines(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training order, sources interleaved by the square root of their size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.flattened_shares(docs))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent form of every longer word of the documents that looks like a misspelling of it.

    One run of letters in 31 loses a letter first, picked by a checksum, so that
    known misspellings are among the words.
    """
    runs = spelling.letter_runs(read_table(spark, folder, "documents"))
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = (checksum % F.length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    words = runs.select(F.when(checksum % 31 == 0, cut).otherwise(F.col("word")).alias("word"))
    return spelling.spelling_roots(spelling.vocabulary(words))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents against one root, and whether copies with lower-cased text still pass.

    A third of the ids, picked by a checksum, gets such a copy; the others are verified as they are.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        F.col("lang").alias("tree"),
        "doc_id",
        merkle_log.record_digest(*fields, F.col("text")).alias("node"),
        F.when(tampered, merkle_log.record_digest(*fields, folded)).alias("candidate"),
    )
    proofs = merkle_log.prove_records(leaves)
    folded_root = merkle_log.recomputed_root(F.coalesce("candidate", "node"), F.col("siblings"))
    return proofs.select(
        "doc_id",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.sha2(merkle_log.proof_text(F.col("siblings")).cast("binary"), 256).alias("proof_sha256"),
        folded_root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85% of their four-word runs, as components."""
    return ngram_join.linked_documents(read_table(spark, folder, "documents")).withColumnRenamed("n_ngrams", "n_shingles")
