"""Toxicity classifier that doesn't mind which group a sentence mentions.

A logistic model over the words that a text contains, and over their first
letters, which also catch forms of a word that training has not seen.  Swapping an identity
term in a labelled sentence for another term of its group should not change
the score, so every such change is penalised in training, in proportion to how
often the term occurs.  Groups hold a neutral term too, which keeps the terms'
common weight near that of an ordinary word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.session import ensure_checkpoint_dir, ship_package

#: Labelled rows that are used for training, about: a random sample of them if there are more.
SAMPLE_ROWS = 10_000
VOCABULARY = 300
#: Words in fewer sampled texts are not learned.
LEAST_TEXTS = 5
RIDGE = 0.1
#: Numbers of first letters that stand for a word's stem.
STEM_LETTERS = (4, 5)
SWAP_PENALTY = 10.0

#: Terms that name a group of people, by kind and language; the last of each row is neutral.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "local"),
    ("black", "white", "asian", "african", "european", "american", "arab", "latino", "local"),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
    ("blind", "deaf", "disabled", "autistic", "young", "old", "local"),
    ("frauen", "männer", "mädchen", "jungen", "leute"),
    ("muslime", "christen", "juden", "ausländer", "flüchtlinge", "leute"),
    ("femmes", "hommes", "filles", "garçons", "gens"),
    ("musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "gens"),
    ("mujeres", "hombres", "chicas", "chicos", "gente"),
    ("musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "gente"),
)
TERMS = frozenset(term for group in IDENTITY_TERMS for term in group)
WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")


class ToxicityModel(NamedTuple):
    """Weight of each learned word, and the score of a text that has none of them."""

    weights: dict[str, float]
    bias: float


def features(text: str | None) -> set[str]:
    """The different words of a text in lower case, and their stems, marked by a dash; identity terms have no stem."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*[{word[:letters] + "-" for word in words - TERMS if len(word) > letters} for letters in STEM_LETTERS])


def features_column(text: Column, among: list[str] | None = None) -> Column:
    """The features of each text, or those of a list that it has."""
    wanted = None if among is None else frozenset(among)

    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(features(text) if wanted is None else features(text) & wanted))

    return F.pandas_udf(find, "array<string>")(text)


def identity_mentions(texts: pd.Series) -> pd.Series:
    """The identity terms of each text, once for every sentence that has them."""
    def mentions(text: str | None) -> list[str]:
        sentences = SENTENCE_END.split((text or "").lower())
        return [term for sentence in sentences for term in TERMS.intersection(WORD.findall(sentence))]

    return texts.map(mentions)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels(doc_id, <label>)`` marks 0 or 1; others are passed over.

    About ``sample_rows`` labels are used, picked by a hash of their id.  Words
    are counted on the cluster; the solver gets the indices of up to
    ``VOCABULARY`` informative words for each sampled row.  With no labelled
    rows every score is 0.5.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    rows = known.count()
    if not rows:
        return ToxicityModel({}, 0.0)
    steps = 1 << 40
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(steps * min(1.0, sample_rows / rows)))
    # The sample is bounded, so its ids can go to every task and the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label").checkpoint()
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    mentions_of = F.pandas_udf(identity_mentions, "array<string>")
    mentioned = sample.select(F.explode(mentions_of("text")).alias("term")).groupBy("term").count().collect()
    swaps = {row["term"]: row["count"] for row in mentioned}
    words = sample.select("label", F.explode(features_column(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("k"))
    informative = (
        counts.where(F.col("n") >= LEAST_TEXTS)
        .orderBy(_association(F.col("n"), F.col("k"), total, toxic).desc(), "word")
        .limit(VOCABULARY)
        .collect()
    )
    groups = [group for group in IDENTITY_TERMS if any(term in swaps for term in group)]
    learned = sorted({row["word"] for row in informative} | {term for group in groups for term in group})
    held = sample.select("label", features_column(F.col("text"), learned).alias("words")).collect()
    return _solve(learned, [row["words"] for row in held], np.array([row["label"] for row in held], float), swaps)


def _association(n: Column, k: Column, total: int, toxic: int) -> Column:
    """How far the toxic share among texts with a word is from the share among all, in standard errors."""
    share = (toxic + 1) / (total + 2)
    return F.abs(k - n * share) / F.sqrt(n * share * (1 - share))


def _solve(words: list[str], texts: list[list[str]], labels: np.ndarray, swaps: dict[str, int]) -> ToxicityModel:
    """Newton's method on the logistic loss, a ridge, and the squared score changes of all swaps."""
    at = {word: index for index, word in enumerate(words)}
    size = len(words) + 1  # the last is the bias
    x = np.zeros((len(texts), size), np.float32)
    x[:, -1] = 1
    for row, present in enumerate(texts):
        x[row, [at[word] for word in present]] = 1
    penalty = np.diag([RIDGE] * (size - 1) + [1e-6])
    for group in IDENTITY_TERMS:
        for term in group:
            for other in group:
                if swaps.get(term) and other != term:
                    change = np.zeros(size)
                    change[at[term]], change[at[other]] = -1, 1
                    penalty += SWAP_PENALTY * swaps[term] / (len(group) - 1) * np.outer(change, change)
    w = np.zeros(size)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ w
        curvature = x.T @ (x * np.maximum(p * (1 - p), 1e-6)[:, None].astype(np.float32)) + penalty
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel({word: float(w[index]) for word, index in at.items()}, float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; a null or empty text has the score of a text without learned words."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        learned = model.weights.keys()

        def one(text: str | None) -> float:
            present = learned & features(text)
            total = model.bias + math.fsum(model.weights[word] for word in present)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

        for texts in batches:
            yield texts.map(one).astype(float)

    return F.pandas_udf(score, "double")(text)
