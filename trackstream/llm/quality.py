"""Quality classifier: quadratic discriminant analysis over document statistics.

Each class (1 good, 0 poor) is a normal distribution over transformed
statistics of the text.  Its covariance is shrunk towards the pooled one and
towards its own diagonal, which keeps it regular when a class is small.  A
document's score is the share of class 1 in the two densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstream.session import ship_package

STATISTICS = ("upper_case", "digits", "symbols", "word_length", "repeated_words", "doubled_words")
#: A share starts from this much ordinary text, so that very short texts look ordinary rather than extreme.
ORDINARY_CHARS, ORDINARY_WORDS = 50, 10
TO_POOLED = 0.1
TO_DIAGONAL = 0.05

_LETTER, _UPPER, _DIGIT, _BLANK, _PLAIN, _SYMBOL = range(6)


def _character_kinds() -> np.ndarray:
    """Kind of each character of the basic plane; sentence punctuation is plain, other marks are symbols."""
    kinds = np.full(0x10000, _SYMBOL, np.uint8)
    for code in range(0x10000):
        char = chr(code)
        if char.isupper():
            kinds[code] = _UPPER
        elif char.isalpha():
            kinds[code] = _LETTER
        elif char.isdigit():
            kinds[code] = _DIGIT
        elif char.isspace():
            kinds[code] = _BLANK
        elif char in ".,;:'\"()-?¿¡":
            kinds[code] = _PLAIN
    return kinds


def text_statistics(text: str, kinds: np.ndarray) -> list[float]:
    """The ``STATISTICS`` of one text: logarithms of lengths and of smoothed shares."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.bincount(kinds[np.minimum(codes, 0xFFFF)], minlength=6)
    words = text.split()
    chars, n = len(text), len(words)
    letters = found[_UPPER] + found[_LETTER]
    return [
        math.log((found[_UPPER] + 0.03 * ORDINARY_CHARS) / (letters + ORDINARY_CHARS)),
        math.log((found[_DIGIT] + 0.01 * ORDINARY_CHARS) / (chars + ORDINARY_CHARS)),
        math.log((found[_SYMBOL] + 0.01 * ORDINARY_CHARS) / (chars + ORDINARY_CHARS)),
        math.log((chars - found[_BLANK] + 5 * ORDINARY_WORDS) / (n + ORDINARY_WORDS)),
        math.log((n - len(set(words)) + 0.3 * ORDINARY_WORDS) / (n + ORDINARY_WORDS)),
        math.log((sum(map(eq, words, words[1:])) + 0.02 * ORDINARY_WORDS) / (n + ORDINARY_WORDS)),
    ]


def text_statistics_column(text: Column) -> Column:
    """The ``STATISTICS`` of each whole text as an array; a null text counts as empty."""

    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = _character_kinds()
        for texts in batches:
            yield texts.map(lambda text: text_statistics(text or "", kinds))

    return F.pandas_udf(statistics, "array<double>")(text)


class QualityClass(NamedTuple):
    """One class's normal distribution: ``whiten`` is the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log of class share times density, up to a constant: half the squared Mahalanobis distance counts against it."""
        return self.log_scale - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str) -> tuple[QualityClass, QualityClass] | None:
    """Poor and good class, from all documents that ``labels(doc_id, <label>)`` marks 0 or 1.

    Means and covariances are aggregated on the cluster.  Returns None unless
    each class has at least two rows.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    # Texts are measured where they are read; only the statistics travel to their labels.
    measured = docs.select("doc_id", text_statistics_column(F.col("text")).alias("x")).join(known, "doc_id")
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    moments = measured.groupBy("label").agg(
        F.count("*").alias("rows"),
        F.array(*[F.avg(F.col("x")[i]) for i in range(size)]).alias("mean"),
        F.array(*[F.covar_samp(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("covariance"),
    )
    found = {row["label"]: row for row in moments.collect() if row["rows"] > 1}
    if len(found) < 2:
        return None
    rows = np.array([found[k]["rows"] for k in (0, 1)], float)
    own = np.zeros((2, size, size))
    for k in (0, 1):
        for (i, j), value in zip(pairs, found[k]["covariance"], strict=True):
            own[k, i, j] = own[k, j, i] = value
    pooled = np.tensordot(rows, own, 1) / rows.sum()
    classes = []
    for k in (0, 1):
        shrunk = (1 - TO_POOLED) * own[k] + TO_POOLED * pooled
        # The small constant keeps a statistic that never varies from making the matrix singular.
        shrunk = (1 - TO_DIAGONAL) * shrunk + np.diag(TO_DIAGONAL * np.diag(shrunk) + 1e-6)
        factor = np.linalg.cholesky(shrunk)
        log_scale = float(np.log(rows[k] / rows.sum()) - np.log(np.diag(factor)).sum())
        classes.append(QualityClass(np.array(found[k]["mean"]), np.linalg.inv(factor), log_scale))
    return classes[0], classes[1]


def quality_score(text: Column, classes: tuple[QualityClass, QualityClass] | None) -> Column:
    """Score of each whole text from 0 to 1, higher for good ones; 0.5 for all without fitted classes.

    A null text counts as empty, and an empty text gets the score of its statistics like any other.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = _character_kinds()
        for texts in batches:
            if classes is None or texts.empty:
                yield pd.Series(0.5, index=texts.index, dtype=float)
                continue
            rows = np.array([text_statistics(text or "", kinds) for text in texts])
            odds = classes[1].log_density(rows) - classes[0].log_density(rows)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), index=texts.index)

    return F.pandas_udf(score, "double")(text)
