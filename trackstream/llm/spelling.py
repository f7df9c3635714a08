"""Rare words grouped with the frequent word that they misspell.

Words are points: how often each letter stands in them.  One inserted, deleted
or replaced letter moves a point by at most one up and one down, so the words
near another one lie in a small box around it.  K-d trees over the points of
each word length are searched for those boxes, and the order of the letters
decides.  An upper tree, built from a bounded sample, deals the words to tasks; every word is
in the search, whatever the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.session import ensure_checkpoint_dir, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_WORDS = 2
#: A word is another one's misspelling only if that one is so many times as frequent.
FREQUENCY_RATIO = 10
#: Words that shape the upper trees, words that one task should search, and points in a leaf of its tree.
SAMPLE_WORDS = 50_000
TASK_WORDS = 30_000
LEAF_WORDS = 48
#: Letters a-z have their own dimension, accented ones share the last six.
DIMENSIONS = 32
MOST_OF_A_LETTER = 100


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """One column of letter counts for each row of code points; counts end at 100."""
    places = np.where(codes < 128, (codes - np.uint8(97)) % 26, 26 + codes % 6)
    cells = places.astype(np.int64) * len(codes) + np.arange(len(codes))[:, None]
    counts = np.bincount(cells.ravel(), minlength=len(codes) * DIMENSIONS)
    return np.minimum(counts, MOST_OF_A_LETTER).astype(np.int8).reshape(DIMENSIONS, -1)


def code_points(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each word of the given length."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), length)


@dataclass
class Node:
    """A part of a tree: cut in two along an axis, or a leaf with members and the box that just holds them."""

    axis: int = -1
    cut: int = 0
    parts: tuple[Node, Node] | None = None
    number: int = -1
    members: np.ndarray | None = None
    box: tuple[np.ndarray, np.ndarray] | None = None


def grow_tree(points: np.ndarray, leaf_size: int) -> tuple[Node, list[Node]]:
    """A k-d tree over ``points`` (one a column) and its leaves.  Equal points stay in one leaf."""
    leaves: list[Node] = []

    def grow(members: np.ndarray) -> Node:
        own = points[:, members]
        spread = own.var(axis=1) if len(members) > leaf_size else np.zeros(1)
        if spread.max() == 0:
            box = (own.min(axis=1), own.max(axis=1)) if len(members) else None
            leaves.append(Node(number=len(leaves), members=members, box=box))
            return leaves[-1]
        axis = int(spread.argmax())
        cut = min(int(np.median(own[axis])), int(own[axis].max()) - 1)
        return Node(axis, cut, (grow(members[own[axis] <= cut]), grow(members[own[axis] > cut])))

    return grow(np.arange(points.shape[1])), leaves


def reach_leaves(tree: Node, points: np.ndarray, up: int, down: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves whose space has points at most ``up`` above and ``down`` below some of ``points``, with the numbers of those.

    Only the distance along the axis of a cut changes from a node to its parts, so it is carried along.
    """
    everyone = np.arange(points.shape[1])
    nothing = np.zeros(len(everyone), dtype=np.int8)
    waiting = [(tree, everyone, nothing, nothing, {})]
    while waiting:
        node, asking, rises, falls, bounds = waiting.pop()
        if node.parts is None:
            yield node, asking
            continue
        values = points[node.axis][asking]
        low, high = bounds.get(node.axis, (0, MOST_OF_A_LETTER))
        to_low = falls + np.maximum(values - node.cut, 0) - np.maximum(values - high, 0)
        to_high = rises + np.maximum(node.cut + 1 - values, 0) - np.maximum(low - values, 0)
        near_low, near_high = to_low <= down, to_high <= up
        for part, near, far_up, far_down, span in (
            (node.parts[0], near_low, rises, to_low, (low, node.cut)),
            (node.parts[1], near_high, to_high, falls, (node.cut + 1, high)),
        ):
            if near.any():
                waiting.append((part, asking[near], far_up[near], far_down[near], {**bounds, node.axis: span}))


def near_box(points: np.ndarray, box: tuple[np.ndarray, np.ndarray], up: int, down: int) -> np.ndarray:
    """Which ``points`` have a box at most ``up`` above and ``down`` below them."""
    low, high = box
    rises = np.maximum(low[:, None] - points, 0).sum(axis=0, dtype=np.int16)
    return (rises <= up) & (np.maximum(points - high[:, None], 0).sum(axis=0, dtype=np.int16) <= down)


def one_edit_apart(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Whether words of code points (one a row) differ by exactly one inserted, deleted or replaced letter."""
    if ours.shape[1] == theirs.shape[1]:
        return np.count_nonzero(ours != theirs, axis=1) == 1
    shorter, longer = (ours, theirs) if ours.shape[1] < theirs.shape[1] else (theirs, ours)
    # The words agree up to some place, and behind it with a shift of one.
    front = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1)
    back = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1)
    return np.count_nonzero(front, axis=1) + np.count_nonzero(back, axis=1) >= shorter.shape[1]


#: How a word's letter counts may differ from those of a near word that is shorter, as long, or longer: up, down.
REACH = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def near_words(block: pd.DataFrame) -> pd.DataFrame:
    """For the asking words of a block: how many of its other words are near, and the most frequent of these."""
    points, asking = block[~block["asks"]].sort_values("word"), block[block["asks"]]
    askers, near = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    if len(points):
        length = int(points["cell_length"].iloc[0])
        codes = code_points(list(points["word"]), length)
        tree, _ = grow_tree(letter_counts(codes), LEAF_WORDS)
        for own_length, rows in asking.reset_index().groupby(asking["word"].str.len().to_numpy()).indices.items():
            own_codes = code_points(list(asking["word"].iloc[rows]), own_length)
            own_points = letter_counts(own_codes)
            up, down = REACH[length - own_length]
            for leaf, reaching in reach_leaves(tree, own_points, up, down):
                reaching = reaching[near_box(own_points[:, reaching], leaf.box, up, down)]
                a, b = np.repeat(reaching, len(leaf.members)), np.tile(leaf.members, len(reaching))
                found = np.flatnonzero(one_edit_apart(own_codes[a], codes[b]))
                askers.append(rows[a[found]])
                near.append(b[found])
    askers, near = np.concatenate(askers), np.concatenate(near)
    counts = points["n"].to_numpy()
    # The points are in code-point order, so the smaller of two equally frequent words comes first.
    order = np.lexsort((near, -counts[near], askers))
    asked, first, sizes = np.unique(askers[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pd.DataFrame(
        {
            "word": asking["word"].to_numpy(dtype=object)[asked],
            "n_near": sizes,
            "form": points["word"].to_numpy(dtype=object)[best],
            "form_n": counts[best],
        }
    ).astype({"word": object, "form": object})


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least seven letters in ``docs(doc_id, text)``, A-Z lower-cased."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"({LETTERS}{{{LEAST_LETTERS},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` for every word of at least seven letters that occurs at least twice."""
    long_enough = words.where(F.length("word") >= LEAST_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_WORDS)


class Dealer:
    """Deals the words to blocks so that each word meets all words near it in exactly one of them."""

    def __init__(self, sample: list[str], words: int):
        """``sample`` shapes the upper trees of all ``words``; lengths that it lacks have one cell."""
        share = len(sample) / max(words, 1)
        names = pd.Series(sample, dtype=object)
        self.trees: dict[int, tuple[Node, np.ndarray]] = {}
        for length, group in names.groupby(names.str.len()):
            tree, leaves = grow_tree(letter_counts(code_points(list(group), length)), max(int(TASK_WORDS * share), 1))
            # Words of equal letters can't be parted by their points; a large group of them is parted by a hash.
            parts = np.array([len(leaf.members) // (2 * TASK_WORDS * share) + 1 for leaf in leaves], dtype=np.int64)
            self.trees[length] = tree, parts

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = batch["word"].to_numpy(dtype=object)
            hashes = (pd.util.hash_array(names, categorize=False) >> 1).astype(np.int64)
            dealt = []
            for length, rows in batch.groupby(batch["word"].str.len().to_numpy()).indices.items():
                points = letter_counts(code_points(list(names[rows]), length))
                dealt.append(self._cells(rows, points, length, 0, 0, hashes, asks=False))
                for other in (length - 1, length, length + 1):
                    if other >= LEAST_LETTERS:
                        dealt.append(self._cells(rows, points, other, *REACH[other - length], hashes, asks=True))
            if dealt:
                rows, *places = (np.concatenate(values) for values in zip(*dealt, strict=True))
                frame = pd.DataFrame(dict(zip(("cell_length", "cell", "pair", "asks"), places, strict=True)))
                frame.insert(0, "n", batch["n"].to_numpy()[rows])
                frame.insert(0, "word", pd.Series(names[rows], dtype=object))
                yield frame

    def _cells(self, rows, points, length: int, up: int, down: int, hashes, asks: bool) -> tuple[np.ndarray, ...]:
        """Rows of a batch, and the blocks of one tree in which they ask or are asked for."""
        tree, parts = self.trees.get(length, (Node(number=0), np.ones(1, dtype=np.int64)))
        reached = list(reach_leaves(tree, points, up, down))
        found = rows[np.concatenate([members for _, members in reached])]
        cells = np.repeat([leaf.number for leaf, _ in reached], [len(members) for _, members in reached])
        copies = parts[cells]
        other = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        found, cells, copies = (np.repeat(values, copies) for values in (found, cells, copies))
        own = hashes[found] % copies
        pair = own * copies + other if asks else other * copies + own
        return found, np.full(len(found), length), cells, pair, np.full(len(found), asks)


def nearest_forms(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for each of ``words(word, n)`` that has near words.

    ``form`` is the most frequent near word; of equally frequent ones, the first in code-point order.
    """
    count = words.count()
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(max(count, 1))) < SAMPLE_WORDS).select("word").toPandas()
    dealer = Dealer(list(sample["word"]), count)
    blocks = words.mapInPandas(dealer, "word string, n bigint, cell_length int, cell int, pair int, asks boolean")
    found = blocks.groupBy("cell_length", "cell", "pair").applyInPandas(near_words, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))
    )


def spelling_roots(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of ``words(word, n)``.

    ``form`` is the most frequent word that differs by exactly one inserted,
    deleted or replaced letter, if it is at least ten times as frequent as the word,
    else null, as is its count ``form_n``.  ``root`` is where forms of forms end; a word
    without a form is its own root.  Words must be different and of at least seven letters.
    """
    ship_package(words.sparkSession)
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    frequent = F.col("form_n") >= FREQUENCY_RATIO * F.col("n")
    formed = words.join(nearest_forms(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts rise tenfold with each form, so chains are short; each round doubles the steps that are followed.
    steps = math.log(max(words.agg(F.max("n")).first()[0] or 1, FREQUENCY_RATIO), FREQUENCY_RATIO)
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        roots = roots.join(onward, F.col("root") == F.col("via"), "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
