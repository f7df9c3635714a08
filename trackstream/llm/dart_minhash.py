"""Minhash signatures, weighted where wanted, by throwing darts.

Every element owns a strip of the plane as wide as its weight, on which darts
fall at places that depend on the element alone.  A dart belongs to one
coordinate of the signature, and the dart that is reached first, counting
upwards, stays there.  Two sets hold the same dart in a coordinate with a
probability equal to their weighted Jaccard similarity.  Only the darts below
a height that a set can be expected to need are made, so the work grows with
its elements plus the length of the signature, not with their product.
"""

from __future__ import annotations

import math

import numpy as np

COORDINATES = 128
BAND_ROWS = 5
BANDS = COORDINATES // BAND_ROWS
#: Words and darts that are worked on at a time, about; a longer text is taken by itself.
CHUNK_SIZE = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
#: Chances of at most 0, 1, 2, ... darts on a unit square.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _FACTORS[0]
    values = (values ^ (values >> np.uint64(27))) * _FACTORS[1]
    return values ^ (values >> np.uint64(31))


def unit(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 out of 64-bit hashes."""
    return (values >> np.uint64(11)).astype(float) * 2.0**-53


def shingles(words: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and hash of each distinct run of ``width`` words, for texts laid end to end.

    A text of fewer words is one run by itself.
    """
    short = np.minimum(lengths, width)
    runs = np.where(lengths > 0, lengths - short + 1, 0)
    owner = np.repeat(np.arange(len(lengths)), runs)
    first = np.repeat(np.cumsum(lengths) - lengths, runs)
    start = first + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = np.zeros(len(owner), np.uint64)
    for at in range(width):
        sums += np.where(at < short[owner], mix(padded[start + at] + _STEP), np.uint64(0)) * _FACTORS[at % 5]
    # One number for set and run together, so that a single sort finds the repeats.
    marked = mix(sums) ^ mix(owner.astype(np.uint64) * _STEP + np.uint64(1))
    _, index = np.unique(marked, return_index=True)
    return owner[index], mix(sums[index])


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """``sets`` x ``size`` heights of the darts that stay; infinite for a set without elements."""
    kept = np.full(sets * size, np.inf)
    total = np.bincount(owner, weight, minlength=sets)
    height = size * (math.log(size) + 2) / np.maximum(total, 1e-9)
    while len(owner):
        wide, high = np.ceil(weight).astype(np.int64), np.ceil(height[owner]).astype(np.int64)
        squares = wide * high
        of = np.repeat(np.arange(len(owner)), squares)
        number = np.arange(len(of)) - np.repeat(np.cumsum(squares) - squares, squares)
        left, below = number // high[of], number % high[of]
        square = mix(element[of] + left.astype(np.uint64) * _FACTORS[2] + below.astype(np.uint64) * _FACTORS[3])
        darts = np.searchsorted(_DARTS, unit(mix(square + _STEP)), side="right")
        dart = np.repeat(np.arange(len(of)), darts)
        turn = np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)
        place = mix(square[dart] + (turn + 2).astype(np.uint64) * _STEP)
        rise = unit(mix(place ^ _FACTORS[4])) + below[dart]
        of = of[dart]
        hit = (unit(place) + left[dart] < weight[of]) & (rise < height[owner[of]])
        coordinate = (mix(place + _FACTORS[3]) % np.uint64(size)).astype(np.int64)
        np.minimum.at(kept, owner[of[hit]] * size + coordinate[hit], rise[hit])
        # Few sets still have an empty coordinate; they throw again, twice as high.
        open_sets = np.isinf(kept.reshape(sets, size)).any(axis=1)
        again = open_sets[owner]
        owner, element, weight = owner[again], element[again], weight[again]
        height = height * 2
    return kept.reshape(sets, size)


def sign_texts(texts: list[np.ndarray], width: int, size: int = COORDINATES) -> np.ndarray:
    """Signatures of texts given as arrays of word hashes; a run counts once, however often the text repeats it."""
    lengths = np.array([len(words) for words in texts], np.int64)
    words = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64).view(np.uint64)
    owner, element = shingles(words, lengths, width)
    return signatures(owner, element, np.ones(len(owner)), len(texts), size)


def chunks(lengths: list[int], size: int = COORDINATES) -> list[tuple[int, int]]:
    """Ranges of texts that need about ``CHUNK_SIZE`` words and darts each."""
    darts = int(size * (math.log(size) + 2))
    ranges, start, held = [], 0, 0
    for at, length in enumerate(lengths):
        if held and held + length + darts > CHUNK_SIZE:
            ranges.append((start, at))
            start, held = at, 0
        held += length + darts
    return [*ranges, (start, len(lengths))] if len(lengths) > start else ranges


def band_hashes(heights: np.ndarray) -> np.ndarray:
    """One number for each band of ``BAND_ROWS`` coordinates; equal only where all of them hold the same darts."""
    marks = mix(heights.view(np.uint64))
    bands = marks.shape[1] // BAND_ROWS
    grouped = marks[:, : bands * BAND_ROWS].reshape(len(marks), bands, BAND_ROWS)
    sums = (grouped * _FACTORS[:BAND_ROWS]).sum(axis=2, dtype=np.uint64)
    return mix(sums + np.arange(1, bands + 1, dtype=np.uint64) * _STEP).view(np.int64)
