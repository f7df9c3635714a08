"""Hashes of the words and word runs of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Texts are hashed together up to so many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_RNG = np.random.default_rng(20)
#: One 64-bit value for each byte, with A-Z equal to a-z.
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
#: Words end at a space or at one of the controls from tab to carriage return.
IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PLACE_FACTORS = _RNG.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse modulo 2 ** 64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    return found[0], found[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(data) >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def _word_hashes(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and where each text's words begin (and the last one's end)."""
    data = np.frombuffer(b"\n".join([*chunk, b""]), dtype=np.uint8)
    powers, inverse = _powers(1 << max(len(data).bit_length(), CHUNK_BYTES.bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    edges = np.flatnonzero(np.diff(IS_BLANK[data], prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    hashes = _mixed((sums[stops] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([0, *[len(text) + 1 for text in chunk]])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``width`` words, A-Z read as a-z.

    A text of fewer words is one run by itself; a text without words, or a null, has none.
    """
    for chunk in _chunks(texts):
        hashes, bounds = _word_hashes(chunk)
        runs = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
        for place in range(width):
            runs += hashes[place : place + len(runs)] * PLACE_FACTORS[place]
        runs = _mixed(runs).view(np.int64)
        for start, stop in zip(bounds, bounds[1:], strict=False):
            if stop - start >= width:
                yield np.unique(runs[start : stop - width + 1])
            elif stop > start:
                short = hashes[start:stop] * PLACE_FACTORS[width : width + stop - start]
                yield _mixed(short.sum(keepdims=True)).view(np.int64)
            else:
                yield np.zeros(0, dtype=np.int64)
