"""Hashes of the words and word shingles of many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z in lower case.  All work is on arrays over the bytes of a
chunk of texts, so a text of any length is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    out = np.full(2 * CHUNK_BYTES, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    known = _first_powers(base)
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return known[:n]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets of the texts in them) for runs of texts of about ``CHUNK_BYTES``; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a chunk, and where each text's words begin among them (one more entry than texts)."""
    n = len(data)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _powers(_PRIME, n), out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * _powers(_INVERSE, n + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text of a chunk, its distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words gives its whole word sequence as one shingle; one without words gives none.
    """
    words, first = word_hashes(data, offsets)
    run = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        run = mixed(run + words[k : k + len(run)] + np.uint64(k + 1))
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(run[a : b - size + 1])
        elif b > a:
            short = np.zeros(1, dtype=np.uint64)
            for k, word in enumerate(words[a:b]):
                short = mixed(short + word + np.uint64(k + 1))
            yield mixed(short + np.uint64(b - a))
        else:
            yield np.empty(0, dtype=np.uint64)
