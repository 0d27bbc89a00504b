"""Hashes of byte strings and word sequences, computed for many texts at once.

A running sum of byte values times powers of an odd number, modulo 2^64,
gives the hash of any byte range from two of its entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, inverse))


class RangeHashes:
    """Hashes of byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_all(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, by start."""
        count = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of few rows, so that few texts become Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def chunks(texts: Iterable[bytes], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """``texts`` in lists of about ``size`` bytes; a longer text gets a list of its own."""
    found, total = [], 0
    for text in texts:
        if found and total + len(text) > size:
            yield found
            found, total = [], 0
        found.append(text)
        total += len(text)
    if found:
        yield found


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words``-word shingles of each text, as hashes in ascending order.

    Returns all hashes, and where each text's begin (with the end). Words are
    runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words has its whole sequence as its only shingle, one without
    words has none.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, space].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, firsts)
    counts = np.diff(bounds)
    word = RangeHashes(data).of(starts, ends)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = bounds[1:][owner] - np.arange(len(word))
    first = np.arange(len(word)) == bounds[:-1][owner]
    at = np.flatnonzero((left >= words) | first)
    length = np.minimum(left[at], words)
    hashes = np.full(len(at), np.uint64(words))
    for k in range(words):
        inside = length > k
        here = hashes[inside]
        hashes[inside] = mix(here * np.uint64(3) + word[at[inside] + k])
    owner = owner[at]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for start, end in zip(cuts, cuts[1:], strict=False):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
