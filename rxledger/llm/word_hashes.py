"""Hashes of word sequences, and filters by hash that stay small on any data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_OF_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

FILTER_BITS = 26


class WordHashes:
    """64-bit hashes of any runs of consecutive words of one text.

    Prefix sums over the bytes give each run's hash in constant time, the same wherever the
    run stands. Takes about 40 bytes of memory per byte of text.
    """

    def __init__(self, words: list[bytes]):
        self.count = len(words)
        raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        if len(_powers[0]) <= len(raw):
            size = 2 * len(raw) + 1
            for k, base in enumerate((_BASE, _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                _powers[k] = np.cumprod(factors, dtype=np.uint64)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_OF_BYTE[raw] * _powers[0][: len(raw)], out=self._sums[1:])
        self._starts = np.zeros(len(words) + 1, np.int64)
        self._starts[1:] = np.flatnonzero(raw == 32) + 1  # words hold no spaces

    def of(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the runs from word ``first`` to before word ``stop``."""
        a, b = self._starts[first], self._starts[stop]
        x = (self._sums[b] - self._sums[a]) * _powers[1][a]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))).view(np.int64)

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words."""
        first = np.arange(max(0, self.count - size + 1))
        return self.of(first, first + size)


def hash_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the hashes in ``column``: 8 MB for any number of keys, so it can be broadcast.

    Use it to drop most rows before an exact join; see :func:`may_hold`.
    """
    at = F.pmod(F.col(column), F.lit(1 << FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not among the keys of the filter."""
    at = hashes & ((1 << FILTER_BITS) - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
