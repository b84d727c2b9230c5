"""64-bit digests of all words, word windows and byte windows of a text, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def rise(base: int) -> np.ndarray:
        factors = np.full(length + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return rise(BASE), rise(pow(BASE, -1, 1 << 64))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers; tables grow in steps so that workers reuse them."""
    return _powers(1 << max(20, int(length).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_digests`` takes any span's digest."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_digests(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digest of the bytes of each span, whatever its position."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word."""
    gap = SEPARATORS[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    return edge[::2], edge[1::2]


def window_digests(digests: np.ndarray, size: int) -> np.ndarray:
    """Digest of every ``size`` consecutive word digests."""
    n = max(len(digests) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + digests[i:i + n]
    return mix(total)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:-1]) > 0
