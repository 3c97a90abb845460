"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of bytes outside ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Sums of byte times power, brought to the same power for every word.
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _BASE), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers(len(data), inverse)[starts])


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words if there are fewer."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    joined = words[: len(words) - size + 1]
    for k in range(1, size):
        joined = mix(joined * np.uint64(3) + words[k : len(words) - size + 1 + k])
    return np.unique(joined)
