"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
#: A random number for every byte; capital letters A-Z share those of their small forms.
VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
VALUES[65:91] = VALUES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
FACTORS = _random.integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)


def powers(count: int) -> np.ndarray:
    global _powers
    if len(_powers) < count:
        steps = np.full(2 * count, 0x9E3779B97F4A7C15, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """The distinct runs of ``words`` words as sorted 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A text
    with fewer words has one shingle of them all; one without words has none.
    """
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], IS_WORD[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    letters = codes[inside[1:-1]]
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    hashed = mix(np.add.reduceat(VALUES[letters] * powers(int(lengths.max()))[place], begins))
    size = min(words, len(hashed))
    runs = np.full(len(hashed) - size + 1, size, np.uint64)
    for word in range(size):
        runs = mix(runs * FACTORS[word % 3] + hashed[word:word + len(runs)])
    return np.unique(runs)
