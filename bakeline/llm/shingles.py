"""Hashes of word runs, computed on a whole text at once with numpy."""

from __future__ import annotations

import numpy as np

# Random odd factors of two multiplicative hashes modulo 2^64, and a value for each byte.
_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the factor modulo 2^64."""
    global _POWERS
    if len(_POWERS) < n:
        grown = np.full(max(n, 2 * len(_POWERS)), _FACTOR, dtype=np.uint64)
        grown[0] = 1
        _POWERS = np.multiply.accumulate(grown)
    return _POWERS[:n]


_POWERS = np.ones(1, dtype=np.uint64)


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are separated by ASCII white space."""
    letters = np.frombuffer(raw, np.uint8)
    space = np.ones(len(letters) + 2, dtype=bool)
    space[1:-1] = _SPACE[letters]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte's value times a power that falls from the word's first byte to its last.
    index = np.arange(len(letters)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(letters)]))))
    values = _BYTE[letters] * _powers(int(index.max()) + 1)[index]
    values[space[1:-1]] = 0
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, or of all words if they are fewer."""
    length = min(length, len(words))
    if not length:
        return np.empty(0, np.uint64)
    runs = words[:len(words) - length + 1].copy()
    for i in range(1, length):
        runs = runs * np.uint64(_FACTOR) + words[i:len(words) - length + 1 + i]
    return mix(runs)
