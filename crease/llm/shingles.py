"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
_KEPT = 1 << 17


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64."""
    row = np.full(n, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


_SHORT = _powers(_MULTIPLIER, _KEPT), _powers(_INVERSE, _KEPT)


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse. Those for very long texts are not kept."""
    if n > _KEPT:
        return _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
    return _SHORT[0][:n], _SHORT[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash for each blank-separated word of a UTF-8 text, A-Z in lower case."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~_BLANK[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power, out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)) if len(starts) else np.zeros(0, np.uint64)


def shingle_set(text: bytes | None, words: int = 2) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words. A text of fewer words, but not none, is one run."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xC2B2AE3D27D4EB4F) + h[k : len(h) - size + 1 + k]
    return np.unique(mixed(runs))


class MinHash:
    """For each coordinate, the smallest value that its hash function gives on a set."""

    def __init__(self, coordinates: int):
        self.factors = np.random.default_rng(21).integers(1, 2**63, (coordinates, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 2048):
            np.minimum(low, (shingles[at : at + 2048] * self.factors).min(axis=1), out=low)
        return (low >> np.uint64(33)).astype(np.int32)
