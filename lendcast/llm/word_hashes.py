"""Vectorised hashes of a text's words, shared by the operators that compare or count words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def split_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes above 32 in UTF-8 ``data``."""
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes in every process."""
    global _powers
    if len(data) >= _powers.shape[1]:
        n = 2 * len(data) + 1
        steps = np.full((2, n), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers[0, :len(data)])])
    return mixed((sums[ends] - sums[starts]) * _powers[1, starts])


def text_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of ``text``, in order."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return hashes(data, *split_words(data))


def shingles(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` words in a row, sorted, and how often each occurs."""
    words = text_hashes(text)
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return np.unique(mixed(joined), return_counts=True)
