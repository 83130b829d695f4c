"""Sets of hashed five-word shingles of whole texts.

Words are runs of bytes other than blank, tab and line breaks; A-Z count as a-z.  A text with fewer
than five words has its whole sequence as its one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, np.uint64)
_PLACE = _random.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(1 << 10, _BASE))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word."""
    global _powers
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inner = ~_SPACE[data]
    starts = np.flatnonzero(inner & ~np.concatenate(([False], inner[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    data, inner, starts = data[starts[0] :], inner[starts[0] :], starts - starts[0]
    at = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    if (longest := int(at.max())) >= len(_powers):
        _powers = np.cumprod(np.full(2 * longest, _BASE))
    return mix(np.add.reduceat(_BYTE[data] * _powers[at] * inner, starts))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = word_hashes(text)
    count = max(1, len(words) - WORDS + 1)
    if not len(words):
        return words
    sums = np.full(count, min(len(words), WORDS), np.uint64)
    for place in range(min(len(words), WORDS)):
        sums += words[place : place + count] * _PLACE[place]
    return np.unique(mix(sums))
