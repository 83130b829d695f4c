"""Finding equal fixed-length strings by deep-shallow suffix sorting, in numpy.

Suffixes are first sorted by their leading bytes, a word of eight at a time and all open groups at
once, as multikey quicksort does.  Groups that still agree at ``SHALLOW`` bytes mostly share
far more, so they go into blind tries: each member is compared with the one string at its
leaf, and those that branch off wait, by the place and the word where they do, for the next round.
Only equality counts here, so the order of the leaves isn't kept.
"""

from __future__ import annotations

import numpy as np

WORD, SHALLOW = 8, 16


def _starts_of_groups(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it."""
    fresh = np.zeros(len(keys[0]), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[1:] != key[:-1]
    return fresh


def first_equals(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start the position (in ``starts``) of the first equal string of ``length`` bytes."""
    words = np.ndarray(max(0, len(data) - WORD + 1), np.uint64, data, strides=(1,))
    first = np.arange(len(starts))
    open_, group = first, np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, WORD):  # shallow: multikey quicksort
        key = words[starts[open_] + depth]
        order = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        open_, key, group = open_[order], key[order], group[order]
        fresh = _starts_of_groups(group, key)
        alone = fresh & np.append(fresh[1:], True)
        group = np.cumsum(fresh)[~alone]
        open_ = open_[~alone]
    depths = [*range(SHALLOW, length - WORD, WORD), length - WORD]
    while len(open_):  # deep: all blind tries grow by one string a leaf
        fresh = _starts_of_groups(group)
        leaf = open_[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        place, branch = np.full(len(open_), -1), np.zeros(len(open_), np.uint64)
        same = np.arange(len(open_))
        for depth in depths:
            own = words[starts[open_[same]] + depth]
            apart = own != words[starts[leaf[same]] + depth]
            place[same[apart]], branch[same[apart]] = depth, own[apart]
            same = same[~apart]
        first[open_[same]] = leaf[same]
        left = place >= 0
        open_, group, place, branch = open_[left], group[left], place[left], branch[left]
        order = np.lexsort((branch, place, group))
        open_ = open_[order]
        group = np.cumsum(_starts_of_groups(group[order], place[order], branch[order]))
    return first
