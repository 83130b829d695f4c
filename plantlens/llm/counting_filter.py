"""Lossless compact counters for n-grams of word numbers: counting quotient filters.

An n-gram of up to three word numbers is packed into two halves of equal width and scrambled by an
invertible permutation, so that n-grams spread evenly.  The leading bits, the quotient, are not
stored with each entry: one bitmap says which quotients occur, another where the run of each ends.
The full rest is stored, so the n-gram can be told exactly, and a count for those that occur more
than once.  Entries are sorted, which makes merging filters a merge of sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEYS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
HEADER = 2
ESCAPE = 255


@dataclass(frozen=True)
class Packing:
    """Packs three numbers of at most ``2 * half`` bits into two halves of ``width`` bits."""

    half: int

    @classmethod
    def for_numbers(cls, largest: int) -> Packing:
        half = max(1, (largest.bit_length() + 1) // 2)
        if half > 21:
            raise ValueError("word numbers above 2**42 do not fit")
        return cls(half)

    @property
    def width(self) -> int:
        return 3 * self.half

    def _mix(self, part: np.ndarray, key: int) -> np.ndarray:
        mixed = (part + np.uint64(key)) * np.uint64(KEYS[0])
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(KEYS[1]) >> np.uint64(64 - self.width)

    def scramble(self, first: np.ndarray, second: np.ndarray, third: np.ndarray):
        """The two halves of each n-gram after the permutation."""
        half, low = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        high = first << half | second >> half
        rest = (second & low) << (half + half) | third
        for key in KEYS:
            high, rest = rest, high ^ self._mix(rest, key)
        return high, rest

    def restore(self, high: np.ndarray, rest: np.ndarray):
        """The three numbers of each n-gram."""
        for key in reversed(KEYS):
            high, rest = rest ^ self._mix(high, key), high
        half, low = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        both = np.uint64((1 << 2 * self.half) - 1)
        return high >> half, (high & low) << half | rest >> (half + half), rest & both


def add_up(packing: Packing, high: np.ndarray, rest: np.ndarray, count: np.ndarray):
    """Sorted distinct entries and the sum of their counts."""
    if not len(high):
        return high, rest, count
    if 2 * packing.width <= 64:
        order = np.argsort(high << np.uint64(packing.width) | rest)
    else:
        order = np.lexsort((rest, high))
    high, rest = high[order], rest[order]
    first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (rest[1:] != rest[:-1])])
    return high[first], rest[first], np.add.reduceat(count[order], first)


def _to_bytes(numbers: np.ndarray, bits: int) -> bytes:
    """The lowest bytes of each number, as many as ``bits`` need."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits + 7) // 8].tobytes()


class _Reader:
    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, size: int) -> np.ndarray:
        self.at += size
        return np.frombuffer(self.data, np.uint8, size, self.at - size)

    def bits(self, count: int) -> np.ndarray:
        return np.unpackbits(self.take((count + 7) // 8), count=count)

    def numbers(self, count: int, bits: int) -> np.ndarray:
        size = (bits + 7) // 8
        wide = np.zeros((count, 8), np.uint8)
        wide[:, :size] = self.take(count * size).reshape(count, size)
        return wide.view("<u8").ravel()


def _moved(width: int, below: int) -> int:
    """Bits of the second half to store with the first, so that neither wastes part of a byte."""
    return width % 8 if below + width % 8 <= 64 else 0


def pack(width: int, shard_bits: int, high: np.ndarray, rest: np.ndarray, count: np.ndarray) -> bytes:
    """The filter of sorted entries that agree in the first ``shard_bits`` bits."""
    bits = min(width - shard_bits, len(high).bit_length())
    below = width - shard_bits - bits
    quotient = high >> np.uint64(below) & np.uint64((1 << bits) - 1)
    occupied = np.zeros(1 << bits, np.uint8)
    occupied[quotient] = 1
    ends = np.r_[quotient[1:] != quotient[:-1], True]
    moved = _moved(width, below)
    kept = np.uint64(width - moved)
    above = (high & np.uint64((1 << below) - 1)) << np.uint64(moved) | rest >> kept
    repeated = count[count > 1]
    large = repeated >= ESCAPE
    return b"".join(
        (
            np.array([len(high), bits], "<u8").tobytes(),
            np.packbits(occupied).tobytes(),
            np.packbits(ends).tobytes(),
            _to_bytes(above, below + moved),
            _to_bytes(rest & np.uint64((1 << int(kept)) - 1), int(kept)),
            np.packbits(count > 1).tobytes(),
            np.where(large, ESCAPE, repeated).astype(np.uint8).tobytes(),
            repeated[large].astype("<u8").tobytes(),
        )
    )


def unpack(width: int, shard_bits: int, shard: int, data: bytes):
    """The sorted entries of a filter and their counts."""
    reader = _Reader(data)
    size, bits = (int(n) for n in reader.take(8 * HEADER).view("<u8"))
    below = width - shard_bits - bits
    quotients = np.flatnonzero(reader.bits(1 << bits)).astype(np.uint64)
    ends = reader.bits(size).astype(np.int64)
    own = quotients[np.cumsum(ends) - ends]
    moved = _moved(width, below)
    kept = np.uint64(width - moved)
    above = reader.numbers(size, below + moved)
    high = np.uint64(shard << (width - shard_bits)) | own << np.uint64(below) | above >> np.uint64(moved)
    rest = (above & np.uint64((1 << moved) - 1)) << kept | reader.numbers(size, int(kept))
    count = np.ones(size, np.int64)
    more = np.flatnonzero(reader.bits(size))
    repeated = reader.take(len(more)).astype(np.int64)
    large = repeated == ESCAPE
    repeated[large] = reader.numbers(int(large.sum()), 64)
    count[more] = repeated
    return high, rest, count
