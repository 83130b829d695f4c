"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text is cut into pieces by the vocabulary's split pattern.  Within a piece the pair with the
lowest merge rank is joined first: the symbols form a doubly linked list, the possible merges
wait in a priority queue, and entries whose symbols have changed since are skipped.  Decoding
joins the byte strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of byte-level vocabularies of this family.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHED_PIECES = 400_000
CACHED_LENGTH = 40


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        as_byte = {s: b for b, s in symbols.items()}
        self._first = [vocab[symbols[b]] for b in range(256)]
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        size = 1 + max([*vocab.values(), *added.values()])
        self._bytes = [b""] * size
        for symbol, token in vocab.items():
            self._bytes[token] = bytes(as_byte[c] for c in symbol)
        for content, token in added.items():
            self._bytes[token] = content.encode()
        self._added = {c: np.array([t], "<u4").tobytes() for c, t in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._split = (
            regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        )
        self._known: dict[str, bytes] = {}

    def _merge(self, piece: str) -> bytes:
        """The ids of one piece, as little-endian 32-bit integers."""
        ids = [self._first[b] for b in piece.encode()]
        merges, count = self._merges, len(ids)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = []
        for at in range(count - 1):
            if found := merges.get((ids[at], ids[at + 1])):
                queue.append((found[0], at, found[1]))
        heapq.heapify(queue)
        while queue:
            _, at, joined = heapq.heappop(queue)
            right = after[at]
            if ids[at] < 0 or right >= count:
                continue
            found = merges.get((ids[at], ids[right]))
            if not found or found[1] != joined:
                continue  # stale: one of the two symbols has changed
            ids[at], ids[right] = joined, -1
            after[at] = behind = after[right]
            if behind < count:
                before[behind] = at
                if found := merges.get((joined, ids[behind])):
                    heapq.heappush(queue, (found[0], at, found[1]))
            if (ahead := before[at]) >= 0 and (found := merges.get((ids[ahead], joined))):
                heapq.heappush(queue, (found[0], ahead, found[1]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        known, out = self._known, []
        for piece in PIECES.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._merge(piece)
                if len(piece) <= CACHED_LENGTH:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if self._split is None or not any(c in text for c in self._added):
            return self._plain(text)
        parts = self._split.split(text)
        return b"".join(self._added.get(p) or self._plain(p) for p in parts if p)

    def decode(self, ids: list[int]) -> str:
        """Text of some ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """One codec per Python process."""
    return BytePairCodec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of each text; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = load_codec(path)
        packed = [codec.encode_packed(t) if t else b"" for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        values = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))

    return ids(text)


def _each(arrays: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each list; none for NULL."""
    values = arrays.values.to_numpy(zero_copy_only=False)
    ends = arrays.offsets.to_numpy()
    for at, valid in enumerate(arrays.is_valid().to_pylist()):
        yield values[ends[at] : ends[at + 1]] if valid else values[:0]


def decode(ids: Column, path: str) -> Column:
    """Text of each array of token ids; NULL gives the empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        codec = load_codec(path)
        return pa.array([codec.decode(a.tolist()) for a in _each(arrays)], pa.string())

    return texts(ids)


def decode_and_digest(ids: Column, path: str) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` and ``text`` for each array of token ids.

    The digest is SHA-256 in hex of the ids as little-endian unsigned 32-bit integers.  One function
    gives all three because Spark would compute ``ids`` anew for each of several.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, text string")
    def described(arrays: pa.Array) -> pa.Array:
        codec = load_codec(path)
        counts, digests, texts = [], [], []
        for own in _each(arrays):
            counts.append(len(own))
            digests.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
            texts.append(codec.decode(own.tolist()))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            ["n_tokens", "ids_sha256", "text"],
        )

    return described(ids)
