"""Compressing vectors to short codes, with codebooks learned by ball k-means.

Vectors are scaled and floored to whole numbers, so all distances are exact, and cut into equal
parts.  Each part position has a codebook, whose entries become the means of the parts that are
nearest to them.  A part that belonged to entry ``i`` at distance ``d`` can only move to entries
within ``2 d`` of ``i``, which gives the three savings of ball k-means:

- only entries within twice the radius of ``i``'s ball are its neighbours;
- parts nearer to ``i`` than half the way to the next entry, the stable core, are not compared;
- the others lie in rings around ``i`` and meet one neighbour more from ring to ring.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.spread import lookup

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 2**27  # squared distances of whole vectors then fit 64 bits


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``, whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest_entries(points: np.ndarray, owner: np.ndarray, entries: np.ndarray):
    """Nearest entry of each point and its squared distance; ties go to the lower entry.

    ``owner`` holds any entry for each point; the nearer it is, the less is compared.
    """
    gaps = _squared(entries[:, None] - entries)
    np.fill_diagonal(gaps, np.iinfo(np.int64).max)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    own = _squared(points - entries[owner])
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, owner, own)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)
    best, found = own.copy(), owner.copy()
    outer = np.arange(len(points))
    for ring in range(int(neighbours.max(initial=0))):
        outer = outer[gaps[owner[outer], ring] <= 4 * own[outer]]
        rival = order[owner[outer], ring]
        distance = _squared(points[outer] - entries[rival])
        better = (distance < best[outer]) | ((distance == best[outer]) & (rival < found[outer]))
        moved = outer[better]
        best[moved], found[moved] = distance[better], rival[better]
    return found, best


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as ``[row, part, position]``."""
    numbers = batch.column("vector").flatten().to_numpy()
    return numbers.reshape(len(batch), parts, -1)


def _codes(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The codes of a batch as ``[row, part]``."""
    packed = b"".join(batch.column("codes").to_pylist())
    return np.frombuffer(packed, np.uint8).reshape(len(batch), parts).astype(np.int64)


def _encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with ``codes`` and ``error`` by the given codebooks."""
    parts, names = len(books.entries), rows.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points, codes = _parts(batch, parts), _codes(batch, parts)
            errors = np.zeros(len(batch), np.int64)
            for part, entries in enumerate(books.entries):
                codes[:, part], distance = nearest_entries(points[:, part], codes[:, part], entries)
                errors += distance
            packed = [row.tobytes() for row in codes.astype(np.uint8)]
            done = {"codes": pa.array(packed, pa.binary()), "error": pa.array(errors)}
            yield pa.RecordBatch.from_pydict({c: done.get(c, batch.column(c)) for c in names})

    return rows.mapInArrow(encode, rows.schema)


def _means(rows: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks whose entries are the floored means of their parts; unused ones stay."""
    parts, count, width = books.entries.shape
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * count, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = _parts(batch, parts).reshape(-1, width)
                entry = (_codes(batch, parts) + np.arange(parts) * count).ravel()
                total[:, 0] += np.bincount(entry, minlength=len(total))
                for at in range(width):  # sums of a batch are whole numbers below 2**53
                    total[:, at + 1] += np.bincount(entry, points[:, at], len(total)).astype(np.int64)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *total[used].T)], ["entry", "n", *sums])

    schema = ", ".join(f"{c} long" for c in ("entry", "n", *sums))
    added = rows.select("vector", "codes").mapInArrow(add, schema).groupBy("entry")
    entries = books.entries.copy().reshape(-1, width)
    for row in added.agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).collect():  # one row per entry
        entries[row["entry"]] = [row[c] // row["n"] for c in sums]
    return Codebooks(entries.reshape(books.entries.shape))


def compress(
    vectors: DataFrame,
    *,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all ``vectors`` (``vec_id, embedding, label``) and the codebooks to read them.

    The first table has ``vec_id, label, codes`` (one byte for each part) and ``error``, the squared
    distance of the vector from what its code stands for.  Codebooks start as the vectors
    with the smallest ids and are improved ``rounds`` times.

    Vectors that are NULL or hold a NULL or non-finite component take no part, nor do those of
    another length than the one with the smallest id.  That length must be a multiple of
    ``parts``.  Scaled components must stay below 2**27 in size, otherwise the job fails.  Repeated
    rows and ids count each time; other columns are ignored; an empty table has no codes.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    whole = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x.cast("double")) * scale < LARGEST, F.floor(x.cast("double") * scale)).otherwise(
            F.raise_error(F.lit("vector component too large to compress")).cast("long")
        ),
    )
    usable = vectors.where("size(embedding) > 0").where(finite).select("vec_id", "label", whole.alias("vector"))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = [r["vector"] for r in first if len(r["vector"]) == length]
    books = Codebooks(
        np.array(start, np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1).copy()
    )
    rows = usable.where(F.size("vector") == length).select(
        "*", F.lit(bytes(parts)).alias("codes"), F.lit(0).cast("long").alias("error")
    )
    if not first:
        return rows.drop("vector"), books
    for _ in range(rounds):
        rows = _encode(rows, books).checkpoint()
        books = _means(rows, books)
    return _encode(rows, books).drop("vector"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all vectors of the same label; NULL is one label."""
    rows = codes.withColumn("same", F.struct("label")).checkpoint()
    errors = rows.groupBy("same").agg(F.sum("error").alias("label_error"))
    return lookup(rows, errors, "same").drop("same")
