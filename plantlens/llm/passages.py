"""Removing passages that repeat anywhere in a corpus, byte by byte.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts earlier: in a
document with a smaller id, or before it in the same document.  Strings are judged on the input, not
on what is left, may overlap, and never cross documents.

Of documents with the same text only the first is searched.  To bring equal strings together
without sending every suffix through a shuffle, each string of ``LENGTH`` bytes names an anchor: the
``GRAM`` bytes in it with the least hash.  Equal strings have equal anchors, and neighbouring
strings mostly share one.  Anchors that occur once are dropped; around the others the strings are
suffix-sorted within their anchor's shard.

An anchor with more than ``SHARD_ROWS`` rows is dealt over many tasks.  Each of them settles what repeats
among its own rows; the strings that are new there meet their equals from the other tasks by digest.
The most frequent anchors are found by a sketch of fixed size, so that no task has to count their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm.shingles import mix
from plantlens.llm.suffixes import first_equals

LENGTH, GRAM = 100, 32
CHUNK = (1 << 20) - 2 * LENGTH  # strings looked at together
RUN = 128  # more than the strings that one anchor can stand for
SHARD_ROWS, SURROUND_TEXTS, STRINGS = 16_384, 256, 100_000
FREQUENT, TRACKED = 1_000, 20_000
LAST_ID = (1 << 63) - 1

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_power = np.cumprod(np.full(CHUNK + LENGTH, _BASE, np.uint64))
_inverse = np.cumprod(np.full(CHUNK + LENGTH, pow(_BASE, -1, 2**64), np.uint64))


def anchors(text: str | None) -> Iterator[tuple[bytes, int, np.ndarray, np.ndarray]]:
    """Anchors of a text, a chunk at a time.

    Yields the bytes of the chunk, its offset, the hash of each anchor, and where the strings that
    it stands for start; one more start closes the last of these runs.
    """
    data = (text or "").encode("utf-8", "replace")
    width = LENGTH - GRAM + 1
    for offset in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[offset : offset + CHUNK + LENGTH - 1]
        codes = _BYTE[np.frombuffer(part, np.uint8)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _power[: len(codes)])))
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * _inverse[: len(sums) - GRAM])
        # The place in the low bits lets the leftmost of equal grams win.
        low = np.uint64((1 << 20) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        place = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        yield part, offset, grams[place[starts]].view(np.int64), np.append(starts, len(place))


def _runs_of(texts: pa.Array) -> pa.Array:
    """Anchors of each text with their runs: the start of the first string, and how many follow it."""
    none, hashes, runs = [np.empty(0, np.int64)], [], []
    for text in texts:
        found = list(anchors(text.as_py()))
        hashes.append(np.concatenate([own for _, _, own, _ in found] or none))
        packed = [(at[:-1] + offset) * RUN + np.diff(at) for _, offset, _, at in found]
        runs.append(np.concatenate(packed or none))
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(hashes, longs), pa.array(runs, longs)], ["anchor", "run"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings in the ``wanted`` runs of each text, a row for each run."""
    for batch in batches:
        for at in range(0, batch.num_rows, SURROUND_TEXTS):
            part = batch.slice(at, SURROUND_TEXTS)
            wanted = part.column("wanted")
            counts, runs = wanted.value_lengths().to_numpy(), wanted.flatten()
            packed = runs.field("run").to_numpy()
            start, last, around = packed // RUN, np.cumsum(counts), []
            end = start + packed % RUN + LENGTH - 1
            for text, right, count in zip(part.column("text"), last, counts):
                data, own = text.as_py().encode("utf-8", "replace"), slice(right - count, right)
                around += [data[a:b] for a, b in zip(start[own].tolist(), end[own].tolist())]
            ids = [pa.array(np.repeat(part.column(c).to_numpy(), counts)) for c in ("id", "key")]
            of_anchor = [runs.field(c) for c in ("anchor", "parts")]
            yield pa.RecordBatch.from_arrays(
                [*of_anchor, *ids, pa.array(start), pa.array(around, pa.binary())],
                ["anchor", "parts", "id", "key", "start", "around"],
            )


def _repeats(rows: pd.DataFrame, known: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Removed stretches of the rows after the first ``known``, and the new strings: row and place in it."""
    sizes = rows["around"].str.len().to_numpy()
    key, first = rows["key"].to_numpy(), rows["start"].to_numpy()
    copies = rows.duplicated(["anchor", "around"]).to_numpy()  # nothing in them is new
    sorted_ = np.flatnonzero(~copies)
    counts = sizes[sorted_] - LENGTH + 1
    owner = np.repeat(sorted_, counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = within + np.repeat(np.cumsum(sizes[sorted_]) - sizes[sorted_], counts)
    data = b"".join(rows["around"].to_numpy()[sorted_])
    again = first_equals(data, starts, LENGTH) != np.arange(len(starts))
    hit = np.flatnonzero(again & (owner >= known))
    opens = np.diff(hit, prepend=-2) != 1
    opens[1:] |= owner[hit[1:]] != owner[hit[:-1]]
    left, right = hit[opens], hit[np.append(opens[1:], True)[: len(hit)]]
    whole = np.flatnonzero(copies & (np.arange(len(rows)) >= known))
    spans = {
        "key": np.concatenate([key[owner[left]], key[whole]]),
        "start": np.concatenate([first[owner[left]] + within[left], first[whole]]),
        "end": np.concatenate([first[owner[right]] + within[right] + LENGTH, first[whole] + sizes[whole]]),
    }
    return pd.DataFrame(spans), owner[~again], within[~again]


def _find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix-sort rows that come ordered by anchor and place, some anchors at a time.

    Of an anchor with more rows than fit, only those with strings not seen before are carried on.
    """
    waiting, known = None, 0
    for batch in batches:
        for at in range(0, len(batch), SHARD_ROWS):
            part = batch.iloc[at : at + SHARD_ROWS]
            waiting = part if waiting is None else pd.concat([waiting, part])
            if len(waiting) - known < SHARD_ROWS:
                continue
            found, owner, _ = _repeats(waiting, known)
            yield found
            fresh = np.bincount(owner, minlength=len(waiting)) > 0
            waiting = waiting[fresh & (waiting["anchor"] == waiting["anchor"].iloc[-1]).to_numpy()]
            known = len(waiting)
    if waiting is not None and len(waiting) > known:
        yield _repeats(waiting, known)[0]


def _new_strings(rows: pd.DataFrame, owner: np.ndarray, within: np.ndarray) -> pd.DataFrame:
    """Place and digest of strings that other tasks may hold too."""
    around, start = rows["around"].to_numpy(), rows["start"].to_numpy()[owner] + within
    digests = [
        blake2b(around[row][at : at + LENGTH], digest_size=16).digest()
        for row, at in zip(owner.tolist(), within.tolist())
    ]
    ids = {name: rows[name].to_numpy()[owner] for name in ("key", "id")}
    return pd.DataFrame({**ids, "start": start, "end": start + LENGTH, "digest": digests})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Removed stretches, without a digest, and new strings of anchors in several parts, with one.

    Rows of whole anchors come first.  Of the others nothing is carried from batch to batch.
    """
    batches, shared = iter(batches), []

    def whole() -> Iterator[pd.DataFrame]:
        for batch in batches:
            alone = (batch["parts"] == 1).to_numpy()
            yield batch[alone]
            if not alone.all():
                shared.append(batch[~alone])
                return

    for found in _find_repeats(whole()):
        yield found.assign(id=0, digest=None)
    for batch in chain(shared, batches):
        for at in range(0, len(batch), SHARD_ROWS):
            rows = batch.iloc[at : at + SHARD_ROWS]
            found, owner, within = _repeats(rows, 0)
            yield found.assign(id=0, digest=None)
            for first in range(0, len(owner), STRINGS):
                part = slice(first, first + STRINGS)
                yield _new_strings(rows, owner[part], within[part])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside of the spans, and how many runs of bytes were removed."""
    kept, runs = [], []
    for text, own in zip(texts, spans):
        data, at, count, parts = (text.as_py() or "").encode("utf-8", "replace"), -1, 0, []
        for span in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
            if span[0] > at:
                parts.append(data[max(at, 0) : span[0]])
                count += 1
            at = max(at, span[1])
        kept.append(b"".join([*parts, data[max(at, 0) :]]))
        runs.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"]
    )


def _originals(texts: DataFrame) -> DataFrame:
    """``key`` of the first document with each text; strings in later copies all start earlier."""
    least = F.min(F.struct(_id(), "key")).alias("least")
    return texts.groupBy(F.sha2("text", 256)).agg(least).select("least.key")


def _id() -> Column:
    return F.coalesce("doc_id", F.lit(LAST_ID))


def _with_counts(rows: DataFrame) -> DataFrame:
    """``rows`` (``key``, ``anchor``, ``run``) with the number ``n`` of rows of their anchor.

    The ``FREQUENT`` anchors that a sketch names are broadcast with their counts, which are near enough
    to deal out their rows; any other has few rows (a thousandth of all, or a shard) and is
    counted exactly.
    """
    sketch = F.call_function("approx_top_k", "anchor", F.lit(FREQUENT), F.lit(TRACKED))
    named = rows.agg(sketch.alias("named")).select(F.inline("named").alias("anchor", "about"))
    marked = rows.join(F.broadcast(named.where(F.col("about") > SHARD_ROWS)), "anchor", "left")
    # Rows of frequent anchors need no counting; their key deals them out.
    together = Window.partitionBy("anchor", F.when(F.col("about").isNotNull(), F.col("key")))
    return marked.withColumn("n", F.coalesce("about", F.count("*").over(together))).drop("about")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, n_spans`` for each row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the remaining UTF-8 bytes, ``n_spans`` counts the removed stretches.  NULL is an
    empty text; a NULL id comes after all others; repeated rows are one document.
    """
    # All three uses of the texts need the same columns by the same key, so Spark shuffles them once.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    originals = _originals(texts).checkpoint()
    distinct = texts.join(originals, "key", "left_semi").dropDuplicates(["key", "doc_id"])
    found = F.arrow_udf(_runs_of, "anchor array<long>, run array<long>")("text")
    rows = (
        distinct.select("doc_id", "key", found.alias("found"))
        .select("key", F.inline(F.arrays_zip("found.anchor", "found.run")))
    )
    parts = F.ceil(F.col("n") / SHARD_ROWS)
    wanted = (
        _with_counts(rows)
        .where("n > 1")
        .groupBy("key")
        .agg(F.collect_list(F.struct("anchor", "run", parts.alias("parts"))).alias("wanted"))
    )
    around = (
        distinct.join(wanted, "key")
        .select(_id().alias("id"), "key", "text", "wanted")
        .mapInArrow(_surroundings, "anchor long, parts long, id long, key long, start long, around binary")
    )
    part = F.pmod(F.xxhash64("key", "start"), "parts")
    found = (
        around.repartition("anchor", part)
        .sortWithinPartitions(F.col("parts") > 1, "anchor", "id", "key", "start")
        .mapInPandas(_search, "key long, id long, start long, end long, digest binary")
    )
    # Stretches without a digest are settled; their key deals them out evenly.
    settled = F.col("digest").isNull()
    equals = Window.partitionBy("digest", F.when(settled, F.col("key"))).orderBy("id", "key", "start")
    spans = (
        found.withColumn("nth", F.row_number().over(equals))
        .where(settled | (F.col("nth") > 1))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    judged = originals.join(spans, "key", "left").select("key", "spans", F.lit(True).alias("original"))
    n_bytes = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end")))
    removed = F.when(F.col("original").isNull() & (n_bytes >= LENGTH), whole).otherwise(F.col("spans"))
    cut = F.arrow_udf(_cut, "kept binary, n_spans long")("text", removed)
    return (
        texts.join(judged, "key", "left")
        .select("doc_id", n_bytes.alias("n_bytes"), cut.alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )
