"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is 0.75 or
more; the least ``doc_id`` of everything reachable over links names the group.

Banding needs many independent table keys per document.  Here each key is a pair out of two
smaller collections of ``HALVES`` half-keys of ``HASHES`` minhashes, which gives ``HALVES`` squared
tables for ``2 * HALVES * HASHES`` minhashes.  Two documents meet in a table exactly when
they share a half-key of either collection: at a similarity of 0.75 all but 3 in 10,000
pairs do, at 0.8 all but 2 in 100,000.

Documents that meet anywhere are compared on their full sets.  Every table bucket joins the group
of its most central member, and a group is compared in pairs of blocks of ``BLOCK`` documents, so a
large group spreads over many tasks.  Of each comparison only the links of a spanning
forest come back, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.components import connected_components
from plantlens.llm.shingles import mix, shingle_set

HALVES, HASHES = 16, 3
BLOCK = 128
COLUMNS = 1 << 14
SIGNATURE = "n_shingles long, one long, two long, first array<long>, second array<long>"

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, 2 * HALVES * HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half-keys of both collections for a set of shingles."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 1024):
        part = slice(start, start + 1024)
        hashed = _FACTORS[:, None] * high[part] + low[part]
        np.minimum(least, hashed.min(axis=1), out=least)
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for column in least.reshape(2 * HALVES, HASHES).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sign(texts: pa.Array) -> pa.Array:
    sizes, ones, twos, firsts, seconds = [], [], [], [], []
    for text in texts:
        found = shingle_set(text.as_py())
        keys = half_keys(found)
        sizes.append(len(found))
        ones.append(int(found.sum().view(np.int64)) if len(found) else 0)
        twos.append(int(mix(found).sum().view(np.int64)) if len(found) else 0)
        firsts.append(keys[:HALVES])
        seconds.append(keys[HALVES:])
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(ones, pa.int64()),
            pa.array(twos, pa.int64()),
            pa.array(firsts, longs),
            pa.array(seconds, longs),
        ],
        ["n_shingles", "one", "two", "first", "second"],
    )


def spanning_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (positions) that join all groups of sets with a similarity of 0.75 or more."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    fresh = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    times = np.diff(np.flatnonzero(fresh), append=len(shingles))
    shared = np.repeat(times > 1, times)
    column, owner = (np.cumsum(fresh & shared) - 1)[shared], owner[shared]
    common = np.zeros((count, count), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        left, right = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((count, column[right - 1] - start + 1), np.float32)
        held[owner[left:right], column[left:right] - start] = 1
        common += held @ held.T
    size = np.array([len(s) for s in sets])
    linked = 100 * common >= 75 * (size[:, None] + size - common)
    waiting = set(range(count))
    while waiting:
        root = min(waiting)
        waiting.discard(root)
        reached = [root]
        while reached:
            for other in np.flatnonzero(linked[reached.pop()]).tolist():
                if other in waiting:
                    waiting.discard(other)
                    reached.append(other)
                    yield root, other


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of rows with the same ``task``."""
    task, nodes, sets = None, [], []

    def links() -> pd.DataFrame:
        found = [(nodes[a], nodes[b]) for a, b in spanning_links(sets)] if len(sets) > 1 else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    for batch in batches:
        out = []
        for now, node, text in zip(batch["task"], batch["node"], batch["text"]):
            if now != task:
                out.append(links())
                task, nodes, sets = now, [], []
            nodes.append(node)
            sets.append(shingle_set(text))
        if out:
            yield pd.concat(out)
    yield links()


def _meeting(classes: DataFrame) -> DataFrame:
    """``leader, node`` for every group of documents that meet in some table.

    ``classes`` has ``node``, ``first`` and ``second``.  The leader of a table bucket is its member
    that shares the most half-keys with others, which for near copies is close to their origin.
    """
    halves = classes.select("node", F.explode("first").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    central = (
        halves.join(shared, "half")
        .groupBy("node")
        .agg(F.collect_list("half").alias("halves"), F.sum("n").alias("weight"))
    )
    tables = (
        central.join(classes.select("node", "second"), "node")
        .select("node", "weight", "second", F.explode("halves").alias("half"))
        .select("node", "weight", "half", F.explode("second").alias("other"))
        .select("node", "weight", F.xxhash64("half", "other").alias("bucket"))
        .checkpoint()
    )
    leaders = (
        tables.groupBy("bucket")
        .agg(F.max(F.struct("weight", "node")).alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", F.col("leader.node").alias("leader"))
    )
    return tables.join(leaders, "bucket").select("leader", "node").distinct()


def _block_pairs(groups: DataFrame) -> DataFrame:
    """``task, node``: each group cut into blocks, and a task for every two of them."""
    sizes = groups.groupBy("leader").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks"))
    # Of one block there is one task; of more, the own block meets each other one.
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda b: (b != F.col("own")) | (F.col("blocks") == 1),
    )
    return (
        groups.join(sizes.select("leader", blocks.alias("blocks")), "leader")
        .withColumn("own", own)
        .select("leader", "node", "own", F.explode(others).alias("other"))
        .select(F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "node")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group that it belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` of the group),
    ``kept`` (this is that document) and ``row_key``, a hash of id and text.  Texts without
    words, NULL included, are groups of their own.
    """
    key = F.xxhash64("doc_id", "text")
    signed = (
        docs.select("doc_id", key.alias("row_key"), F.arrow_udf(_sign, SIGNATURE)("text").alias("s"))
        .select("doc_id", "row_key", "s.*")
        .checkpoint()
    )
    sets = ["n_shingles", "one", "two"]
    classes = (
        signed.where("n_shingles > 0")
        .groupBy(*sets)
        .agg(
            F.min("row_key").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.first("first").alias("first"),
            F.first("second").alias("second"),
        )
        .checkpoint()
    )
    tasks = _block_pairs(_meeting(classes).checkpoint())
    texts = docs.select(key.alias("node"), "text")
    wanted = tasks.select("node").distinct()
    found = texts.join(wanted, "node", "left_semi").dropDuplicates(["node"])
    links = (
        tasks.join(found, "node")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(_compare, "a long, b long")
    )
    groups = classes.select(*sets, "node", "least_id").join(connected_components(links), "node", "left")
    component = F.coalesce("component", "node")
    least = groups.groupBy(component.alias("component")).agg(F.min("least_id").alias("component_id"))
    named = (
        groups.select(*sets, component.alias("component")).join(least, "component").drop("component")
    )
    return signed.join(named, sets, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("component_id")) | (F.col("n_shingles") == 0)).alias("kept"),
        "row_key",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group (its least ``doc_id``), with all columns.

    Of repeated rows with one id and text a single one stays.
    """
    kept = near_duplicates(docs).where("kept").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return (
        rows.join(kept, "row_key", "left_semi")
        .groupBy("row_key")
        .agg(F.first("doc").alias("doc"))
        .select("doc.*")
    )
