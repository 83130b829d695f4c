"""Exact top-k search by inner product with a KD-tree in every shard.

Vectors are scaled and floored to whole numbers, so scores are exact.  Each shard of the
candidates is split at medians into a tree of tight bounding boxes.  A query walks the tree best
box first and stops once no box can beat its k-th score.  Queries first search one
shard; the k-th score found there goes along to all others and prunes them from the start.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
RESULT = "query_id long, vec_id long, score long"


class BoxTree:
    """KD-tree over the rows of ``points``; boxes are stored as arrays, children by number."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.low, self.high, self.children, self.rows = [], [], [], []
        self.ids, self.points = ids, points
        waiting = [(np.arange(len(ids)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            own, number = points[rows], len(self.children)
            low, high = own.min(axis=0), own.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.children.append([0, 0])
            self.rows.append(None)
            if parent >= 0:
                self.children[parent][side] = number
            widest = int((high - low).argmax())
            if len(rows) <= leaf or low[widest] == high[widest]:
                self.rows[number] = rows
                continue
            middle = len(rows) // 2
            order = np.argpartition(own[:, widest], middle)
            waiting += [(rows[order[:middle]], number, 0), (rows[order[middle:]], number, 1)]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each box (column) allows each query (row)."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ np.array(self.high).T + down @ np.array(self.low).T

    def search(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int, least: float):
        """The k best (score, -id) pairs of at least ``least``, without the query itself."""
        best: list[tuple[float, int]] = []
        boxes = [(-bound[0], 0)]
        while boxes:
            limit, number = heapq.heappop(boxes)
            if -limit < least:  # a box that only ties may hold a smaller id
                break
            rows = self.rows[number]
            if rows is None:
                for child in self.children[number]:
                    if bound[child] >= least:
                        heapq.heappush(boxes, (-bound[child], child))
                continue
            scores = self.points[rows] @ query
            good = np.flatnonzero(scores >= least)
            for score, vec_id in zip(scores[good].tolist(), self.ids[rows[good]].tolist()):
                if vec_id == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -vec_id))
                elif (score, -vec_id) > best[0]:
                    heapq.heapreplace(best, (score, -vec_id))
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(queries) and len(shard):
            tree = BoxTree(shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_numpy()))
            points = np.stack(queries["vector"].to_numpy())
            for start in range(0, len(points), 512):
                part = points[start : start + 512]
                ids, least = (queries[c].iloc[start : start + 512] for c in ("vec_id", "least"))
                for query_id, query, bound, floor in zip(ids, part, tree.bounds(part), least):
                    found = tree.search(query_id, query, bound, k, floor)
                    out += [(query_id, -negative, int(score)) for score, negative in found]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    scale: int = 64,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best other vectors for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where the condition ``is_query`` holds are
    the queries.  Components are scaled and floored first.  Ties go to the smaller id.  Vectors
    that are NULL, empty, without id, or hold a NULL or non-finite component take no part; a
    repeated id counts once per distinct vector, and vectors only meet those of their own length.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    )
    usable = (
        vectors.where("vec_id is not null and size(embedding) > 0")
        .where(finite)
        .select("vec_id", whole.alias("vector"), is_query.alias("asks"))
        .distinct()
        .withColumn("length", F.size("vector"))
        .checkpoint()
    )
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards = max(1, math.ceil(counts["all"] / shard_rows))
    blocks = max(1, math.ceil(counts["asking"] / block_queries))

    def part(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))

    candidates = usable.select("length", "vec_id", "vector", part(shards, 1).alias("shard"))
    queries = usable.where("asks").select(
        "length", "vec_id", "vector", part(blocks, 2).alias("block")
    )

    def search(asked: DataFrame, among: DataFrame) -> DataFrame:
        keys = ["length", "block", "shard"]
        # Both sides come from one table; new names keep their columns apart.
        asked = asked.select([F.col(c).alias(c) for c in asked.columns])
        return (
            asked.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInPandas(_searcher(k), RESULT)
        )

    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    home = F.pmod(F.col("block"), F.lit(shards))
    spread = candidates.select("*", all_blocks)
    first = search(
        queries.withColumns({"shard": home, "least": F.lit(-math.inf)}),
        spread.where(F.col("shard") == home),
    ).checkpoint()
    reached = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least")
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    rest = search(
        queries.join(reached, queries["vec_id"] == reached["query_id"], "left")
        .select(
            "length",
            "vec_id",
            "vector",
            "block",
            F.coalesce("least", F.lit(-math.inf)).alias("least"),
            other,
        )
        .where(F.col("shard") != home),
        spread.where(F.col("shard") != home),
    )
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
