import math

import numpy as np
from pyspark.sql import functions as F

from plantlens.llm import nearest, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, step, k):
    whole = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 64).astype(int) for r in rows}
    out = set()
    for query, vector in whole.items():
        if query % step == 0:
            scores = sorted((-int(v @ vector), i) for i, v in whole.items() if i != query)[:k]
            out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def test_search_equals_brute_force(spark, folder):
    vectors = queries.read(spark, folder, "embeddings")
    rows = vectors.collect()
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == by_hand(rows, 20, 20)
    small = nearest.top_k(vectors, F.col("vec_id") % 7 == 0, k=3, shard_rows=40, block_queries=5)
    assert {tuple(r) for r in small.collect()} == by_hand(rows, 7, 3)


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [0.5, 0.25], 0) for i in range(30)]
    bad = [(40, None, 0), (41, [None, 1.0], 0), (42, [math.nan, 1.0], 0), (43, [math.inf, 1.0], 0)]
    bad += [(None, [9.0, 9.0], 0), (44, [], 0), (60, [9.0, 9.0, 9.0], 0)]
    vectors = spark.createDataFrame(rows + bad, SCHEMA)
    found = nearest.top_k(vectors, F.col("vec_id") % 20 == 0, k=4, shard_rows=8).collect()
    wanted = {(0, r, r, 1280) for r in (1, 2, 3, 4)} | {(20, r + 1, r, 1280) for r in range(4)}
    assert {tuple(r) for r in found} == wanted
    assert nearest.top_k(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0
