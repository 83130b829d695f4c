"""The rounding helper agrees with SQL engines that round the stored double."""

import random

import duckdb
from pyspark.sql import functions as F

from plantlens.functions import ratio, round_half_away


def test_rounding_matches_sql_engine(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [1.005, 2.675, 0.125, -0.125, 1.0000500000000001, 0.8571428571428571, 1e-9]
    places = [0, 1, 2, 3, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = df.select("i", *[round_half_away(F.col("x"), p).alias(f"r{p}") for p in places]).orderBy("i").collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, x DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    cols = ", ".join(f"ROUND(x, {p})" for p in places)
    expected = con.execute(f"SELECT i, {cols} FROM t ORDER BY i").fetchall()
    mismatches = [
        (g.i, p) for g, e in zip(got, expected) for k, p in enumerate(places) if g[f"r{p}"] != e[k + 1]
    ]
    assert not mismatches, mismatches[:10]


def test_ratio_is_null_for_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2)], "a int, b int")
    assert [r.q for r in df.select(ratio(F.col("a"), F.col("b")).alias("q")).collect()] == [None, None, 1.5]
