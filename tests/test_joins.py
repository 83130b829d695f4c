"""A left join in which few rows have a partner gives the rows of a plain one and shuffles only those few."""

import pytest
from pyspark.sql import functions as F

from plantlens.operators import joins
from plantlens.operators.joins import left_join_few


@pytest.mark.parametrize("words", [1, joins.WORDS])
def test_same_rows_as_a_plain_left_join(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "WORDS", words)  # one word: most keys share a bit with a partner
    rows = spark.createDataFrame(
        [(None if n % 50 == 0 else f"R{n // 2}", n) for n in range(1000)], "run_id string, n int"
    )
    few = spark.createDataFrame([("R7", 1), ("R7", 1), ("R8", None), (None, 5), ("none", 6)], "run_id string, minutes int")
    plain, found = rows.join(few, "run_id", "left"), left_join_few(rows, few, "run_id")
    assert found.columns == plain.columns
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_rows_without_a_partner_are_not_shuffled(spark):
    rows = spark.range(0, 100_000, 1, 4).select(F.concat(F.lit("R"), "id").alias("run_id"), F.expr("id div 25000 as origin"))
    few = rows.where("run_id like '%000'").select("run_id", F.lit(1).alias("event"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both sides were large
    try:
        there = left_join_few(rows, few, "run_id").select("origin", F.spark_partition_id().alias("partition")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    origins = {}
    for r in there:
        origins.setdefault(r["partition"], set()).add(r["origin"])
    assert len(there) == 100_000
    assert sum(len(origins[r["partition"]]) > 1 for r in there) <= 200
