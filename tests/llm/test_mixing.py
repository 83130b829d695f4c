import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantlens.llm import mixing, queries


@pytest.fixture(scope="module")
def totals(spark):
    return spark.createDataFrame([("a", 8000), ("b", 1000), (None, 1000), ("c", 0)], "source string, tokens long")


def test_exponent_meets_its_target(totals):
    shares = [0.8, 0.1, 0.1]

    def entropy(exponent):
        powers = [p**exponent for p in shares]
        return -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers)

    found = mixing.find_temperature(totals, target_entropy=0.9)
    assert entropy(found.exponent) == pytest.approx(0.9, abs=1e-6)
    found = mixing.find_temperature(totals, repetition_limit=2)
    assert 8 ** (1 - found.exponent) == pytest.approx(2, abs=1e-6)
    assert mixing.find_temperature(totals, repetition_limit=100).exponent == 0
    assert mixing.find_temperature(totals, target_entropy=0.1).exponent == 1
    with pytest.raises(ValueError):
        mixing.find_temperature(totals)


def test_mix_uses_all_documents_and_keeps_weights(spark):
    rows = [(i, "big" if i % 9 else "small", 10 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    mixed = mixing.mix(docs, repetition_limit=3, block_tokens=5000).select("doc.*", "*").drop("doc")
    found = mixed.collect()
    uses = Counter(r["doc_id"] for r in found)
    assert set(uses) == set(range(3000))
    assert all(uses[i] == (1 if i % 9 else 3) for i in range(3000))
    weight = {r["source"]: r["weight"] for r in found}
    blocks = Counter()
    for r in found:
        blocks[r["block"], r["source"]] += r["n_tokens"]
    for block in {b for b, _ in blocks}:
        all_tokens = blocks[block, "big"] + blocks[block, "small"]
        assert blocks[block, "small"] / all_tokens == pytest.approx(weight["small"], abs=0.02)


def test_documents_without_tokens_are_used_wherever_they_come(spark):
    rows = [(i, "big" if i % 9 else "small", 10 if i < 20 else 0) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    found = mixing.mix(docs, repetition_limit=3).select("doc.doc_id").distinct()
    assert found.count() == 500


def test_budget_is_met_for_each_source(spark, folder):
    docs = queries.read(spark, folder, "documents").withColumn("n_tokens", mixing.count_words(F.col("text")))
    every = docs.agg(F.sum("n_tokens")).first()[0]
    mixed = mixing.mix(docs, budget=every / 2, repetition_limit=1.5).select("doc.*", "weight")
    longest = docs.agg(F.max("n_tokens")).first()[0]
    for row in mixed.groupBy("source", "weight").agg(F.sum("n_tokens").alias("n")).collect():
        assert 0 <= row["n"] - row["weight"] * every / 2 <= longest


def test_odd_and_empty_tables(odd_docs, no_docs):
    counted = odd_docs.withColumn("n_tokens", mixing.count_words(F.col("text")))
    mixed = mixing.mix(counted.selectExpr("*", "1 as weight", "2 as block"), repetition_limit=2)
    assert mixed.count() == counted.count()
    assert mixing.mix(no_docs.withColumn("n_tokens", F.lit(1)), repetition_limit=2).count() == 0
