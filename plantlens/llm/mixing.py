"""Mixing sources to target weights by temperature, with a token budget.

A source with the share p of all tokens gets a weight proportional to p ** exponent: 1 keeps the
natural mix, 0 treats all sources alike.  The exponent is found by bisection so that the mix
meets a target entropy, or is as flat as a limit on repetition allows.  The weights are then
realised exactly: each source's documents are laid out in a fixed random order, epoch after
epoch, until its share of the budget is used, and this line is cut into blocks.  Every
block of the mix so holds all sources in their target weights and is shuffled in itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALVINGS_PER_PASS = 5
PASSES = 6


@dataclass(frozen=True)
class Temperature:
    """``exponent`` of the token shares, and the token ``budget`` of the whole mix."""

    exponent: float
    budget: float


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_tokens(docs: DataFrame) -> DataFrame:
    """``source, tokens`` for ``docs`` with ``source`` and ``n_tokens``; NULL is a source too."""
    return docs.groupBy("source").agg(F.sum(F.coalesce("n_tokens", F.lit(0))).alias("tokens"))


def _measure(totals: DataFrame, exponents: list[float], budget: float | None):
    """For each exponent: entropy, budget, and the most epochs of any source."""
    found = totals.where("tokens > 0").agg(F.sum("tokens").alias("all")).first()["all"]
    if not found:
        return None
    share = F.col("tokens") / F.lit(float(found))
    columns = []
    for at, exponent in enumerate(exponents):
        part = F.pow(share, F.lit(exponent))
        columns += [F.sum(part).alias(f"z{at}"), F.sum(part * F.log(share)).alias(f"s{at}")]
    row = totals.where("tokens > 0").agg(
        F.min(share).alias("least"), F.max(share).alias("most"), *columns
    ).first()
    out = []
    for at, exponent in enumerate(exponents):
        z, s = row[f"z{at}"], row[f"s{at}"]
        whole = found * z * row["most"] ** (1 - exponent)  # the largest source just once
        spent = whole if budget is None else float(budget)
        epochs = spent / found / z * row["least"] ** (exponent - 1)
        out.append((math.log(z) - exponent * s / z, spent, epochs))
    return out


def find_temperature(
    totals: DataFrame,
    *,
    budget: float | None = None,
    target_entropy: float | None = None,
    repetition_limit: float | None = None,
) -> Temperature:
    """Bisect the exponent in [0, 1]; totals stay in Spark, one row per pass comes back.

    ``target_entropy`` (in nats) asks for the largest exponent whose mix has at least that
    entropy, ``repetition_limit`` for the smallest one that repeats no source more often; give
    one of them.  Targets out of reach give the nearest end.  Without a ``budget`` the mix is
    just large enough to use every document at least once.
    """
    if (target_entropy is None) == (repetition_limit is None):
        raise ValueError("give either target_entropy or repetition_limit")

    def flat_enough(entropy: float, epochs: float) -> bool:
        if target_entropy is not None:
            return entropy >= target_entropy
        return epochs > repetition_limit

    ends = _measure(totals, [0.0, 1.0], budget)
    if ends is None:
        return Temperature(1.0, 0.0)
    if not flat_enough(ends[0][0], ends[0][2]):
        return Temperature(0.0, ends[0][1])
    if flat_enough(ends[1][0], ends[1][2]):
        return Temperature(1.0, ends[1][1])
    low, high = 0.0, 1.0  # flat enough at low, not at high
    for _ in range(PASSES):
        parts = 2**HALVINGS_PER_PASS
        inner = [low + (high - low) * k / parts for k in range(1, parts)]
        flat = [flat_enough(h, e) for h, _, e in _measure(totals, inner, budget)]
        points, left, right = [low, *inner, high], 0, parts
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if flat[middle - 1] else (left, middle)
        low, high = points[left], points[right]
    exponent = low if target_entropy is not None else high
    return Temperature(exponent, _measure(totals, [exponent], budget)[0][1])


def mix(
    docs: DataFrame,
    *,
    budget: float | None = None,
    target_entropy: float | None = None,
    repetition_limit: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``source``, ``n_tokens``) into blocks of the target mix.

    Returns all columns of ``docs`` in ``doc`` and, for each time that a document is used,
    ``epoch`` (from 0), ``weight`` of its source, ``block`` and ``place`` (order by it within a
    block).  Sources without any token have weight 0 and are passed on once.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    place = F.xxhash64(F.lit(seed), "doc_id", "source")
    # Running sums in two steps, each over about the square root of all rows at most.
    cells = max(1, math.isqrt(docs.count()))
    rows = docs.select(
        F.struct("*").alias("doc"),
        name.alias("name"),
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n"),
        place.alias("order"),
        F.pmod(place, F.lit(cells)).alias("cell"),
    )
    sums = rows.groupBy("name", "cell").agg(F.sum("n").alias("n")).checkpoint()
    totals = sums.groupBy("name").agg(F.sum("n").alias("tokens"))
    found = find_temperature(
        totals,
        budget=budget,
        target_entropy=target_entropy,
        repetition_limit=repetition_limit,
    )
    powers = totals.where("tokens > 0").select(
        "name", "tokens", F.pow(F.col("tokens").cast("double"), F.lit(found.exponent)).alias("power")
    )
    weights = powers.join(F.broadcast(powers.agg(F.sum("power").alias("all")))).select(
        "name", "tokens", (F.col("power") / F.col("all")).alias("weight")
    )
    before = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells_of = sums.select(
        "name", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start")
    ).join(weights, "name", "left")
    within = (
        Window.partitionBy("name", "cell")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quota = F.col("weight") * F.lit(found.budget)
    start = F.col("cell_start") + F.col("cell_sum")
    # A hair under a whole epoch is a whole epoch: quotas carry rounding errors.
    uses = F.when(F.col("weight").isNull(), F.lit(1)).otherwise(
        F.ceil((quota - start) / F.col("tokens") - F.lit(1e-9))
    )
    if budget is None:  # documents without tokens at the very end start where the quota ends
        uses = F.greatest(uses, F.lit(1))
    at = (F.col("epoch") * F.col("tokens") + start) / quota
    blocks = max(1, math.ceil(found.budget / block_tokens))
    return (
        rows.withColumn("cell_sum", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(cells_of, ["name", "cell"])
        .withColumn("uses", uses)
        .where("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)))
        .select(
            "doc",
            "epoch",
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
            F.least(F.floor(F.coalesce(at, F.lit(0.0)) * blocks), F.lit(blocks - 1)).alias("block"),
            F.xxhash64(F.lit(seed), "order", "epoch").alias("place"),
        )
    )
