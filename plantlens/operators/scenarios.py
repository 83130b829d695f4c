"""What-if scenarios: supplier failure, OEE gain and machine outage.

Each scenario takes the list of values to try and joins it to one-row aggregates
of the marts, or to the machines, so only that list or one row is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators.supply import top_supplier

IDEAL_UNITS_PER_SHIFT = 350.0
MARGIN_USD_PER_UNIT = 40.0
SHIFT_MINUTES = 480.0
YEARS_COVERED = 1.5
LOST_REVENUE_MULTIPLIER = 8.0

SEVERITIES_PCT = tuple(range(0, 101, 5))
GAINS_PCT = tuple(half / 2 for half in range(11))
OUTAGE_HOURS = tuple(range(0, 73, 4))

DEFAULT_SEVERITY_PCT = 30
DEFAULT_GAIN_PCT = 2.0
DEFAULT_OUTAGE_HOURS = 8


def _grid(spark: SparkSession, name: str, values: Iterable[float], kind: str) -> DataFrame:
    """One row for each of the values to try."""
    tried = F.array(*[F.lit(v).cast(kind) for v in values]).cast(f"array<{kind}>")
    return spark.range(1).select(F.explode(tried).alias(name))


def supplier_failure_impact(
    supplier_scores: DataFrame, severities: Iterable[int] = SEVERITIES_PCT
) -> DataFrame:
    """Cost if the top-risk supplier fails, for each severity in percent."""
    grid = _grid(supplier_scores.sparkSession, "severity_pct", severities, "int")
    top = top_supplier(supplier_scores).select("supplier_id", "total_shortage_cost_usd")
    return grid.join(F.broadcast(top), F.lit(True), "left").select(
        "severity_pct",
        "supplier_id",
        (F.col("severity_pct").cast("double") / F.lit(100.0) * F.col("total_shortage_cost_usd")).alias(
            "impact_usd"
        ),
    )


def oee_gain_value(
    daily: DataFrame,
    years: float = YEARS_COVERED,
    multiplier: float = LOST_REVENUE_MULTIPLIER,
    gains: Iterable[float] = GAINS_PCT,
) -> DataFrame:
    """Yearly value of raising OEE, for each gain in points."""
    lost = daily.agg(F.sum("lost_production_revenue_usd").alias("__lost"))
    grid = _grid(daily.sparkSession, "gain_pct", gains, "double")
    return grid.crossJoin(F.broadcast(lost)).select(
        "gain_pct",
        (F.col("__lost") / F.lit(years) * F.col("gain_pct") / F.lit(100.0) * F.lit(multiplier)).alias("value_usd"),
    )


def _value(v) -> Column:
    """A number as a literal, or a column name as that column."""
    return F.col(v).cast("double") if isinstance(v, str) else F.lit(float(v))


def outage_value(hours, ideal_rate=IDEAL_UNITS_PER_SHIFT, margin=MARGIN_USD_PER_UNIT) -> Column:
    """Lost contribution of an outage: shifts lost x ideal units x margin."""
    return (
        hours.cast("double")
        * F.lit(60.0)
        / F.lit(SHIFT_MINUTES)
        * _value(ideal_rate)
        * _value(margin)
    )


def outage_cost(
    machines: DataFrame,
    hours: Iterable[int] = OUTAGE_HOURS,
    ideal_rate=IDEAL_UNITS_PER_SHIFT,
    margin=MARGIN_USD_PER_UNIT,
) -> DataFrame:
    """One row per machine and outage length in hours.

    ``ideal_rate`` and ``margin`` are numbers, or names of machine columns
    when they differ by machine.
    """
    grid = _grid(machines.sparkSession, "outage_hours", hours, "int")
    return machines.crossJoin(F.broadcast(grid)).select(
        "machine_id",
        "outage_hours",
        outage_value(F.col("outage_hours"), ideal_rate, margin).alias("lost_revenue_usd"),
    )


def what_if_defaults(supplier_impact: DataFrame, gain_value: DataFrame) -> DataFrame:
    """The three scenario figures at their default settings, in one row."""
    s = supplier_impact.filter(F.col("severity_pct") == DEFAULT_SEVERITY_PCT).agg(
        F.max("impact_usd").alias("supplier_failure_usd")
    )
    g = gain_value.filter(F.col("gain_pct") == DEFAULT_GAIN_PCT).agg(F.max("value_usd").alias("oee_gain_usd"))
    return s.crossJoin(g).withColumn("outage_usd", outage_value(F.lit(DEFAULT_OUTAGE_HOURS)))
