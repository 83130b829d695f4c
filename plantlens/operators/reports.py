"""Company-level reports over the marts: plant benchmark, loss totals, KPIs.

Whole-table figures are global aggregates (one row, partial aggregation on
every partition first) joined back as a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OEE_TARGET = 0.85
RECOVERABLE_SHARE = 0.15
TARGET_FAILURE_RATE = 0.0339


def plant_benchmark(daily: DataFrame, plants: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Unweighted mean daily OEE per plant against the target, with the company
    average (mean of plant means) and the best plant's mean on every row."""
    per_plant = (
        daily.filter(F.col("oee").isNotNull())
        .join(plants.select("plant_id", "plant_name"), "plant_id", "inner")
        .groupBy("plant_id", "plant_name")
        .agg(F.avg("oee").alias("avg_oee"))
    )
    company = per_plant.agg(
        F.avg("avg_oee").alias("company_avg_oee"), F.max("avg_oee").alias("best_plant_oee")
    )
    return per_plant.crossJoin(F.broadcast(company)).select(
        "plant_id",
        "plant_name",
        "avg_oee",
        F.when(F.col("avg_oee") >= F.lit(target), F.lit("Above Target"))
        .otherwise(F.lit("Below Target"))
        .alias("target_status"),
        "company_avg_oee",
        "best_plant_oee",
    )


def financial_totals(daily: DataFrame, recoverable: float = RECOVERABLE_SHARE) -> DataFrame:
    """One row: total downtime, scrap and lost revenue, and the recoverable share."""
    return daily.agg(
        F.sum("downtime_cost_usd").alias("total_downtime_cost_usd"),
        F.sum("scrap_cost_usd").alias("total_scrap_cost_usd"),
        F.sum("lost_production_revenue_usd").alias("total_lost_revenue_usd"),
    ).withColumn("recoverable_capacity_usd", F.lit(recoverable) * F.col("total_lost_revenue_usd"))


def failure_rate_check(runs: DataFrame, machine_events: DataFrame, target: float = TARGET_FAILURE_RATE) -> DataFrame:
    """Machine downtime events per production run, beside the target rate."""
    events = machine_events.agg(F.count(F.lit(1)).alias("machine_events"))
    n_runs = runs.agg(F.count(F.lit(1)).alias("runs"))
    return events.crossJoin(n_runs).select(
        "machine_events",
        "runs",
        F.try_divide(F.col("machine_events").cast("double"), F.col("runs").cast("double")).alias(
            "observed_failure_rate"
        ),
        F.lit(target).alias("target_failure_rate"),
    )


def worst_line(daily: DataFrame, k: int = 1) -> DataFrame:
    """The line(s) with the lowest mean daily OEE; ties to the smallest id."""
    return (
        daily.filter(F.col("line_id").isNotNull() & F.col("oee").isNotNull())
        .groupBy("line_id")
        .agg(F.avg("oee").alias("avg_oee"), F.count(F.lit(1)).alias("days"))
        .orderBy(F.asc("avg_oee"), F.asc("line_id"))
        .limit(k)
    )


def executive_kpis(
    benchmark: DataFrame, totals: DataFrame, failure: DataFrame, top: DataFrame
) -> DataFrame:
    """One row of headline figures, including the single largest risk."""
    company = benchmark.agg(F.max("company_avg_oee").alias("company_avg_oee"))
    first = top.agg(
        F.min_by("entity_id", F.struct("impact_rank", "risk_type", "entity_id")).alias("top_risk_entity")
    )
    return (
        company.crossJoin(totals)
        .crossJoin(failure.select("observed_failure_rate"))
        .crossJoin(first)
        .select(
            "company_avg_oee",
            "total_downtime_cost_usd",
            "total_scrap_cost_usd",
            "total_lost_revenue_usd",
            "recoverable_capacity_usd",
            "observed_failure_rate",
            "top_risk_entity",
        )
    )


def downtime_by_reason(priced: DataFrame) -> DataFrame:
    """Downtime per cleaned reason code, machine and shortage events alike:
    events, minutes, recorded cost, its share of all recorded cost, and the
    rank by cost.  The codes are the fixed rate table's, so the ranking window
    sees at most that many rows."""
    per = priced.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("duration_minutes").cast("bigint").alias("downtime_minutes"),
        F.sum("recorded_cost_usd").alias("downtime_cost_usd"),
    )
    total = per.agg(F.sum("downtime_cost_usd").alias("__total"))
    order = Window.orderBy(F.desc_nulls_last("downtime_cost_usd"), F.asc("reason_code"))
    return (
        per.crossJoin(F.broadcast(total))
        .select(
            "reason_code",
            "events",
            "downtime_minutes",
            "downtime_cost_usd",
            F.try_divide(F.col("downtime_cost_usd"), F.col("__total")).alias("cost_share"),
        )
        .withColumn("cost_rank", F.row_number().over(order).cast("int"))
    )
