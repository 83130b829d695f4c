"""How every risk in the register developed from month to month.

All statistics behind the scores follow from sums, so each month only adds its own: a month's
sums are taken once and then added up along the calendar, instead of reading the whole
history again for each month.  Whole numbers are summed, so nothing is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions import round_half_away, sample_deviation
from plantlens.operators.reliability import MACHINE_WEIGHTS, machine_risk_components, reliability_ratios
from plantlens.operators.risks import MACHINE_RISK, MACHINE_USD_PER_DOWNTIME_MIN, SUPPLIER_RISK
from plantlens.operators.scoring import weighted_sum
from plantlens.operators.supply import SUPPLIER_WEIGHTS, supplier_dependency, supplier_risk_components

MACHINE_SUMS = (
    "total_runs", "total_failures", "planned_known", "planned", "total_downtime_minutes", "units_known", "units", "squares",
)
SUPPLIER_SUMS = ("deliveries", "late", "known", "delays", "squares", "cost")


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def machine_sums(runs: DataFrame, events: DataFrame) -> DataFrame:
    """What each month adds to the sums behind a machine's reliability.

    A run counts once until its first event and then once for each event, from the day on which both
    have happened.  So the first event takes the single run away again.
    """
    run = runs.select("run_id", "machine_id", "run_date", "planned_runtime_min", "units_produced")
    named = events.where("run_id is not null").select("run_id", "downtime_date", "duration_minutes")
    first = named.groupBy("run_id").agg(F.min("downtime_date").alias("downtime_date"))
    none = F.lit(None).cast("int").alias("duration_minutes")
    rows = (
        run.select("*", F.lit(None).cast("date").alias("downtime_date"), none, F.lit(1).alias("times"), F.lit(0).alias("failed"))
        .unionByName(run.join(first, "run_id").select("*", none, F.lit(-1).alias("times"), F.lit(0).alias("failed")))
        .unionByName(run.join(named, "run_id").select("*", F.lit(1).alias("times"), F.lit(1).alias("failed")))
    )
    times, planned, units = F.col("times"), F.col("planned_runtime_min"), F.col("units_produced").cast("bigint")
    values = {
        "total_runs": F.when(F.col("run_id").isNotNull(), times),
        "total_failures": F.col("failed"),
        "planned_known": F.when(planned.isNotNull(), times),
        "planned": times * planned,
        "total_downtime_minutes": F.col("duration_minutes"),
        "units_known": F.when(units.isNotNull(), times),
        "units": times * units,
        "squares": times * units * units,
    }
    return rows.groupBy("machine_id", _month(F.greatest("run_date", "downtime_date")).alias("month")).agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )


def supplier_sums(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """What each month adds to the sums behind a supplier's score."""
    delay = F.col("delay_days").cast("bigint")
    arrived = _month(F.coalesce("actual_date", "scheduled_date")).alias("month")
    delivered = deliveries.groupBy("supplier_id", arrived).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(1 - F.col("is_on_time")).alias("late"),
        F.count("delay_days").alias("known"),
        F.sum(delay).alias("delays"),
        F.sum(delay * delay).alias("squares"),
    )
    caused = (
        events.where("supplier_id is not null")
        .groupBy("supplier_id", _month(F.col("downtime_date")).alias("month"))
        .agg(F.sum("cost_impact_usd").alias("cost"))
    )
    return delivered.unionByName(caused, allowMissingColumns=True)


def _so_far(sums: DataFrame, entities: DataFrame, key: str, names: tuple[str, ...], period: DataFrame) -> DataFrame:
    """The sums up to the end of each month of the period, for every entity.

    What came before the period counts from its first month.
    """
    added = (
        sums.crossJoin(F.broadcast(period))
        .groupBy(key, F.greatest("month", "first").alias("month"))
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    months = F.explode(F.sequence("first", "last", F.make_interval(months=F.lit(1)))).alias("month")
    calendar = entities.select(key).distinct().crossJoin(F.broadcast(period.select(months)))
    until = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(added, [key, "month"], "left").select(
        key, "month", *[F.coalesce(F.sum(n).over(until), F.lit(0)).alias(n) for n in names]
    )


def monthly_risk_trend(
    machines: DataFrame,
    runs: DataFrame,
    suppliers: DataFrame,
    deliveries: DataFrame,
    materials: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Score and financial impact of every machine and supplier at the end of each month.

    Each month follows the rules of ``risk_register`` over what had happened by its last day, scaled
    within the month; later rows never change it.  Machines, suppliers and materials count as
    they are now.  ``score_change`` compares unrounded scores with the month before.
    """
    dates = [
        runs.select(F.col("run_date").alias("run"), F.col("run_date").alias("any")),
        events.select(F.lit(None).cast("date").alias("run"), F.col("downtime_date").alias("any")),
        deliveries.select(F.lit(None).cast("date").alias("run"), F.coalesce("actual_date", "scheduled_date").alias("any")),
    ]
    period = (
        dates[0].union(dates[1]).union(dates[2])
        .agg(_month(F.min("run")).alias("first"), _month(F.max("any")).alias("last"))
        .where("first is not null")
    )

    base = _so_far(machine_sums(runs, events), machines, "machine_id", MACHINE_SUMS, period).withColumns(
        {
            "total_planned_minutes": F.when(F.col("planned_known") > 0, F.col("planned")),
            "units_sd": sample_deviation("units_known", "units", "squares"),
            "units_mean": F.try_divide("units", "units_known"),
        }
    )
    machine = machine_risk_components(reliability_ratios(base, "machine_id", "month"), within="month").select(
        F.lit(MACHINE_RISK).alias("risk_type"),
        F.col("machine_id").alias("entity_id"),
        "month",
        (100 * weighted_sum(MACHINE_WEIGHTS)).alias("score"),
        (F.col("total_downtime_minutes") * F.lit(MACHINE_USD_PER_DOWNTIME_MIN)).alias("impact"),
    )

    critical = supplier_dependency(materials).select("supplier_id", "critical_materials_sourced")
    features = _so_far(supplier_sums(deliveries, events), suppliers, "supplier_id", SUPPLIER_SUMS, period)
    features = features.join(critical, "supplier_id", "left").select(
        "supplier_id",
        "month",
        F.coalesce(F.try_divide("late", "deliveries"), F.lit(0.0)).alias("late_rate"),
        F.coalesce(sample_deviation("known", "delays", "squares"), F.lit(0.0)).alias("delay_days_stddev"),
        F.coalesce("critical_materials_sourced", F.lit(0)).alias("critical_materials_sourced"),
        F.col("cost").cast("double").alias("total_shortage_cost_usd"),
    )
    supplier = supplier_risk_components(features, within="month").select(
        F.lit(SUPPLIER_RISK).alias("risk_type"),
        F.col("supplier_id").alias("entity_id"),
        "month",
        (100 * weighted_sum(SUPPLIER_WEIGHTS)).alias("score"),
        round_half_away(F.col("total_shortage_cost_usd"), 2).alias("impact"),
    )

    before = F.lag("score").over(Window.partitionBy("risk_type", "entity_id").orderBy("month"))
    return machine.unionByName(supplier).select(
        "risk_type",
        "entity_id",
        F.last_day("month").alias("month_end"),
        round_half_away(F.col("score"), 1).alias("risk_score"),
        round_half_away(F.col("score") - before, 1).alias("score_change"),
        F.col("impact").alias("estimated_financial_impact_usd"),
    )
