"""Supplier statistics, downtime pricing, shortage events and the material flow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions import REASON_RATES_USD_PER_MIN, round_half_away, tier_for
from plantlens.operators.scoring import minmax_normalize, weighted_score

SHORTAGE_REASON = "MATERIAL_SHORTAGE"
SHORTAGE_USD_PER_MIN = 95.0
MINUTES_PER_DAY_LATE = 60
MAX_TOLERATED_DELAY_DAYS = 5
CRITICAL_RANK = "Critical"

# Weights of the supplier risk score, in summation order.
SUPPLIER_WEIGHTS = (
    ("late_rate_norm", 0.35),
    ("variability_norm", 0.25),
    ("dependency_norm", 0.20),
    ("impact_norm", 0.20),
)


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Per supplier (NULL is a group): count, late rate and delay spread.

    Late rate is the mean of ``1 - is_on_time``, so early and unknown delays
    count as late; the spread is the sample standard deviation of the known
    delays, on-time deliveries included.
    """
    return deliveries.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.avg(F.lit(1) - F.col("is_on_time")).alias("late_rate"),
        F.stddev_samp("delay_days").alias("delay_days_stddev"),
    )


def supplier_dependency(materials: DataFrame) -> DataFrame:
    """Per supplier: materials supplied and how many are ranked exactly Critical."""
    return materials.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("materials_sourced"),
        F.count_if(F.col("criticality_rank") == CRITICAL_RANK).alias("critical_materials_sourced"),
    )


def shortage_impact(events: DataFrame) -> DataFrame:
    """Per supplier named by an event: total event cost (reason code not tested)."""
    return (
        events.filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.sum("cost_impact_usd").cast("double").alias("total_shortage_cost_usd"))
    )


def supplier_features(
    suppliers: DataFrame, deliveries: DataFrame, materials: DataFrame, events: DataFrame
) -> DataFrame:
    """Every supplier with its four risk inputs, 0 where it has none."""
    stats = delivery_stats(deliveries).select("supplier_id", "late_rate", "delay_days_stddev")
    dep = supplier_dependency(materials).select("supplier_id", "critical_materials_sourced")
    imp = shortage_impact(events)
    joined = (
        suppliers.join(stats, "supplier_id", "left")
        .join(dep, "supplier_id", "left")
        .join(imp, "supplier_id", "left")
    )
    return joined.withColumns(
        {
            "late_rate": F.coalesce(F.col("late_rate"), F.lit(0.0)),
            "delay_days_stddev": F.coalesce(F.col("delay_days_stddev"), F.lit(0.0)),
            "critical_materials_sourced": F.coalesce(
                F.col("critical_materials_sourced"), F.lit(0).cast("bigint")
            ),
            "total_shortage_cost_usd": F.coalesce(F.col("total_shortage_cost_usd"), F.lit(0.0)),
        }
    )


def supplier_risk_components(features: DataFrame, within: str | None = None) -> DataFrame:
    return minmax_normalize(
        features,
        {
            "late_rate": "late_rate_norm",
            "delay_days_stddev": "variability_norm",
            "critical_materials_sourced": "dependency_norm",
            "total_shortage_cost_usd": "impact_norm",
        },
        within=within,
    )


def supplier_risk_score(
    suppliers: DataFrame, deliveries: DataFrame, materials: DataFrame, events: DataFrame
) -> DataFrame:
    """0-100 supplier risk: 0.35 late rate, 0.25 delay spread, 0.20 critical
    materials, 0.20 shortage cost, each min-max scaled over all suppliers."""
    scored = supplier_risk_components(supplier_features(suppliers, deliveries, materials, events))
    return scored.select(
        "supplier_id",
        "supplier_name",
        "region",
        "lpi_score",
        "tier",
        round_half_away(F.col("late_rate"), 3).alias("observed_late_rate"),
        F.col("critical_materials_sourced").cast("bigint").alias("critical_materials_sourced"),
        round_half_away(F.col("total_shortage_cost_usd"), 2).alias("total_shortage_cost_usd"),
        weighted_score(SUPPLIER_WEIGHTS).alias("supplier_risk_score"),
    )


def _rate_map(rates: Mapping[str, float]):
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(float(rate))]
    return F.create_map(*pairs)


def clean_reason(code):
    """Reason code with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def price_downtime(events: DataFrame, rates: Mapping[str, float] = REASON_RATES_USD_PER_MIN) -> DataFrame:
    """Each event priced at the fixed rate of its cleaned reason code.

    The rates are a literal map evaluated inside the generated code, so no join
    is needed.  An unknown or NULL code fails every job that reads the code or a price.
    """
    cleaned = clean_reason(F.col("reason_code"))
    code = F.when(
        _rate_map(rates)[cleaned].isNull(),
        F.raise_error(F.concat(F.lit("unknown downtime reason code: "), F.coalesce(F.col("reason_code"), F.lit("NULL")))),
    ).otherwise(cleaned)
    rate = _rate_map(rates)[code]
    return events.select(
        "downtime_id",
        code.alias("reason_code"),
        "duration_minutes",
        rate.cast("double").alias("rate_usd_per_min"),
        (F.col("duration_minutes").cast("double") * rate.cast("double")).alias("priced_cost_usd"),
        F.col("cost_impact_usd").alias("recorded_cost_usd"),
    )


def downtime_cost_mismatch(priced: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Priced events whose recorded cost is missing or off by more than ``tolerance``."""
    diff = F.col("recorded_cost_usd") - F.col("priced_cost_usd")
    return priced.filter(
        F.col("recorded_cost_usd").isNull()
        | F.col("priced_cost_usd").isNull()
        | (F.abs(diff) > F.lit(tolerance))
    ).select(
        "downtime_id",
        "reason_code",
        "duration_minutes",
        "recorded_cost_usd",
        "priced_cost_usd",
        diff.alias("difference_usd"),
    )


def derive_shortages(
    deliveries: DataFrame,
    materials: DataFrame,
    max_tolerated_delay: int = MAX_TOLERATED_DELAY_DAYS,
    usd_per_min: float = SHORTAGE_USD_PER_MIN,
) -> DataFrame:
    """Severely late deliveries of Critical materials as shortage downtime events.

    60 minutes per day late at 95 USD a minute, dated on the actual arrival,
    with no run, machine or line.  Repeated deliveries give repeated events.
    """
    critical = materials.filter(F.col("criticality_rank") == CRITICAL_RANK).select(
        "material_id", F.col("supplier_id").alias("material_supplier_id")
    )
    late = deliveries.filter(F.col("delay_days") > max_tolerated_delay).select(
        "delivery_id", "material_id", "actual_date", "delay_days"
    )
    minutes = (F.col("delay_days") * F.lit(MINUTES_PER_DAY_LATE)).cast("int")
    return late.join(critical, "material_id", "inner").select(
        F.concat(F.lit("DT-MS-"), F.regexp_replace("delivery_id", "^DEL-", "")).alias("downtime_id"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("machine_id"),
        F.col("actual_date").alias("downtime_date"),
        F.lit(SHORTAGE_REASON).alias("reason_code"),
        minutes.alias("duration_minutes"),
        (minutes.cast("double") * F.lit(usd_per_min)).alias("cost_impact_usd"),
        F.col("material_supplier_id").alias("supplier_id"),
        "material_id",
        F.lit(None).cast("string").alias("line_id"),
    )


def shortage_log_reconciliation(derived: DataFrame, logged: DataFrame) -> DataFrame:
    """Shortage ids implied by deliveries but not logged, and logged but not implied.

    Both sides are reduced to one row per id before the full outer join, so
    repeated events do not multiply.
    """
    d = derived.groupBy("downtime_id").agg(
        F.max("duration_minutes").alias("derived_minutes"), F.lit(1).alias("__d")
    )
    lg = logged.groupBy("downtime_id").agg(
        F.max(F.col("duration_minutes").cast("int")).alias("logged_minutes"), F.lit(1).alias("__l")
    )
    return (
        d.join(lg, "downtime_id", "full_outer")
        .filter(F.col("__d").isNull() | F.col("__l").isNull())
        .select(
            "downtime_id",
            F.when(F.col("__l").isNull(), F.lit("not_logged")).otherwise(F.lit("not_derived")).alias("status"),
            F.col("derived_minutes").cast("int"),
            F.col("logged_minutes").cast("int"),
        )
    )


def material_line_edges(shortages: DataFrame) -> DataFrame:
    """Distinct material-line pairs linked by shortage events, with counts and dates."""
    return (
        shortages.filter(F.col("material_id").isNotNull() & F.col("line_id").isNotNull())
        .groupBy("material_id", "line_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def material_flow(
    supplier_scores: DataFrame,
    materials: DataFrame,
    edges: DataFrame,
    lines: DataFrame,
    supplier_id: str | None = None,
) -> DataFrame:
    """Supplier -> material -> line paths with score, tier and criticality.

    Every link must match; a given ``supplier_id`` keeps only its chain.
    """
    s = supplier_scores.select("supplier_id", "supplier_name", "supplier_risk_score")
    if supplier_id is not None:
        s = s.filter(F.col("supplier_id") == supplier_id)
    m = materials.select("material_id", "material_name", "criticality_rank", "supplier_id")
    e = edges.select("material_id", "line_id").distinct()
    ln = lines.select("line_id", "plant_id")
    paths = s.join(m, "supplier_id").join(e, "material_id").join(ln, "line_id")
    return paths.select(
        "supplier_id",
        "supplier_name",
        "supplier_risk_score",
        tier_for(F.col("supplier_risk_score")).alias("risk_tier"),
        "material_id",
        "material_name",
        "criticality_rank",
        "line_id",
        "plant_id",
    ).distinct()


def top_supplier(supplier_scores: DataFrame) -> DataFrame:
    """The one supplier with the highest score; ties to the larger shortage cost,
    then the smallest id."""
    return supplier_scores.orderBy(
        F.desc_nulls_last("supplier_risk_score"),
        F.desc_nulls_last("total_shortage_cost_usd"),
        F.asc("supplier_id"),
    ).limit(1)


def supplier_downstream_chain(
    supplier_scores: DataFrame, materials: DataFrame, edges: DataFrame, lines: DataFrame
) -> DataFrame:
    """The material flow of the highest-risk supplier only."""
    chosen = top_supplier(supplier_scores).select("supplier_id")
    scores = supplier_scores.join(chosen, "supplier_id", "left_semi")
    return material_flow(scores, materials, edges, lines)


def supplier_on_time_prior(suppliers: DataFrame, base: float = 0.85, cap: float = 0.99) -> DataFrame:
    """Expected on-time rate from the region's logistics score:
    min(0.99, 0.85 x (0.6 + 0.4 x lpi / 5)), 3 places; NULL without a score."""
    lpi = F.col("lpi_score")
    expected = F.least(F.lit(cap), F.lit(base) * (F.lit(0.6) + F.lit(0.4) * lpi / F.lit(5.0)))
    return suppliers.select(
        "supplier_id",
        "lpi_score",
        F.when(lpi.isNull(), F.lit(None).cast("double"))
        .otherwise(round_half_away(expected, 3))
        .alias("expected_on_time_rate"),
        F.col("on_time_delivery_rate").alias("recorded_on_time_rate"),
    )


def regional_reliability(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Observed on-time rate per supplier region beside the expected rate and
    mean logistics score of the region's suppliers."""
    observed = (
        deliveries.select("supplier_id", "is_on_time")
        .join(suppliers.select("supplier_id", "region"), "supplier_id", "inner")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.avg("is_on_time").alias("observed_on_time_rate"),
        )
    )
    expected = suppliers.groupBy(F.col("region").alias("__region")).agg(
        F.avg("on_time_delivery_rate").alias("expected_on_time_rate"),
        F.avg("lpi_score").alias("avg_lpi_score"),
    )
    return observed.join(
        expected, observed["region"].eqNullSafe(expected["__region"]), "left"
    ).select("region", "deliveries", "observed_on_time_rate", "expected_on_time_rate", "avg_lpi_score")


def alternate_vendors(scores: DataFrame, materials: DataFrame, high_risk: float = 70.0) -> DataFrame:
    """Less risky suppliers for each critical material of a high-risk supplier, best first.

    A candidate scores below ``high_risk`` and supplies a material of the same category.  Suppliers
    are reduced to one row per category before the join, so each candidate meets a material once.
    """
    score = F.col("supplier_risk_score")
    needed = (
        materials.where(F.col("criticality_rank") == CRITICAL_RANK)
        .select("material_id", "category", "supplier_id")
        .distinct()
        .join(scores.where(score >= high_risk).select("supplier_id", score), "supplier_id")
    )
    candidates = (
        materials.select("supplier_id", "category")
        .distinct()
        .join(scores.where(score < high_risk).select("supplier_id", score), "supplier_id")
        .select(
            "category", F.col("supplier_id").alias("candidate_id"), score.alias("candidate_risk_score")
        )
    )
    best_first = Window.partitionBy("material_id").orderBy("candidate_risk_score", "candidate_id")
    return needed.join(candidates, "category").select(
        "material_id",
        "category",
        "supplier_id",
        "supplier_risk_score",
        "candidate_id",
        "candidate_risk_score",
        F.row_number().over(best_first).cast("bigint").alias("candidate_rank"),
    )
