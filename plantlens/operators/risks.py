"""The risk register, the command-center top risks and the scorecards.

Top-k lists sort and cut first (``TakeOrderedAndProject``: each partition keeps
its own k best, then one task merges k rows per partition), and only then
number or rank the k surviving rows, so no window ever sees more than k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions import MACHINE_ACTIONS, SUPPLIER_ACTIONS, action_for, round_half_away, tier_for

MACHINE_RISK = "Machine Risk"
SUPPLIER_RISK = "Supplier Risk"
MACHINE_USD_PER_DOWNTIME_MIN = 65.0

# Persona name -> risk type it sees; any other persona sees every risk.
PERSONA_RISK_TYPES = {"Operations": MACHINE_RISK, "Procurement": SUPPLIER_RISK}


def risk_register(
    machine_scores: DataFrame,
    supplier_scores: DataFrame,
    usd_per_min: float = MACHINE_USD_PER_DOWNTIME_MIN,
) -> DataFrame:
    """Machine and supplier risks in one shape, with impact and action.

    Machine impact is downtime minutes at a flat rate; supplier impact is the
    shortage cost it caused.  A NULL part makes the description NULL.
    """
    machines = machine_scores.select(
        F.lit(MACHINE_RISK).alias("risk_type"),
        F.col("machine_id").alias("entity_id"),
        F.concat(
            F.col("machine_type"), F.lit(" "), F.col("machine_id"), F.lit(" (Line "), F.col("line_id"), F.lit(")")
        ).alias("description"),
        F.col("machine_risk_score").alias("risk_score"),
        (F.col("total_downtime_minutes").cast("double") * F.lit(usd_per_min)).alias(
            "estimated_financial_impact_usd"
        ),
        action_for(F.col("machine_risk_score"), MACHINE_ACTIONS).alias("recommended_action"),
    )
    suppliers = supplier_scores.select(
        F.lit(SUPPLIER_RISK).alias("risk_type"),
        F.col("supplier_id").alias("entity_id"),
        F.concat(F.col("supplier_name"), F.lit(" ("), F.col("region"), F.lit(")")).alias("description"),
        F.col("supplier_risk_score").alias("risk_score"),
        F.col("total_shortage_cost_usd").cast("double").alias("estimated_financial_impact_usd"),
        action_for(F.col("supplier_risk_score"), SUPPLIER_ACTIONS).alias("recommended_action"),
    )
    return machines.unionByName(suppliers)


def top_risks(register: DataFrame, k: int = 10) -> DataFrame:
    """The k largest risks by impact that have any score or impact, ranked.

    Cut order: unrounded impact descending, then risk type, then entity id.
    ``impact_rank`` ranks the unrounded impact among the k rows (ties share a
    rank and leave gaps); score is shown at 1 place and impact at 0.
    """
    impact = F.col("estimated_financial_impact_usd")
    kept = register.filter((F.col("risk_score") > 0) | (impact > 0))
    cut = kept.orderBy(F.desc_nulls_last(impact), F.asc("risk_type"), F.asc("entity_id")).limit(k)
    ranked = cut.withColumn(
        "impact_rank", F.rank().over(Window.orderBy(F.desc_nulls_last(impact))).cast("bigint")
    )
    return ranked.select(
        "risk_type",
        "entity_id",
        "description",
        round_half_away(F.col("risk_score"), 1).alias("risk_score"),
        round_half_away(impact, 0).alias("estimated_financial_impact_usd"),
        "recommended_action",
        "impact_rank",
    )


def persona_view(top: DataFrame, persona: str = "Operations") -> DataFrame:
    """The top risks one persona sees, filtered after the cut and renumbered."""
    kind = PERSONA_RISK_TYPES.get(persona)
    rows = top if kind is None else top.filter(F.col("risk_type") == kind)
    order = Window.orderBy("impact_rank", "risk_type", "entity_id")
    return rows.withColumn("view_rank", F.row_number().over(order).cast("bigint"))


def risk_tier(
    df: DataFrame, score: str, high: float = 70.0, medium: float = 40.0, out: str = "risk_tier"
) -> DataFrame:
    """Add ``out``: High at ``score >= high``, Medium at ``>= medium``, else Low."""
    return df.withColumn(out, tier_for(F.col(score), ((high, "High"), (medium, "Medium"))))


def recommend_action(
    df: DataFrame, score: str, rules=MACHINE_ACTIONS, out: str = "recommended_action"
) -> DataFrame:
    """Add ``out``: the label of the first (threshold, label) rule the score reaches,
    else the monitor text.  Use ``SUPPLIER_ACTIONS`` for suppliers."""
    return df.withColumn(out, action_for(F.col(score), rules))


def risk_tiers(register: DataFrame) -> DataFrame:
    """High / Medium / Low tier of every register score."""
    return register.select(
        "risk_type", "entity_id", "risk_score", tier_for(F.col("risk_score")).alias("risk_tier")
    )


def machine_scorecard(machine_scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring machines with tier, downtime and maintenance action."""
    score = F.col("machine_risk_score")
    cut = machine_scores.orderBy(F.desc_nulls_last(score), F.asc("machine_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last(score), F.asc("machine_id"))
    return cut.select(
        F.row_number().over(order).cast("int").alias("scorecard_rank"),
        "machine_id",
        "line_id",
        "machine_type",
        "machine_risk_score",
        tier_for(score).alias("risk_tier"),
        "total_downtime_minutes",
        action_for(score, MACHINE_ACTIONS).alias("recommended_action"),
    )


def supplier_scorecard(supplier_scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring suppliers with tier, shortage cost and procurement action."""
    score = F.col("supplier_risk_score")
    cut = supplier_scores.orderBy(F.desc_nulls_last(score), F.asc("supplier_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last(score), F.asc("supplier_id"))
    return cut.select(
        F.row_number().over(order).cast("int").alias("scorecard_rank"),
        "supplier_id",
        "supplier_name",
        "region",
        "supplier_risk_score",
        tier_for(score).alias("risk_tier"),
        "total_shortage_cost_usd",
        action_for(score, SUPPLIER_ACTIONS).alias("recommended_action"),
    )
