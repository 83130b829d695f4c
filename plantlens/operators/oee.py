"""Overall equipment effectiveness per line and day, and the cost of its losses.

The chain is downtime per run -> runs enriched with plant and downtime -> one
row per date, line and plant.  Downtime is aggregated to one row per run
before it meets the runs, so the join is one-to-one on ``run_id`` and the
shuffle carries at most one downtime row per run.  Runs without downtime, which
are most, are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.functions import ratio, round_half_away
from plantlens.operators.joins import left_join_few

IDEAL_UNITS_PER_RUN = 350
MARGIN_USD_PER_UNIT = 40.0
SCRAP_COST_USD_PER_UNIT = 22.0
SHIFT_MINUTES = 480.0


def downtime_by_run(events: DataFrame) -> DataFrame:
    """Minutes and cost per run over staged events that name a run.

    Events with no run (material shortages) are dropped before the shuffle, so
    they never pile up under one NULL key.  Repeated events count each time.
    """
    return (
        events.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.sum("duration_minutes").cast("bigint").alias("downtime_minutes"),
            F.sum("cost_impact_usd").cast("double").alias("downtime_cost_usd"),
        )
    )


def enrich_runs(runs: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """One row per staged run with its plant and the downtime recorded against it.

    ``actual_runtime_min`` is planned minus downtime and is not clamped.  An
    unknown or NULL line gives a NULL plant.  Runs with no downtime get 0.
    """
    per_run = downtime_by_run(events)
    plants = lines.select("line_id", "plant_id")
    joined = left_join_few(runs.join(plants, "line_id", "left"), per_run, "run_id", keys=events)
    minutes = F.coalesce(F.col("downtime_minutes"), F.lit(0).cast("bigint"))
    return joined.select(
        "run_id",
        "run_date",
        "shift",
        "line_id",
        "plant_id",
        "machine_id",
        "work_order_id",
        "planned_runtime_min",
        minutes.alias("downtime_minutes"),
        (F.col("planned_runtime_min").cast("bigint") - minutes).alias("actual_runtime_min"),
        "units_produced",
        "units_defective",
        "defect_rate",
        F.coalesce(F.col("downtime_cost_usd"), F.lit(0.0)).alias("downtime_cost_usd"),
    )


DAILY_KEYS = ("run_date", "line_id", "plant_id")


def daily_sums(enriched: DataFrame, keys=DAILY_KEYS) -> DataFrame:
    """Sums and run count per date, line and plant (NULL keys form groups)."""
    return enriched.groupBy(*keys).agg(
        F.sum("planned_runtime_min").cast("bigint").alias("planned_runtime_min"),
        F.sum("actual_runtime_min").cast("bigint").alias("actual_runtime_min"),
        F.sum("downtime_minutes").cast("bigint").alias("downtime_minutes"),
        F.sum("units_produced").cast("bigint").alias("units_produced"),
        F.sum("units_defective").cast("bigint").alias("units_defective"),
        F.sum("downtime_cost_usd").cast("double").alias("downtime_cost_usd"),
        F.count(F.lit(1)).alias("run_count"),
    )


def loss_costs(
    daily: DataFrame,
    ideal_rate: int = IDEAL_UNITS_PER_RUN,
    margin: float = MARGIN_USD_PER_UNIT,
    scrap_cost: float = SCRAP_COST_USD_PER_UNIT,
    shift_min: float = SHIFT_MINUTES,
) -> DataFrame:
    """Add the loss costs of a daily frame with downtime minutes and defective units.

    scrap = defective x 22; lost revenue = downtime / 480 x 350 x 40; both 2 places.
    Downtime cost is kept as recorded.
    """
    lost = F.col("downtime_minutes").cast("double") / F.lit(shift_min) * F.lit(float(ideal_rate)) * F.lit(margin)
    return daily.withColumns(
        {
            "scrap_cost_usd": round_half_away(F.col("units_defective").cast("double") * F.lit(scrap_cost), 2),
            "lost_production_revenue_usd": round_half_away(lost, 2),
        }
    )


def oee_from_sums(
    sums: DataFrame,
    ideal_rate: int = IDEAL_UNITS_PER_RUN,
    margin: float = MARGIN_USD_PER_UNIT,
    scrap_cost: float = SCRAP_COST_USD_PER_UNIT,
    shift_min: float = SHIFT_MINUTES,
    keys=DAILY_KEYS,
) -> DataFrame:
    """Ratios and loss costs from the daily sums.

    availability = actual / planned; performance = min(1, units / (ideal x runs));
    quality = (units - defective) / units.  OEE multiplies the unrounded three.
    A zero or NULL divisor gives NULL.
    """
    availability = ratio(F.col("actual_runtime_min"), F.col("planned_runtime_min"))
    performance = F.least(
        F.lit(1.0),
        ratio(F.col("units_produced"), F.col("run_count") * F.lit(ideal_rate)),
    )
    quality = ratio(F.col("units_produced") - F.col("units_defective"), F.col("units_produced"))
    ratios = sums.select(
        *keys,
        "planned_runtime_min",
        "downtime_minutes",
        "units_produced",
        "units_defective",
        round_half_away(availability, 4).alias("availability"),
        round_half_away(performance, 4).alias("performance"),
        round_half_away(quality, 4).alias("quality"),
        round_half_away(availability * performance * quality, 4).alias("oee"),
        "downtime_cost_usd",
    )
    return loss_costs(ratios, ideal_rate, margin, scrap_cost, shift_min)


def oee_daily(enriched: DataFrame, **params) -> DataFrame:
    """The daily OEE mart from enriched runs; see ``oee_from_sums`` for the rules."""
    return oee_from_sums(daily_sums(enriched), **params)


def clean_shift(shift: Column) -> Column:
    """A shift name with surrounding blanks removed and in title case (Day, Evening, Night)."""
    return F.initcap(F.regexp_replace(shift, r"^\s+|\s+$", ""))


def oee_by_shift(enriched: DataFrame, **params) -> DataFrame:
    """Daily OEE per line and cleaned shift, with the same rules as the daily mart;
    the performance cap counts the runs of that shift."""
    keys = ("run_date", "line_id", "plant_id", "shift")
    cleaned = enriched.withColumn("shift", clean_shift(F.col("shift")))
    return oee_from_sums(daily_sums(cleaned, keys), keys=keys, **params)
