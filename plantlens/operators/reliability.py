"""Machine reliability statistics and the maintenance risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.functions import ratio, round_half_away
from plantlens.operators.joins import left_join_few
from plantlens.operators.scoring import minmax_normalize, weighted_score

# Weights of the machine risk score, in summation order.
MACHINE_WEIGHTS = (
    ("mtbf_risk_norm", 0.30),
    ("downtime_freq_norm", 0.30),
    ("cycle_time_norm", 0.20),
    ("repair_history_norm", 0.20),
)


def machine_reliability(
    machines: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    count_runs_once: bool = False,
) -> DataFrame:
    """Per machine, idle ones included: runs, failures, downtime, MTBF, frequency, CV.

    Events attach to runs by ``run_id`` (not by their own machine id).  By
    default a run with k events is k joined rows, so it counts k times in the
    run count, planned minutes and the units statistics; with
    ``count_runs_once`` events are first summed per run.

    The statistics are aggregated per machine before meeting the machine
    table, so the only large join is runs with events on ``run_id``, in which
    runs without events stay where they are.
    """
    run_cols = runs.select("run_id", "machine_id", "planned_runtime_min", "units_produced")
    ev = events.filter(F.col("run_id").isNotNull())
    if count_runs_once:
        per_run = ev.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        )
        joined = left_join_few(run_cols, per_run, "run_id", keys=ev)
        failures = F.coalesce(F.sum("events"), F.lit(0)).cast("bigint")
        minutes = F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint")
    else:
        per_event = ev.select("run_id", F.lit(1).alias("event"), "duration_minutes")
        joined = left_join_few(run_cols, per_event, "run_id")
        failures = F.count("event")
        minutes = F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint")
    stats = joined.groupBy("machine_id").agg(
        F.count("run_id").alias("total_runs"),
        failures.alias("total_failures"),
        F.sum("planned_runtime_min").cast("bigint").alias("total_planned_minutes"),
        minutes.alias("total_downtime_minutes"),
        F.stddev_samp("units_produced").alias("units_sd"),
        F.avg("units_produced").alias("units_mean"),
    )
    base = machines.select("machine_id", "line_id", "machine_type").join(stats, "machine_id", "left")
    return reliability_ratios(base, "machine_id", "line_id", "machine_type")


def reliability_ratios(base: DataFrame, *keys: str) -> DataFrame:
    """``keys`` with counts, MTBF, frequency and CV from the sums of each row."""
    runs_n = F.coalesce(F.col("total_runs"), F.lit(0)).cast("bigint")
    fails_n = F.coalesce(F.col("total_failures"), F.lit(0)).cast("bigint")
    planned = F.col("total_planned_minutes")
    return base.select(
        *keys,
        runs_n.alias("total_runs"),
        fails_n.alias("total_failures"),
        planned.alias("total_planned_minutes"),
        F.coalesce(F.col("total_downtime_minutes"), F.lit(0)).cast("bigint").alias("total_downtime_minutes"),
        F.when(runs_n == 0, F.lit(None).cast("double"))
        .when(fails_n > 0, planned.cast("double") / fails_n.cast("double"))
        .otherwise(planned.cast("double"))
        .alias("mtbf_minutes"),
        F.when(runs_n == 0, F.lit(None).cast("double"))
        .otherwise(fails_n.cast("double") / runs_n.cast("double"))
        .alias("downtime_frequency"),
        ratio(F.coalesce(F.col("units_sd"), F.lit(0.0)), F.col("units_mean")).alias("cycle_time_cv"),
    )


def machine_risk_components(reliability: DataFrame, within: str | None = None) -> DataFrame:
    """The four min-max scaled components; MTBF is inverted (long MTBF = low risk)."""
    return minmax_normalize(
        reliability,
        {
            "mtbf_minutes": "mtbf_risk_norm",
            "downtime_frequency": "downtime_freq_norm",
            "cycle_time_cv": "cycle_time_norm",
            "total_downtime_minutes": "repair_history_norm",
        },
        invert=("mtbf_minutes",),
        within=within,
    )


def machine_risk_score(
    machines: DataFrame,
    runs: DataFrame,
    events: DataFrame,
    count_runs_once: bool = False,
) -> DataFrame:
    """0-100 maintenance risk per machine, highest first.

    100 x (0.30 inverted MTBF + 0.30 frequency + 0.20 output CV + 0.20 downtime),
    each min-max scaled over all machines, NULL or constant features adding 0.
    """
    scored = machine_risk_components(machine_reliability(machines, runs, events, count_runs_once))
    return scored.select(
        "machine_id",
        "line_id",
        "machine_type",
        "total_runs",
        "total_failures",
        round_half_away(F.col("mtbf_minutes"), 1).alias("mtbf_minutes"),
        "total_downtime_minutes",
        weighted_score(MACHINE_WEIGHTS).alias("machine_risk_score"),
    )
