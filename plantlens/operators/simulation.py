"""Simulated production runs and machine failures for given lines and machines.

Useful to size a cluster or to try the marts before real data arrives.  Every draw is a hash of the
seed, of what is drawn and of the run it belongs to, so the same seed gives the same rows, however
Spark splits the work, and a lost task repeats its rows exactly.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions import REASON_RATES_USD_PER_MIN, round_half_away

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2025, 7, 1)
SHIFTS = ("Day", "Evening", "Night")
PLANNED_MINUTES = 480
# Mean and standard deviation.
UNITS, DEFECT_RATE, FAILURE_MINUTES = (300, 40), (0.028, 0.012), (90, 45)
YEARLY_GROWTH, SEASON = 0.02, 0.04
LEAST_DEFECT_RATE, MOST_DEFECT_RATE = 0.001, 104 / 1567
LEAST_FAILURE_MINUTES = 5
# How often machines fail for each reason, relative to each other.
REASON_SHARES = {
    "TOOLING_CHANGEOVER": 46,
    "MECHANICAL_THERMAL": 115,
    "ELECTRICAL_FAULT": 95,
    "OVERLOAD_STOPPAGE": 98,
    "UNPLANNED_OTHER": 19,
}


class _Draws:
    """Independent draws for each value of ``keys``; ``what`` tells the draws of one row apart."""

    def __init__(self, seed: int, *keys: str):
        self.seed, self.keys = seed, keys

    def _hash(self, what: str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(what), *self.keys)

    def below(self, what: str, count: Column) -> Column:
        """A whole number from 0, less than ``count``; NULL when that is 0."""
        return F.when(count > 0, F.try_mod(F.shiftrightunsigned(self._hash(what), 1), count))

    def share(self, what: str) -> Column:
        """Between 0 and 1, both excluded."""
        return (F.shiftrightunsigned(self._hash(what), 12) + F.lit(0.5)) * F.lit(2.0**-52)

    def normal(self, what: str, mean: float, deviation: float) -> Column:
        radius = F.sqrt(F.log(self.share(f"{what} radius")) * -2)
        return F.lit(mean) + radius * F.cos(self.share(f"{what} angle") * (2 * math.pi)) * deviation


def _numbered(ids: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The distinct values of ``key``, numbered from 0, and how many there are.

    Numbers are given in two steps, each over about the square root of all values at most.
    """
    distinct = ids.select(key).where(F.col(key).isNotNull()).distinct()
    count = distinct.count()
    placed = distinct.withColumn("cell", F.pmod(F.xxhash64(key), F.lit(math.isqrt(count) + 1)))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("cell").agg(F.count("*").alias("n")).select(
        "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("cell").orderBy(key)) - 1
    return placed.withColumn("within", within).join(starts, "cell").select(
        key, (F.col("start") + F.col("within")).alias("number")
    ), count


def _machines(machines: DataFrame) -> DataFrame:
    """``line_id, machine_id, failure_rate``, one row for each machine of a line."""
    return (
        machines.where("line_id is not null and machine_id is not null")
        .groupBy("line_id", "machine_id")
        .agg(F.max("baseline_failure_rate").alias("failure_rate"))
    )


def simulate_runs(
    lines: DataFrame,
    machines: DataFrame,
    work_orders: DataFrame,
    *,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
    seed: int = 42,
) -> DataFrame:
    """One run for each day, shift and line that has machines, in the columns of the raw runs.

    Machine (of the line) and work order are drawn with equal chances.  Output grows slowly and
    follows the season.  Without any work order the runs name none.  Repeated lines or machines count once.
    """
    by_machine = Window.partitionBy("line_id").orderBy("machine_id")
    places = _machines(machines).select("line_id", "machine_id", (F.row_number().over(by_machine) - 1).alias("place"))
    sizes = places.groupBy("line_id").agg(F.count("*").alias("machines"))
    orders, order_count = _numbered(work_orders, "work_order_id")

    draws = _Draws(seed, "date", "shift", "line_id")
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    shifts = (
        lines.select("line_id").distinct().join(sizes, "line_id")
        .select("line_id", "machines", F.explode(days).alias("date"))
        .repartition("line_id", "date")  # a few lines become many runs; let all tasks share them
        .withColumn("shift", F.explode(F.array(*map(F.lit, SHIFTS))))
        .withColumn("place", draws.below("machine", F.col("machines")))
        .withColumn("number", draws.below("work order", F.lit(order_count)))
    )
    day = F.datediff("date", F.lit(first_day))
    level = 1 + day * (YEARLY_GROWTH / 365) + F.sin(day * (2 * math.pi / 365)) * SEASON
    units = F.greatest(draws.normal("units", *UNITS) * level, F.lit(0.0)).cast("int")
    rate = F.least(
        F.greatest(draws.normal("defects", *DEFECT_RATE), F.lit(LEAST_DEFECT_RATE)), F.lit(MOST_DEFECT_RATE)
    )
    return shifts.join(places, ["line_id", "place"]).join(orders, "number", "left").select(
        F.concat_ws("-", F.lit("RUN"), "line_id", F.date_format("date", "yyyyMMdd"), "shift").alias("run_id"),
        "date",
        "shift",
        "line_id",
        "machine_id",
        "work_order_id",
        F.lit(PLANNED_MINUTES).alias("planned_runtime_min"),
        units.alias("units_produced"),
        (units * rate).cast("int").alias("units_defective"),
        round_half_away(rate, 4).alias("defect_rate"),
    )


def simulate_failures(
    runs: DataFrame,
    machines: DataFrame,
    *,
    rates: Mapping[str, float] = REASON_RATES_USD_PER_MIN,
    seed: int = 42,
) -> DataFrame:
    """Downtime events of ``runs``, in the columns of the raw downtime table.

    A run fails with the baseline failure rate of its machine; a machine without one never fails.
    """
    draws = _Draws(seed, "run_id")
    failed = runs.join(_machines(machines), ["line_id", "machine_id"]).where(
        draws.share("failure") < F.col("failure_rate")
    )
    drawn = draws.below("reason", F.lit(sum(REASON_SHARES.values())))
    bounds = dict(zip(REASON_SHARES, accumulate(REASON_SHARES.values())))
    reason = F.coalesce(*[F.when(drawn < end, F.lit(code)) for code, end in bounds.items()])
    price = F.coalesce(*[F.when(drawn < end, F.lit(float(rates[code]))) for code, end in bounds.items()])
    minutes = F.greatest(draws.normal("minutes", *FAILURE_MINUTES).cast("int"), F.lit(LEAST_FAILURE_MINUTES))
    return failed.select(
        F.concat(F.lit("DT-"), "run_id").alias("downtime_id"),
        "run_id",
        "machine_id",
        "date",
        reason.alias("reason_code"),
        minutes.alias("duration_minutes"),
        (minutes * price).alias("cost_impact_usd"),
    )
