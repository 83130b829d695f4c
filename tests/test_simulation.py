"""Simulated runs and failures: their law, their shares, and that they can feed the marts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from plantlens.operators import simulation
from plantlens.plans import jobs
from plantlens.plans.model import Model
from plantlens.schemas import RAW_SCHEMAS
from plantlens.sources.raw import Tables
from rows import line, table

DAYS = 548


def near(found, expected, deviation, count):
    return abs(found - expected) <= 5 * deviation / math.sqrt(count)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_one_run_for_each_day_shift_and_line_with_machines(spark, data_root, data):
    folder = os.path.join(data_root, data)
    given = Tables(spark, folder)
    found = jobs.simulate_production(spark, folder).cache()
    staffed = given["dim_line"].join(given["dim_machine"], "line_id", "left_semi").select("line_id").distinct()
    assert found.count() == DAYS * 3 * staffed.count() > 0
    assert found.select("date", "shift", "line_id").distinct().count() == found.count()
    assert found.select("run_id").distinct().count() == found.count()
    assert found.join(given["dim_machine"], ["line_id", "machine_id"], "left_anti").isEmpty()
    assert found.join(given["dim_work_order"], "work_order_id", "left_anti").isEmpty()


def test_means_and_shares(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    machines = Tables(spark, folder)["dim_machine"].select("line_id", "machine_id", "baseline_failure_rate")
    runs = jobs.simulate_production(spark, folder).cache()
    day = F.datediff("date", F.lit(simulation.FIRST_DAY))
    level = 1 + day * 0.02 / 365 + 0.04 * F.sin(day * 2 * math.pi / 365)
    n, units, spread, rate, rate_spread = runs.select(
        F.count("*"), F.avg((F.col("units_produced") + 0.5) / level), F.stddev("units_produced"),
        F.median("defect_rate"), F.stddev("defect_rate"),
    ).first()
    assert near(units, 300, 40, n) and 38 < spread < 45
    assert near(rate, 0.028, 0.012 * 1.2534, n) and 0.011 < rate_spread < 0.012

    # Each machine gets its part of the line's runs and fails at its own rate.
    size = machines.groupBy("line_id").agg(F.count("*").alias("machines"))
    own = runs.groupBy("line_id", "machine_id").agg(F.count("*").alias("runs"), F.count("reason_code").alias("failures"))
    for r in own.join(size, "line_id").join(machines, ["line_id", "machine_id"]).collect():
        share, fails = 1 / r["machines"], r["baseline_failure_rate"]
        assert near(r["runs"] / (DAYS * 3), share, math.sqrt(share * (1 - share)), DAYS * 3)
        assert near(r["failures"] / r["runs"], fails, math.sqrt(fails * (1 - fails)), r["runs"])

    failed = runs.where("reason_code is not null")
    total = failed.count()
    counts = {r["reason_code"]: r["count"] for r in failed.groupBy("reason_code").count().collect()}
    for code, part in simulation.REASON_SHARES.items():
        share = part / 373
        assert near(counts[code] / total, share, math.sqrt(share * (1 - share)), total)
    minutes, least = failed.agg(F.median("duration_minutes"), F.min("duration_minutes")).first()
    assert near(minutes + 0.5, 90, 45 * 1.2534, total) and least == 5


def test_the_split_of_the_work_changes_nothing_but_the_seed_does(spark, data_root):
    given = Tables(spark, os.path.join(data_root, "sf0.001"))
    names = ("dim_line", "dim_machine", "dim_work_order")
    once = simulation.simulate_runs(*[given[n] for n in names])
    again = simulation.simulate_runs(*[given[n].orderBy(F.rand(1)).repartition(7) for n in names])
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    other = simulation.simulate_runs(*[given[n] for n in names], seed=7)
    same = once.join(other, ["run_id", "units_produced"]).count()
    assert same < 0.03 * once.count()


def test_simulated_tables_feed_the_marts(spark, data_root):
    given = Tables(spark, os.path.join(data_root, "sf0.001"))
    runs = simulation.simulate_runs(given["dim_line"], given["dim_machine"], given["dim_work_order"])
    failures = simulation.simulate_failures(runs, given["dim_machine"])
    for name, df in {"fact_production_run": runs, "fact_downtime": failures}.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in RAW_SCHEMAS[name]]
    model = Model({**given, "fact_production_run": runs, "fact_downtime": failures})
    assert model.daily.count() == runs.select("line_id", "date").distinct().count()
    assert jobs.supply.downtime_cost_mismatch(jobs.supply.price_downtime(failures)).isEmpty()


def test_without_machines_or_work_orders(spark):
    lines = table(spark, "dim_line", [line("L1"), line("L1"), line("L2")])
    one = [{"machine_id": "M", "line_id": "L1"}, {"machine_id": "M", "line_id": "L1"}, {"machine_id": "N"}]
    machines, orders = table(spark, "dim_machine", one), table(spark, "dim_work_order", [])
    runs = simulation.simulate_runs(lines, machines, orders)
    assert runs.count() == DAYS * 3 and runs.where("work_order_id is not null or line_id != 'L1'").isEmpty()
    assert simulation.simulate_failures(runs, machines).isEmpty()
    assert simulation.simulate_runs(lines, table(spark, "dim_machine", []), orders).isEmpty()
