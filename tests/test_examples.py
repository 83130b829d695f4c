"""Worked examples: small inputs whose results are computed by hand."""

import statistics

import pytest
from pyspark.sql import functions as F

from plantlens.operators import forecast as fc
from plantlens.operators import risks, scenarios
from plantlens.operators.oee import enrich_runs, oee_daily
from plantlens.operators.reliability import machine_risk_score
from plantlens.operators.staging import stage_downtime, stage_runs
from plantlens.plans.model import Model
from rows import day, delivery, downtime, line, machine, material, run, supplier, tables


def collect(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_oee_example(spark):
    t = tables(
        spark,
        dim_line=[line("L1")],
        fact_production_run=[run("R1", "M1", "L1", 300, 6), run("R2", "M1", "L1", 330, 9), run("R3", "M1", "L1", 270, 3)],
        fact_downtime=[downtime("D1", "R1", "M1", 40, 2800.0), downtime("D2", "R1", "M1", 20, 900.0)],
        fact_material_shortage_downtime=[
            {"downtime_id": "S1", "date": day(0), "reason_code": "MATERIAL_SHORTAGE", "duration_minutes": 600,
             "cost_impact_usd": 57000.0, "supplier_id": "S", "material_id": "MAT", "line_id": "L1"}
        ],
    )
    row = Model(t).daily.collect()
    assert len(row) == 1
    r = row[0]
    assert (r.availability, r.performance, r.quality, r.oee) == (0.9583, 0.8571, 0.98, 0.805)
    assert (r.downtime_cost_usd, r.scrap_cost_usd, r.lost_production_revenue_usd) == (3700.0, 396.0, 1750.0)
    assert r.plant_id == "P1"


def test_enrich_keeps_runs_and_handles_dirt(spark):
    t = tables(
        spark,
        dim_line=[line("L1")],
        fact_production_run=[
            run("R1", "M1", "L1", 300),
            run("R1", "M1", "L1", 300),  # sent twice
            run("R2", "M1", "LX", 0),  # unknown line, zero units
            run("R3", "M1", None, 250),  # no line
        ],
        fact_downtime=[downtime("D1", "R1", "M1", 600, 1000.0), downtime("D2", None, "M1", 10)],
    )
    m = Model(t)
    enriched = m.enriched
    assert enriched.count() == 4
    by_run = {(r.run_id, r.plant_id): r for r in enriched.collect()}
    assert by_run[("R1", "P1")].actual_runtime_min == -120
    assert by_run[("R2", None)].downtime_minutes == 0
    daily = collect(m.daily.filter(F.col("line_id").isNotNull()), "line_id")
    assert daily["L1"]["availability"] == round((960 - 1200) / 960, 4)
    assert daily["LX"]["quality"] is None
    assert daily["LX"]["oee"] is None


MACHINE_RUNS = [
    run("A1", "A", "L1", 300), run("A2", "A", "L1", 300),
    run("B1", "B", "L1", 280), run("B2", "B", "L1", 320),
    run("C1", "C", "L1", 200), run("C2", "C", "L1", 400),
]


def machine_tables(spark, events):
    return tables(
        spark,
        dim_line=[line("L1")],
        dim_machine=[machine(m) for m in "ABCD"],
        fact_production_run=MACHINE_RUNS,
        fact_downtime=events,
    )


def test_machine_risk_example(spark):
    t = machine_tables(
        spark, [downtime("E1", "B1", "B", 60), downtime("E2", "C1", "C", 30), downtime("E3", "C2", "C", 90)]
    )
    got = collect(Model(t).machine_scores, "machine_id")
    assert {k: v["mtbf_minutes"] for k, v in got.items()} == {"A": 960.0, "B": 960.0, "C": 480.0, "D": None}
    assert {k: v["machine_risk_score"] for k, v in got.items()} == {"A": 0.0, "B": 29.0, "C": 100.0, "D": 0.0}
    assert got["D"]["total_runs"] == 0 and got["D"]["total_downtime_minutes"] == 0


def test_machine_risk_counts_runs_per_event_unless_asked(spark):
    t = machine_tables(
        spark, [downtime("E1", "B1", "B", 60), downtime("E2", "C1", "C", 30), downtime("E3", "C1", "C", 90)]
    )
    m = Model(t)
    per_event = collect(m.machine_scores, "machine_id")["C"]
    once = collect(machine_risk_score(m.machines, m.runs, m.events, count_runs_once=True), "machine_id")["C"]
    assert (per_event["total_runs"], per_event["mtbf_minutes"]) == (3, 720.0)
    assert (once["total_runs"], once["mtbf_minutes"], once["total_failures"]) == (2, 480.0, 2)


def supplier_tables(spark):
    deliveries = (
        [delivery(f"DEL-X{i}", "X", "MX", 0) for i in range(4)]
        + [delivery(f"DEL-Y{i}", "Y", "MY", d) for i, d in enumerate([0, 0, 0, 4])]
        + [delivery("DEL-Z0", "Z", "MZ1", 0), delivery("DEL-Z1", "Z", "MZ1", 0),
           delivery("DEL-Z2", "Z", "MZ1", 8), delivery("DEL-Z3", "Z", "MZ2", 8)]
    )
    return deliveries, [material("MX", "X", "High"), material("MY", "Y"), material("MZ1", "Z"), material("MZ2", "Z")]


def test_supplier_risk_example(spark):
    deliveries, materials = supplier_tables(spark)
    t = tables(
        spark,
        dim_supplier=[supplier("X"), supplier("Y"), supplier("Z")],
        dim_material=materials,
        fact_supplier_delivery=deliveries,
    )
    m = Model(t)
    shortages = m.derived_shortages
    assert shortages.agg(F.sum("cost_impact_usd")).first()[0] == 91200.0
    assert {r.downtime_id for r in shortages.collect()} == {"DT-MS-Z2", "DT-MS-Z3"}
    t["fact_material_shortage_downtime"] = shortages.withColumnRenamed("downtime_date", "date").select(
        *t["fact_material_shortage_downtime"].columns
    )
    got = collect(Model(t).supplier_scores, "supplier_id")
    assert {k: v["supplier_risk_score"] for k, v in got.items()} == {"X": 0.0, "Y": 38.3, "Z": 100.0}
    assert got["Z"]["total_shortage_cost_usd"] == 91200.0


def test_top_risks_and_persona(spark):
    deliveries, materials = supplier_tables(spark)
    given = dict(
        dim_line=[line("L1")],
        dim_machine=[machine(x) for x in "ABCD"],
        fact_production_run=MACHINE_RUNS,
        fact_downtime=[downtime("E1", "B1", "B", 60), downtime("E2", "C1", "C", 30), downtime("E3", "C2", "C", 90)],
        dim_supplier=[supplier("X"), supplier("Y"), supplier("Z")],
        dim_material=materials,
        fact_supplier_delivery=deliveries,
    )
    t = tables(spark, **given)
    t["fact_material_shortage_downtime"] = Model(t).derived_shortages.withColumnRenamed(
        "downtime_date", "date"
    ).select(*t["fact_material_shortage_downtime"].columns)
    top = Model(t).top
    ranked = sorted((r.impact_rank, r.entity_id, r.estimated_financial_impact_usd) for r in top.collect())
    assert ranked == [(1, "Z", 91200.0), (2, "C", 7800.0), (3, "B", 3900.0), (4, "Y", 0.0)]
    ops = sorted((r.view_rank, r.entity_id) for r in risks.persona_view(top, "Operations").collect())
    assert ops == [(1, "C"), (2, "B")]
    assert risks.persona_view(top, "Procurement").count() == 2
    assert risks.persona_view(top, "Plant manager").count() == 4


def test_top_risks_cut_tie_at_k(spark):
    register = spark.createDataFrame(
        [("Machine Risk", f"M{i}", "d", 10.0, 100.0 if i < 12 else 50.0, "a") for i in range(14)],
        "risk_type string, entity_id string, description string, risk_score double, "
        "estimated_financial_impact_usd double, recommended_action string",
    )
    top = risks.top_risks(register, k=10).collect()
    assert len(top) == 10
    assert {r.impact_rank for r in top} == {1}
    assert sorted(r.entity_id for r in top) == sorted(f"M{i}" for i in range(12))[:10]


def test_tiers_and_actions_at_bounds(spark):
    scores = spark.createDataFrame(
        [("M", 80.0), ("N", 79.9), ("O", 70.0), ("P", 50.0), ("Q", 40.0), ("R", 39.9), ("S", None)],
        "machine_id string, machine_risk_score double",
    ).withColumns(
        {"line_id": F.lit("L1"), "machine_type": F.lit("CNC Mill"), "total_downtime_minutes": F.lit(1).cast("bigint")}
    )
    card = collect(risks.machine_scorecard(scores), "machine_id")
    assert card["M"]["recommended_action"] == "Schedule maintenance within 48 hours"
    assert card["N"]["recommended_action"] == "Add to next scheduled maintenance window"
    assert card["P"]["recommended_action"] == "Add to next scheduled maintenance window"
    assert card["Q"]["recommended_action"] == "Monitor -- no action needed"
    assert [card[k]["risk_tier"] for k in "MOQRS"] == ["High", "High", "Medium", "Low", "Low"]
    assert card["M"]["scorecard_rank"] == 1 and card["S"]["scorecard_rank"] == 7


def daily_rows(spark, values, line_id="L1"):
    return spark.createDataFrame(
        [(day(i), line_id, "P1", oee, units, 0) for i, (oee, units) in enumerate(values)],
        "run_date date, line_id string, plant_id string, oee double, units_produced bigint, downtime_minutes bigint",
    )


def test_forecast_example(spark):
    daily = daily_rows(spark, [(0.80, 900), (0.81, 910), (0.82, 920)])
    fit = fc.trend_fit(fc.trailing_60_days(daily)).first()
    assert fit.oee_slope == pytest.approx(-0.01) and fit.oee_intercept == pytest.approx(0.83)
    f = {r.days_into_future: r for r in fc.capacity_forecast(daily).collect()}
    assert (f[1].forecasted_oee, f[1].forecasted_throughput_units) == (0.84, 940.0)
    assert f[1].forecast_date == day(3)
    assert f[16].forecasted_oee < 1.0 and f[17].forecasted_oee == 1.0
    a = {r.days_into_future: r for r in fc.capacity_forecast(daily, aligned=True).collect()}
    assert (a[1].forecasted_oee, a[1].forecasted_throughput_units) == (0.83, 930.0)


def test_forecast_single_day_is_zero(spark):
    daily = daily_rows(spark, [(0.9, 1000)])
    rows = fc.capacity_forecast(daily).collect()
    assert len(rows) == 30
    assert {(r.forecasted_oee, r.forecasted_throughput_units) for r in rows} == {(0.0, 0.0)}


def test_trailing_window_counts_rows_not_days(spark):
    values = [(0.8, 900)] * 70
    daily = daily_rows(spark, values)
    daily = daily.withColumn("run_date", F.date_add(F.col("run_date"), F.datediff("run_date", F.lit(day(0))) * 2))
    window = fc.trailing_60_days(daily)
    assert window.count() == 60
    assert window.agg(F.max("days_ago")).first()[0] == 60


def test_stage_downtime_keeps_every_row(spark):
    machine_events = tables(spark, fact_downtime=[downtime("D1", "R1", "M1", 5)] * 2)["fact_downtime"]
    shortage = tables(
        spark,
        fact_material_shortage_downtime=[
            {"downtime_id": "S1", "date": day(0), "reason_code": "MATERIAL_SHORTAGE", "duration_minutes": 60,
             "cost_impact_usd": 5700.0, "supplier_id": "S", "material_id": "MAT", "line_id": None}
        ],
    )["fact_material_shortage_downtime"]
    out = stage_downtime(machine_events, shortage)
    assert out.count() == 3
    assert out.filter(F.col("supplier_id").isNotNull()).count() == 1


def test_empty_inputs_give_empty_marts(spark):
    m = Model(tables(spark))
    assert m.daily.count() == 0
    assert m.machine_scores.count() == 0
    assert m.top.count() == 0
    assert m.forecast.count() == 0
    enriched = enrich_runs(stage_runs(m.tables["fact_production_run"]), m.lines, m.events)
    assert oee_daily(enriched).count() == 0


def test_delay_edges(spark):
    deliveries = [delivery(f"DEL-{i}", "S1", "M1", d) for i, d in enumerate([-1, None, 5, 6, 0])]
    t = tables(spark, dim_material=[material("M1", "S1")], fact_supplier_delivery=deliveries)
    m = Model(t)
    assert [r.downtime_id for r in m.derived_shortages.collect()] == ["DT-MS-3"]
    flags = {r.delivery_id: r.is_on_time for r in m.deliveries.collect()}
    assert flags == {"DEL-0": 0, "DEL-1": 0, "DEL-2": 0, "DEL-3": 0, "DEL-4": 1}
    from plantlens.operators.supply import delivery_stats

    stats = delivery_stats(m.deliveries).first()
    assert stats.total_deliveries == 5 and stats.late_rate == 0.8
    assert stats.delay_days_stddev == pytest.approx(statistics.stdev([-1, 5, 6, 0]))


def test_risk_tier_and_action_operators(spark):
    from plantlens.functions import SUPPLIER_ACTIONS

    df = spark.createDataFrame([("a", 70.0), ("b", 40.0), ("c", 39.99)], "k string, s double")
    tiered = {r.k: (r.risk_tier, r.recommended_action) for r in risks.recommend_action(
        risks.risk_tier(df, "s"), "s", SUPPLIER_ACTIONS).collect()}
    assert tiered["a"] == ("High", "Identify alternate vendor for critical materials")
    assert tiered["b"] == ("Medium", "Renegotiate lead-time SLA / add buffer stock")
    assert tiered["c"] == ("Low", "Monitor -- no action needed")


def test_oee_by_shift_cleans_shift_names(spark):
    from plantlens.operators.oee import oee_by_shift

    t = tables(
        spark,
        dim_line=[line("L1")],
        fact_production_run=[
            run("R1", "M1", "L1", 300, shift="Day"),
            run("R2", "M1", "L1", 330, shift=" day "),  # stray blanks and case
            run("R3", "M1", "L1", 270, shift="NIGHT"),
        ],
    )
    got = {r.shift: r.units_produced for r in oee_by_shift(Model(t).enriched).collect()}
    assert got == {"Day": 630, "Night": 270}


def test_scenarios_take_the_values_to_try(spark):
    scores = spark.createDataFrame(
        [("S1", 80.0, 1000.0), ("S2", 20.0, 9000.0)],
        "supplier_id string, supplier_risk_score double, total_shortage_cost_usd double",
    )
    daily = spark.createDataFrame([(300.0,), (None,)], "lost_production_revenue_usd double")
    machines = spark.createDataFrame([("M1",)], "machine_id string")
    impact = scenarios.supplier_failure_impact(scores, severities=[7, 100])
    assert {r.severity_pct: r.impact_usd for r in impact.collect()} == {7: pytest.approx(70.0), 100: 1000.0}
    gain = scenarios.oee_gain_value(daily, gains=[1, 2.5])
    assert {r.gain_pct: r.value_usd for r in gain.collect()} == {1.0: pytest.approx(16.0), 2.5: pytest.approx(40.0)}
    outage = scenarios.outage_cost(machines, hours=[12])
    assert [tuple(r) for r in outage.collect()] == [("M1", 12, 21000.0)]
    assert scenarios.outage_cost(machines, hours=[]).count() == 0
