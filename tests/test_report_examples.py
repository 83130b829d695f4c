"""Worked examples of the reports on losses, orders and suppliers; expected values computed by hand."""

import pytest

from plantlens.operators import losses, planning, quality, supply
from plantlens.operators.staging import stage_runs
from rows import D0, day, delivery, downtime, line, machine, material, run, table


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_pareto_ranks_codes_by_cost_within_a_plant(spark):
    events = [
        downtime("D1", "R1", "M1", 10, 300.0, "OVERLOAD_STOPPAGE"),
        downtime("D2", "R1", "M1", 5, 300.0, " overload_stoppage "),
        downtime("D3", "R2", "M1", None, None, "ELECTRICAL_FAULT"),
        downtime("D4", "R3", "M1", 20, 200.0, "TOOLING_CHANGEOVER"),
        downtime("D5", "R4", "M9", 7, 0.0, "UNPLANNED_OTHER"),  # no such machine
    ]
    found = losses.downtime_reason_pareto(
        table(spark, "fact_downtime", events), table(spark, "dim_machine", [machine("M1")]), table(spark, "dim_line", [line("L1")])
    )
    assert rows(found, "plant_id", "cost_rank") == [
        (None, "UNPLANNED_OTHER", 1, 7, 0.0, 1, None, None),
        ("P1", "OVERLOAD_STOPPAGE", 2, 15, 600.0, 1, 0.75, 0.75),
        ("P1", "TOOLING_CHANGEOVER", 1, 20, 200.0, 2, 0.25, 1.0),
        ("P1", "ELECTRICAL_FAULT", 1, 0, 0.0, 3, 0.0, 1.0),
    ]


def test_lead_times_by_month(spark):
    sent = [delivery("1", "S1", "M", -1), delivery("2", "S1", "M", 3), delivery("3", "S1", "M", None), delivery("4", "S1", "M", 5, day(40))]
    first, second = rows(losses.supplier_lead_time_trend(table(spark, "fact_supplier_delivery", sent)), "month")
    assert first == ("S1", D0, 3, 1.0, pytest.approx(8**0.5))
    assert second == ("S1", day(31), 1, 5.0, None)


def test_loss_statement_adds_up(spark):
    daily = spark.createDataFrame(
        [(D0, "P1", 10.0, 1.0, 100.0), (day(1), "P1", 5.0, None, 50.0), (D0, "P2", 2.0, 3.0, 4.0)],
        "run_date date, plant_id string, downtime_cost_usd double, scrap_cost_usd double, lost_production_revenue_usd double",
    )
    stops = [{"line_id": "L1", "date": day(31), "cost_impact_usd": 95.0}, {"line_id": None, "date": D0, "cost_impact_usd": 7.0}]
    found = losses.monthly_loss_statement(daily, table(spark, "fact_material_shortage_downtime", stops), table(spark, "dim_line", [line("L1")]))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("plant", D0, "P1", 15.0, 0.0, 1.0, 150.0),
            ("plant", D0, "P2", 2.0, 0.0, 3.0, 4.0),
            ("plant", D0, None, 0.0, 7.0, 0.0, 0.0),
            ("plant", day(31), "P1", 0.0, 95.0, 0.0, 0.0),
            ("company", D0, None, 17.0, 7.0, 4.0, 154.0),
            ("company", day(31), None, 0.0, 95.0, 0.0, 0.0),
            ("total", None, None, 17.0, 102.0, 4.0, 154.0),
        ],
        key=str,
    )


def order(name, planned, due=None):
    return {"work_order_id": name, "customer_order_id": f"C-{name}", "planned_qty": planned, "priority": " hIGH", "due_date": due}


def test_orders_are_complete_on_the_day_they_reach_the_plan(spark):
    made = [
        run("R1", "M1", "L1", 60, 10),
        run("R1", "M1", "L1", 60, 10),  # sent twice
        run("R2", "M1", "L1", 50, 0, day(2)),
        run("R3", "M1", "L1", None, 5, day(3)),
    ]
    orders = table(spark, "dim_work_order", [order("WO-1", 100, day(5)), order("WO-2", 10)])
    found = losses.work_order_fulfilment(orders, table(spark, "fact_production_run", made))
    assert rows(found, "work_order_id") == [
        ("WO-1", "C-WO-1", None, "High", 100, day(5), 100, 0, day(2), -3),
        ("WO-2", "C-WO-2", None, "High", 10, None, 0, 10, None, None),
    ]


def scores(spark, **by_supplier):
    return spark.createDataFrame(
        [(s, f"Name {s}", v) for s, v in by_supplier.items()], "supplier_id string, supplier_name string, supplier_risk_score double"
    )


def test_vendors_of_the_same_category_least_risk_first(spark):
    parts = [material("A", "S1"), material("B", "S1", "High"), material("C", "S2"), material("D", "S3"), dict(material("E", "S4"), category="Glass")]
    found = supply.alternate_vendors(scores(spark, S1=70.0, S2=50.0, S3=20.0, S4=1.0), table(spark, "dim_material", parts))
    assert rows(found, "candidate_rank") == [("A", "Metal", "S1", 70.0, "S3", 20.0, 1), ("A", "Metal", "S1", 70.0, "S2", 50.0, 2)]


def test_buffer_covers_the_worst_day(spark):
    late = [
        delivery("1", "S1", "A", 5),  # missing on days 0 to 4
        delivery("1", "S1", "A", 5),  # sent twice
        delivery("2", "S9", "A", 2, day(3)),  # days 3 and 4
        delivery("3", "S1", "A", 2, day(5)),  # days 5 and 6: never with both others
        delivery("4", "S1", "A", None, day(9)),
        delivery("5", "S1", "B", -3),
    ]
    parts = [material("A", "S1"), material("B", "S1"), material("C", "S2")]
    found = planning.buffer_stock_plan(
        scores(spark, S1=40.0, S2=70.0), table(spark, "dim_material", parts), table(spark, "fact_supplier_delivery", late)
    )
    assert rows(found, "material_id") == [("A", "S1", 40.0, 200, day(3), 7), ("B", "S1", 40.0, 0, None, 0)]


def test_open_orders_meet_high_risk_suppliers_on_their_lines(spark):
    made = [dict(run("R1", "M1", "L1", 5), work_order_id="WO-1"), dict(run("R2", "M1", "L2", 5), work_order_id="WO-1"), dict(run("R3", "M1", "L3", 5), work_order_id="WO-1")]
    runs = table(spark, "fact_production_run", [*made, made[0]])
    orders = losses.work_order_fulfilment(table(spark, "dim_work_order", [order("WO-1", 100), order("WO-2", 1)]), runs)
    flow = spark.createDataFrame(
        [("S1", "A", "L1", "High"), ("S1", "B", "L1", "High"), ("S1", "A", "L2", "High"), ("S1", "C", "L9", "High"), ("S2", "D", "L1", "Low")],
        "supplier_id string, material_id string, line_id string, risk_tier string",
    ).selectExpr("*", "'N' as supplier_name", "80D as supplier_risk_score")
    found = planning.orders_at_risk(orders, stage_runs(runs), flow)
    assert rows(found, "supplier_id") == [("WO-1", "C-WO-1", "High", None, 85, "S1", "N", 80.0, 2, 2)]


def test_gaps_span_days_and_stay_open(spark):
    sent = [
        run("R1", "M1", "L1", 1, shift=" EVENING"),
        run("R2", "M1", "L1", 1, shift="Evening"),
        run("R3", "M1", "L1", None, date=day(2), shift="Day"),
        run("R4", "M1", "L1", 1, date=day(1), shift="Extra"),
        run("R5", "M1", "L2", 1, date=day(2), shift="Night"),
        run("R6", "M1", None, 1),
    ]
    found = quality.production_gaps(table(spark, "fact_production_run", sent))
    assert rows(found, "from_date", "to_date") == [
        ("L1", D0, "Night", day(1), "Night", 4, False),
        ("L1", day(2), "Evening", day(2), "Night", 2, True),
    ]
