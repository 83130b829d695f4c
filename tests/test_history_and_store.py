"""Supplier history merges, the versioned store, raw readers and data tests."""

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plantlens.operators import forecast, history, quality, reports, supply
from plantlens.operators.staging import stage_deliveries
from plantlens.plans import supplier_history
from plantlens.plans.jobs import data_test_inputs
from plantlens.plans.model import Model
from plantlens.sources.raw import SchemaMismatchError, Tables, read_csv_table, read_table
from plantlens.sources.store import MartStore, export_csv
from rows import delivery, supplier, table, tables

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 22, 6, tzinfo=UTC)
T3 = dt.datetime(2024, 2, 12, 6, tzinfo=UTC)


def extract(spark, ts, rows):
    return table(spark, "supplier_extracts", [dict(r, batch_ts=ts) for r in rows])


def store(spark):
    return MartStore(spark, tempfile.mkdtemp(prefix="plantlens-store-"))


def versions(df):
    return sorted((r.supplier_id, r.valid_from, r.valid_to, r.on_time_delivery_rate) for r in df.collect())


def test_history_versions_close_and_open(spark):
    e = (
        extract(spark, T1, [supplier("S1", rate=0.7), supplier("S2", rate=None), supplier("S3")])
        .unionByName(extract(spark, T2, [supplier("S1", rate=0.55), supplier("S2", rate=0.9), supplier("S3", name="Renamed")]))
        .unionByName(extract(spark, T3, [supplier("S1", rate=0.55)]))
    )
    merged, ambiguous = history.merge_extracts(history.empty_history(spark), e)
    v = versions(merged)
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert v == [
        ("S1", t1, t2, 0.7),
        ("S1", t2, None, 0.55),
        ("S2", t1, t2, None),
        ("S2", t2, None, 0.9),
        ("S3", t1, None, 0.8),
    ]
    assert ambiguous.count() == 0
    current = history.supplier_current(merged).collect()
    assert {r.supplier_id: r.supplier_name for r in current}["S3"] == "Name"


def test_history_is_idempotent_and_incremental(spark):
    e1 = extract(spark, T1, [supplier("S1", rate=0.7), supplier("S2")])
    e2 = extract(spark, T2, [supplier("S1", rate=0.6), supplier("S1", rate=0.6), supplier("S2", rate=0.1), supplier("S2", rate=0.2)])
    st = store(spark)
    h1 = supplier_history.snapshot(st, e1)
    h2 = supplier_history.snapshot(st, e2)
    again = supplier_history.snapshot(st, e2)
    assert versions(again) == versions(h2)
    assert versions(h2) != versions(h1)
    open_per_key = h2.filter(F.col("valid_to").isNull()).groupBy("supplier_id").count()
    assert open_per_key.filter(F.col("count") != 1).count() == 0
    # S2 had two different rows in the second extract: treated as absent there.
    assert [r.on_time_delivery_rate for r in h2.filter(F.col("supplier_id") == "S2").collect()] == [0.8]
    assert st.read(supplier_history.AMBIGUOUS).count() == 1
    with pytest.raises(supplier_history.StaleExtractError):
        supplier_history.snapshot(st, e1)
    replayed = supplier_history.replay_history(store(spark), e1.unionByName(e2), batches_per_write=1)
    assert versions(replayed) == versions(h2)


def test_replay_resumes_after_last_written_extract(spark):
    e = extract(spark, T1, [supplier("S1", rate=0.7)]).unionByName(extract(spark, T2, [supplier("S1", rate=0.5)]))
    st = store(spark)
    until = int(T1.timestamp() * 1_000_000)
    supplier_history.replay_history(st, e, until=until)
    assert len(st.entries(supplier_history.HISTORY)) == 1
    full = supplier_history.replay_history(st, e)
    assert len(st.entries(supplier_history.HISTORY)) == 2
    assert len(versions(full)) == 2
    supplier_history.replay_history(st, e)
    assert len(st.entries(supplier_history.HISTORY)) == 2


def test_as_of_join_keeps_rows(spark):
    e = extract(spark, T1, [supplier("S1", tier="Tier 1")]).unionByName(
        extract(spark, T2, [supplier("S1", tier="Tier 2")])
    )
    h, _ = history.merge_extracts(history.empty_history(spark), e)
    deliveries = stage_deliveries(
        table(
            spark,
            "fact_supplier_delivery",
            [
                delivery("D0", "S1", "M", 0, dt.date(2023, 12, 31)),
                delivery("D1", "S1", "M", 0, dt.date(2024, 1, 21)),
                delivery("D2", "S1", "M", 0, dt.date(2024, 1, 23)),
                delivery("D3", None, "M", 0, dt.date(2024, 1, 23)),
            ],
        )
    )
    # The first extract lands at 06:00, so a delivery on that day starts before it.
    out = history.as_of_join(deliveries, h, history.midnight_utc(F.col("scheduled_date")))
    got = {r.delivery_id: r.tier for r in out.collect()}
    assert got == {"D0": None, "D1": "Tier 1", "D2": "Tier 2", "D3": None}


def test_as_of_join_with_many_versions_over_months(spark):
    def version(start, end, tier):
        return ("S1", f"T{tier}", 0.5, start, end)

    days = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * n) for n in range(400)]
    # Made-up history: a version every half day, then none for a while, then an open one.
    made_up = [version(a, b, n) for n, (a, b) in enumerate(zip(days, days[1:]))]
    made_up.append(version(days[-1] + dt.timedelta(days=70), None, "open"))
    h = spark.createDataFrame(
        made_up, "supplier_id string, tier string, on_time_delivery_rate double, valid_from timestamp, valid_to timestamp"
    )
    times = [days[0] - dt.timedelta(days=40), *[d + dt.timedelta(hours=n % 12) for n, d in enumerate(days)], days[-1] + dt.timedelta(days=200), None]
    facts = spark.createDataFrame([(n, s, t, "x") for n, t in enumerate(times) for s in ("S1", "S2", None)], "n int, supplier_id string, t timestamp, tier_was string")
    expected = {}
    for n, t in enumerate(times):
        held = [v[1] for v in made_up if t and v[3] <= t and (v[4] is None or t < v[4])]
        expected |= {(n, "S1"): held[0] if held else None, (n, "S2"): None, (n, None): None}
    out = history.as_of_join(facts, h, F.col("t"))
    assert out.columns == ["n", "supplier_id", "t", "tier_was", "tier", "on_time_delivery_rate", "version_valid_from"]
    assert {(r.n, r.supplier_id): r.tier for r in out.collect()} == expected


def test_backtest_is_exact_for_long_histories(spark):
    # A made-up line with a steady trend, ten thousand rows long: the forecast must go on along it.
    n = 10_000
    daily = spark.range(n).selectExpr(
        "'L1' as line_id", "date_add(date'1990-01-01', int(id)) as run_date",
        "round(0.0001 * (id % 5000), 4) as oee", "1000 + 3 * id as units_produced",
    )
    rows = forecast.forecast_backtest(daily, lookback=60).where("throughput_mae is not null").collect()
    assert len(rows) > 300
    # Day h is read at h + 1, which is one step of 3 units further along.
    assert all(abs(r.throughput_mae - 3) < 1e-6 for r in rows)


def test_store_keeps_previous_version_when_a_write_fails(spark):
    st = store(spark)
    first = spark.range(3).withColumnRenamed("id", "x")
    st.write("m", first)
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        st.write("m", bad)
    assert sorted(r.x for r in st.read("m").collect()) == [0, 1, 2]


def test_export_of_one_sorted_file(spark):
    st = store(spark)
    st.write("m", spark.range(1000).selectExpr("1000 - id as x", "string(id % 3) as y").repartition(7))
    for order, files in ((None, 7), ({"m": ("y", "x")}, 1)):
        out = tempfile.mkdtemp(prefix="plantlens-csv-")
        export_csv(st, ["m"], out, one_file=order)
        (run,) = os.listdir(out)
        found = sorted(f for f in os.listdir(f"{out}/{run}/m") if f.endswith(".csv"))
        assert len(found) == files
    with open(f"{out}/{run}/m/{found[0]}") as file:
        lines = file.read().splitlines()
    assert lines[:2] == ["x,y", "1,0"] and len(lines) == 1001
    rows = [line.split(",") for line in lines[1:]]
    assert rows == sorted(rows, key=lambda r: (r[1], int(r[0])))


def test_raw_readers_reject_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="plantlens-raw-")
    good = tables(spark, dim_line=[{"line_id": "L1", "plant_id": "P1", "line_name": "x"}])["dim_line"]
    good.write.parquet(os.path.join(folder, "dim_line.parquet"))
    assert read_table(spark, folder, "dim_line").count() == 1
    good.withColumn("plant_id", F.lit(1)).write.parquet(os.path.join(folder, "dim_machine.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "dim_machine")
    with open(os.path.join(folder, "dim_plant.csv"), "w") as f:
        f.write("plant_id,plant_name,region,plant_type,capacity_units_per_day\nP1,A,,Assembly,not-a-number\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "dim_plant").collect()
    with open(os.path.join(folder, "dim_line.csv"), "w") as f:
        f.write("line_id,plant_id,line_name\nL1,,Line one\n")
    rows = read_csv_table(spark, folder, "dim_line").collect()
    assert rows[0].plant_id is None


def test_data_tests_catch_injected_faults(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    t = dict(Tables(spark, data_dir))
    clean = {r.test_name + ":" + r.table_name + "." + r.column_name: r.failures for r in quality.run_checks(data_test_inputs(Model(t))).collect()}
    assert len(clean) == 22
    runs = t["fact_production_run"]
    first = runs.limit(1)
    t["fact_production_run"] = (
        runs.unionByName(first)
        .unionByName(first.withColumn("line_id", F.lit(None).cast("string")).withColumn("run_id", F.lit("RUN-new")))
        .unionByName(first.withColumn("machine_id", F.lit("M-nowhere")).withColumn("run_id", F.lit("RUN-new2")))
    )
    dirty = {r.test_name + ":" + r.table_name + "." + r.column_name: r.failures for r in quality.run_checks(data_test_inputs(Model(t))).collect()}
    assert dirty["unique:stage_runs.run_id"] == clean["unique:stage_runs.run_id"] + 1
    assert dirty["not_null:stage_runs.line_id"] == clean["not_null:stage_runs.line_id"] + 1
    assert dirty["relationships:stage_runs.machine_id"] == clean["relationships:stage_runs.machine_id"] + 1


def test_price_downtime_rejects_unknown_code(spark):
    events = spark.createDataFrame(
        [("D1", " tooling_changeover ", 10, 450.0), ("D2", "COFFEE_BREAK", 5, 1.0)],
        "downtime_id string, reason_code string, duration_minutes int, cost_impact_usd double",
    )
    priced = supply.price_downtime(events)
    assert priced.filter(F.col("downtime_id") == "D1").first().priced_cost_usd == 450.0
    for wanted in (priced, priced.select("reason_code"), reports.downtime_by_reason(priced)):
        with pytest.raises(Exception, match="COFFEE_BREAK"):
            wanted.collect()


def test_spot_values(spark):
    s = spark.createDataFrame(
        [(f"S{i}", lpi, 0.8) for i, lpi in enumerate([4.2, 3.9, 3.3, 3.6, 3.2, 3.1, None])],
        "supplier_id string, lpi_score double, on_time_delivery_rate double",
    )
    got = [r.expected_on_time_rate for r in supply.supplier_on_time_prior(s).orderBy("supplier_id").collect()]
    assert got == [0.796, 0.775, 0.734, 0.755, 0.728, 0.721, None]
    events = spark.createDataFrame(
        [("D1", "ELECTRICAL_FAULT", 71, 4970.0)],
        "downtime_id string, reason_code string, duration_minutes int, cost_impact_usd double",
    )
    assert supply.price_downtime(events).first().priced_cost_usd == 4970.0
    materials = table(spark, "dim_material", [{"material_id": "M", "supplier_id": "S", "criticality_rank": "Critical"}])
    late = stage_deliveries(table(spark, "fact_supplier_delivery", [delivery("DEL-7", "S", "M", 26)]))
    ev = supply.derive_shortages(late, materials).first()
    assert (ev.duration_minutes, ev.cost_impact_usd, ev.downtime_id) == (1560, 148200.0, "DT-MS-7")


def test_no_python_evaluation_in_plans(spark, data_root):
    m = Model(Tables(spark, os.path.join(data_root, "sf0.001")))
    for df in (m.daily, m.machine_scores, m.supplier_scores, m.top, m.forecast):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            df.explain("formatted")
        plan = text.getvalue()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_windows_are_partitioned_or_cut_first(spark, data_root):
    m = Model(Tables(spark, os.path.join(data_root, "sf0.001")))
    forecast = _plan(m.forecast)
    # The 60-row window is limited on both sides of the shuffle, per line.
    assert "WindowGroupLimit [line_id" in forecast and "Partial" in forecast and "Final" in forecast
    top = _plan(m.top)
    # The top-k list is cut by a sorted limit before its rank is taken.
    assert "TakeOrderedAndProject(limit=10" in top
    for df in (m.daily, m.machine_scores, m.supplier_scores):
        assert "Window [" not in _plan(df)


def test_reports_on_stored_marts_scan_the_runs_once(spark, data_root):
    m = Model(Tables(spark, os.path.join(data_root, "sf0.001"))).settle("daily", "machine_scores", "supplier_scores")
    for df in (m.forecast, m.benchmark, m.totals, m.top):
        assert not any("fact_" in path for path in df.inputFiles())
    assert _plan(quality.run_checks(data_test_inputs(m))).count("fact_production_run.parquet") == 1


def test_a_written_version_is_found_without_reading_the_manifest(spark, monkeypatch):
    store = MartStore(spark, tempfile.mkdtemp(prefix="plantlens-store-"))
    store.write("t", spark.range(1))
    last = store.write("t", spark.range(2), tag="b")
    listed = MartStore(spark, store.root).latest("t")
    monkeypatch.setattr(MartStore, "manifest", lambda *_: pytest.fail("the manifest was read"))
    found = store.latest("t")
    assert (found.version, found.path, found.row_count, found.tag) == (listed.version, listed.path, listed.row_count, listed.tag)
    assert found.version == last.version and store.read("t", "id bigint").count() == 2
