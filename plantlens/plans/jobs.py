"""One job per report: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw Parquet tables in ``data_dir``, builds its report with
the operators and returns the lazy result.  Jobs whose report is one of the six
marts, a named table replaced in full on every run, write it to the store under
the session's shared folder and return it read back.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators import forecast as fc
from plantlens.operators import (
    dashboard,
    history,
    losses,
    planning,
    quality,
    reliability,
    reports,
    risks,
    scenarios,
    simulation,
    supply,
    trend,
)
from plantlens.operators.oee import downtime_by_run as _downtime_by_run
from plantlens.operators.oee import oee_by_shift as _oee_by_shift
from plantlens.operators.staging import stage_dimensions as _stage_dimensions
from plantlens.plans import incremental, marts, refresh, supplier_history
from plantlens.plans.model import Model
from plantlens.schemas import MART_ORDER
from plantlens.session import default_store_root
from plantlens.sources.raw import Tables
from plantlens.sources.raw import load_csv_seeds as _load_csv_seeds
from plantlens.sources.raw import load_raw_tables as _load_raw_tables
from plantlens.sources.store import MartStore, export_csv
from plantlens.streaming import streams


def store_for(spark: SparkSession, data_dir: str, purpose: str = "marts") -> MartStore:
    """The store of one input folder, under the session's shared folder.

    The named marts of a folder live in one store, each write a new version.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return MartStore(spark, f"{default_store_root(spark)}/{tag}/{purpose}")


def run_store(
    spark: SparkSession, data_dir: str, purpose: str, run_id: str | None = None
) -> MartStore:
    """A store of its own for one run of a stateful job (history, refresh, load).

    A job called again with the same ``run_id`` finds the work already done and
    goes on after it.  Without one each call is a new run.
    """
    return store_for(spark, data_dir, f"runs/{purpose}/{run_id or uuid.uuid4().hex}")


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model.from_dir(spark, data_dir)


def _published(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    out, _ = marts.publish_mart(store_for(spark, data_dir), name, df)
    return out


# staging
def stage_runs(spark, data_dir):
    return _model(spark, data_dir).runs


def stage_deliveries(spark, data_dir):
    return _model(spark, data_dir).deliveries


def stage_downtime(spark, data_dir):
    return _model(spark, data_dir).events


def stage_dimensions(spark, data_dir, run_id=None):
    """Write the seven typed dimension tables; one row about each as written."""
    store = run_store(spark, data_dir, "dimensions", run_id)
    store.ensure()
    staged = _stage_dimensions(Tables(spark, data_dir))
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(lambda item: store.write(*item), staged.items()))
    rows = [(e.name, e.row_count, len(staged[e.name].columns), e.path) for e in written]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, column_count bigint, path string"
    )


# OEE marts
def production_run_enriched(spark, data_dir):
    return _published(spark, data_dir, "production_run_enriched", _model(spark, data_dir).enriched)


def oee_daily(spark, data_dir):
    return _published(spark, data_dir, "oee_daily", _model(spark, data_dir).daily)


def downtime_by_run(spark, data_dir):
    return _downtime_by_run(_model(spark, data_dir).events)


# reliability
def machine_reliability(spark, data_dir):
    return _model(spark, data_dir).machine_reliability


def machine_risk_components(spark, data_dir):
    return reliability.machine_risk_components(_model(spark, data_dir).machine_reliability).select(
        "machine_id", "mtbf_risk_norm", "downtime_freq_norm", "cycle_time_norm", "repair_history_norm"
    )


def machine_risk_score(spark, data_dir):
    return _published(spark, data_dir, "machine_risk_score", _model(spark, data_dir).machine_scores)


def machine_risk_score_runs_once(spark, data_dir):
    m = _model(spark, data_dir)
    return reliability.machine_risk_score(m.machines, m.runs, m.events, count_runs_once=True)


# supply
def delivery_stats(spark, data_dir):
    return supply.delivery_stats(_model(spark, data_dir).deliveries)


def supplier_dependency(spark, data_dir):
    return supply.supplier_dependency(_model(spark, data_dir).materials)


def shortage_impact(spark, data_dir):
    return supply.shortage_impact(_model(spark, data_dir).events)


def supplier_risk_components(spark, data_dir):
    return supply.supplier_risk_components(_model(spark, data_dir).supplier_features).select(
        "supplier_id", "late_rate_norm", "variability_norm", "dependency_norm", "impact_norm"
    )


def supplier_risk_score(spark, data_dir):
    return _published(spark, data_dir, "supplier_risk_score", _model(spark, data_dir).supplier_scores)


def price_downtime(spark, data_dir):
    return _model(spark, data_dir).priced_downtime


def downtime_cost_mismatch(spark, data_dir):
    return supply.downtime_cost_mismatch(_model(spark, data_dir).priced_downtime)


def derive_shortages(spark, data_dir):
    return _model(spark, data_dir).derived_shortages


def shortage_log_reconciliation(spark, data_dir):
    m = _model(spark, data_dir)
    return supply.shortage_log_reconciliation(m.derived_shortages, m.tables["fact_material_shortage_downtime"])


def material_line_edges(spark, data_dir):
    return _model(spark, data_dir).edges


def material_flow(spark, data_dir):
    m = _model(spark, data_dir)
    return supply.material_flow(m.supplier_scores, m.materials, m.edges, m.lines)


def supplier_downstream_chain(spark, data_dir):
    m = _model(spark, data_dir)
    return supply.supplier_downstream_chain(m.supplier_scores, m.materials, m.edges, m.lines)


def alternate_vendors(spark, data_dir):
    m = _model(spark, data_dir)
    return supply.alternate_vendors(m.supplier_scores, m.materials)


def supplier_on_time_prior(spark, data_dir):
    return supply.supplier_on_time_prior(_model(spark, data_dir).suppliers)


def regional_reliability(spark, data_dir):
    m = _model(spark, data_dir)
    return supply.regional_reliability(m.deliveries, m.suppliers)


# risks
def risk_register(spark, data_dir):
    return _model(spark, data_dir).register


def command_center_top_risks(spark, data_dir):
    return _published(spark, data_dir, "command_center_top_risks", _model(spark, data_dir).top)


def risk_tiers(spark, data_dir):
    return risks.risk_tiers(_model(spark, data_dir).register)


def monthly_risk_trend(spark, data_dir):
    m = _model(spark, data_dir)
    return trend.monthly_risk_trend(m.machines, m.runs, m.suppliers, m.deliveries, m.materials, m.events)


def persona_view(spark, data_dir, persona="Operations"):
    return risks.persona_view(_model(spark, data_dir).top, persona)


def machine_scorecard(spark, data_dir):
    return risks.machine_scorecard(_model(spark, data_dir).machine_scores)


def supplier_scorecard(spark, data_dir):
    return risks.supplier_scorecard(_model(spark, data_dir).supplier_scores)


# forecast
def trailing_60_days(spark, data_dir):
    return fc.trailing_60_days(_model(spark, data_dir).daily)


def trend_fit(spark, data_dir):
    return fc.trend_fit(fc.trailing_60_days(_model(spark, data_dir).daily))


def forecast_30day(spark, data_dir):
    return _published(spark, data_dir, "forecast_30day", _model(spark, data_dir).forecast)


def forecast_30day_aligned(spark, data_dir):
    return fc.capacity_forecast(_model(spark, data_dir).daily, aligned=True)


def forecast_summary(spark, data_dir):
    m = _model(spark, data_dir)
    return fc.forecast_summary(m.daily, m.forecast)


def forecast_backtest(spark, data_dir):
    return fc.forecast_backtest(_model(spark, data_dir).daily)


def actual_vs_forecast(spark, data_dir):
    m = _model(spark, data_dir).settle("daily")
    return fc.actual_vs_forecast(m.daily, m.forecast)


# reports and scenarios
def plant_benchmark(spark, data_dir):
    return _model(spark, data_dir).benchmark


def financial_totals(spark, data_dir):
    return _model(spark, data_dir).totals


def failure_rate_check(spark, data_dir):
    return _model(spark, data_dir).failure_rate


def worst_line(spark, data_dir):
    return reports.worst_line(_model(spark, data_dir).daily)


def executive_kpis(spark, data_dir):
    m = _model(spark, data_dir).settle("daily")
    return reports.executive_kpis(m.benchmark, m.totals, m.failure_rate, m.top)


def dashboard_data_refresh(
    spark,
    data_dir,
    persona="Procurement",
    severities=(12, 33),
    gains=(0.7, 4.2),
    outage_hours=(10, 30),
):
    """The figures of all dashboard pages, replaced in full for this persona and these settings."""
    m = _model(spark, data_dir).settle("daily", "machine_scores", "supplier_scores")
    figures = dashboard.dashboard_figures(m, persona, severities, gains, outage_hours)
    return store_for(spark, data_dir).publish("dashboard_data", figures)


def supplier_failure_impact(spark, data_dir):
    return _model(spark, data_dir).supplier_impact


def oee_gain_value(spark, data_dir):
    return _model(spark, data_dir).gain_value


def outage_cost(spark, data_dir):
    return scenarios.outage_cost(_model(spark, data_dir).machines)


def what_if_defaults(spark, data_dir):
    m = _model(spark, data_dir)
    return scenarios.what_if_defaults(m.supplier_impact, m.gain_value)


# data quality
def check_unique_run_id(spark, data_dir):
    return quality.check_unique(_model(spark, data_dir).runs, "run_id")


def check_not_null_run_line(spark, data_dir):
    return quality.check_not_null(_model(spark, data_dir).runs, "line_id")


def check_run_machine_relationship(spark, data_dir):
    m = _model(spark, data_dir)
    return quality.check_relationship(
        m.tables["fact_production_run"].select("run_id", "machine_id"), "machine_id", m.machines, "machine_id"
    )


def check_oee_range(spark, data_dir):
    return quality.check_range(_model(spark, data_dir).daily, "oee", 0.0, 1.0001).select(
        "run_date", "line_id", "plant_id", "oee"
    )


def data_test_inputs(m: Model) -> dict[str, DataFrame]:
    """The tables the declared data tests read, by the names the tests use."""
    return {
        "stage_runs": m.runs,
        "stage_downtime": m.events,
        "stage_deliveries": m.deliveries,
        "oee_daily": m.daily,
        "machine_risk_score": m.machine_scores,
        "supplier_risk_score": m.supplier_scores,
        "dim_line": m.lines,
        "dim_machine": m.machines,
        "dim_supplier": m.suppliers,
    }


def run_data_tests(spark, data_dir):
    marts = _model(spark, data_dir).settle("daily", "machine_scores", "supplier_scores")
    return quality.run_checks(data_test_inputs(marts))


def validate_runs_quarantine(spark, data_dir):
    """Reasons of quarantined runs; also writes the runs, clean ones apart from the others.

    They are written once, as ``runs_validated`` partitioned by ``clean``.
    """
    m = _model(spark, data_dir)
    flagged = quality.flag_runs(m.tables["fact_production_run"], m.lines, m.machines)
    store = run_store(spark, data_dir, "validation")
    entry = store.write("runs_validated", flagged.withColumn("clean", F.size("reasons") == 0), partition_by=["clean"])
    validated = spark.read.parquet(entry.path)
    return quality.quarantine_reasons(validated.where(~F.col("clean")))


# supplier history
def supplier_history_replay(spark, data_dir, run_id=None):
    store = run_store(spark, data_dir, "history", run_id)
    return supplier_history.replay_history(store, Tables(spark, data_dir)["supplier_extracts"])


def supplier_snapshot(spark, data_dir):
    """History before the latest extract, then the latest extract merged into it."""
    extracts = Tables(spark, data_dir)["supplier_extracts"]
    store = run_store(spark, data_dir, "snapshot")
    latest = extracts.agg(F.max("batch_ts").alias("latest"))
    before = extracts.join(latest, extracts["batch_ts"] < latest["latest"], "left_semi")
    newest = extracts.join(latest, extracts["batch_ts"] == latest["latest"], "left_semi")
    supplier_history.replay_history(store, before, batches_per_write=None)
    return supplier_history.snapshot(store, newest)


def supplier_versions(spark, data_dir):
    return history.supplier_versions(_model(spark, data_dir).supplier_history)


def supplier_current(spark, data_dir):
    return history.supplier_current(_model(spark, data_dir).supplier_history)


def delivery_supplier_as_of(spark, data_dir):
    m = _model(spark, data_dir)
    d = m.deliveries.select("delivery_id", "supplier_id", "scheduled_date", "delay_days")
    return history.as_of_join(d, m.supplier_history, history.midnight_utc(F.col("scheduled_date")))


# pipeline
def load_raw_tables(spark, data_dir):
    return _load_raw_tables(spark, data_dir, run_store(spark, data_dir, "raw"))


def load_csv_seeds(spark, csv_dir):
    """Load a folder of header CSV files, ``<table>.csv`` each, and report on every column."""
    return _load_csv_seeds(spark, csv_dir, run_store(spark, csv_dir, "seeds"))


def build_marts(spark, data_dir):
    return marts.build_marts(Tables(spark, data_dir), store_for(spark, data_dir))


def export_marts_csv(spark, data_dir, one_file=False):
    """The six marts of the folder, built anew and written as CSV.

    With ``one_file`` each mart is a single sorted file, for tools that cannot read a folder.
    """
    store = run_store(spark, data_dir, "export")
    marts.build_marts(Tables(spark, data_dir), store)
    order = MART_ORDER if one_file else None
    return export_csv(store, marts.MART_NAMES, f"{store.root}/_exports", one_file=order)


def _refresh_runs(spark, data_dir) -> MartStore:
    """Where each daily refresh of a folder records the root of its run."""
    return store_for(spark, data_dir, "refresh_runs")


def daily_refresh(spark, data_dir, run_id=None, run_date=None):
    """The daily refresh of a folder, by default for its newest production date.

    Called again with the same ``run_id`` and date, it skips the steps already done.
    """
    root = run_store(spark, data_dir, "daily", run_id).root
    runs = _refresh_runs(spark, data_dir)
    runs.write("runs", spark.range(1).select(F.lit(root).alias("root")), tag=root)
    job = refresh.Refresh(spark, data_dir, root)
    return job.run(run_date or refresh.latest_run_date(Tables(spark, data_dir)["fact_production_run"]))


def refresh_health(spark, data_dir):
    """Governance figures of the folder, as of now, in one row.

    The data tests run on the tables as they are; freshness and failed steps come
    from the latest daily refresh and are NULL and 0 when there was none.
    """
    latest = _refresh_runs(spark, data_dir).latest("runs")
    if latest is None:
        steps = spark.createDataFrame([], "step_name string, status string, finished_at timestamp")
    else:
        steps = refresh.Refresh(spark, data_dir, latest.tag).step_log()
    runs = Tables(spark, data_dir)["fact_production_run"]
    newest = runs.agg(F.max("date").alias("newest_production_date"))
    return quality.refresh_health(steps, run_data_tests(spark, data_dir)).crossJoin(newest)


def incremental_oee_refresh(spark, data_dir, run_id=None, months_per_batch=12):
    """Bring the daily OEE mart up to date from the runs and downtime of a folder, by period.

    Called again with the same ``run_id``, it skips the periods already merged, so rows that arrive later need
    a run of their own or, as a batch, ``incremental.merge_batch``.
    """
    t = Tables(spark, data_dir)
    store = run_store(spark, data_dir, "incremental", run_id)
    batches = incremental.batches_by_date(t["fact_production_run"], t["fact_downtime"], months_per_batch)
    return incremental.refresh(store, batches, t["dim_line"])


# streaming; each run keeps its progress and results in a folder of its own
def _stream_root(spark, data_dir, purpose, run_id):
    return run_store(spark, data_dir, f"streams/{purpose}", run_id)


def streaming_downtime_by_run(spark, data_dir, run_id=None):
    store = _stream_root(spark, data_dir, "downtime_by_run", run_id)
    return streams.stream_downtime_by_run(spark, data_dir, f"{store.root}/_checkpoint")


def streaming_delivery_stats(spark, data_dir, run_id=None):
    store = _stream_root(spark, data_dir, "delivery_stats", run_id)
    return streams.stream_delivery_stats(spark, data_dir, f"{store.root}/_checkpoint")


def streaming_shortage_detection(spark, data_dir, run_id=None):
    store = _stream_root(spark, data_dir, "shortages", run_id)
    materials = _model(spark, data_dir).materials
    return streams.stream_shortages(spark, data_dir, materials, f"{store.root}/events", f"{store.root}/_checkpoint")


def streaming_oee_daily(spark, data_dir, run_id=None):
    store = _stream_root(spark, data_dir, "oee_daily", run_id)
    lines = _model(spark, data_dir).lines
    return streams.stream_oee_daily(spark, data_dir, lines, store, f"{store.root}/_checkpoint")


def downtime_by_reason(spark, data_dir):
    return reports.downtime_by_reason(_model(spark, data_dir).priced_downtime)


def oee_by_shift(spark, data_dir):
    return _oee_by_shift(_model(spark, data_dir).enriched)


def downtime_reason_pareto(spark, data_dir):
    t = Tables(spark, data_dir)
    return losses.downtime_reason_pareto(t["fact_downtime"], t["dim_machine"], t["dim_line"])


def supplier_lead_time_trend(spark, data_dir):
    return losses.supplier_lead_time_trend(Tables(spark, data_dir)["fact_supplier_delivery"])


def monthly_loss_statement(spark, data_dir):
    m = _model(spark, data_dir)
    return losses.monthly_loss_statement(
        m.daily, m.tables["fact_material_shortage_downtime"], m.tables["dim_line"]
    )


def work_order_fulfilment(spark, data_dir):
    t = Tables(spark, data_dir)
    return losses.work_order_fulfilment(t["dim_work_order"], t["fact_production_run"])


def orders_at_risk(spark, data_dir):
    m = _model(spark, data_dir)
    flow = supply.material_flow(m.supplier_scores, m.materials, m.edges, m.lines)
    return planning.orders_at_risk(work_order_fulfilment(spark, data_dir), m.runs, flow)


def buffer_stock_plan(spark, data_dir):
    m = _model(spark, data_dir)
    return planning.buffer_stock_plan(m.supplier_scores, m.materials, m.tables["fact_supplier_delivery"])


def production_gaps(spark, data_dir):
    return quality.production_gaps(Tables(spark, data_dir)["fact_production_run"])


# input for trials
def simulate_production(spark, data_dir):
    """Simulated runs with the failure of each, if any; both are also kept as raw tables of their own."""
    tables = Tables(spark, data_dir)
    machines = tables["dim_machine"]
    store = run_store(spark, data_dir, "simulation")
    runs = store.publish(
        "fact_production_run", simulation.simulate_runs(tables["dim_line"], machines, tables["dim_work_order"])
    )
    failures = store.publish("fact_downtime", simulation.simulate_failures(runs, machines))
    failed = failures.select("run_id", "reason_code", "duration_minutes", "cost_impact_usd")
    return runs.join(failed, "run_id", "left")
