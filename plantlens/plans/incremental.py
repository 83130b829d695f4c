"""Upsert of the daily OEE mart by line-day, with work in proportion to the batch.

The mart is a sum over runs and over the downtime of each run, so a batch only has to add:

- its own runs, with the downtime known for them so far;
- the batch's downtime on runs that came earlier.

What later batches need is kept in Parquet tables that are partitioned by it: the day and line of
each run and the downtime of each run by a hash of the run id, the sums that each batch adds
by month.  A batch reads the hash groups that its ids fall into, and rewrites the mart for the months
it touches; all other files stay as they are.

Every write replaces the partitions of its own batch, or is computed from such partitions,
so a batch that was interrupted can simply run again.  Its id is recorded last; a recorded batch
is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.operators.oee import daily_sums, downtime_by_run, enrich_runs, oee_from_sums
from plantlens.operators.staging import stage_downtime, stage_runs
from plantlens.schemas import MART_DDL, MART_SCHEMAS, RAW_SCHEMAS
from plantlens.sources.store import MartStore

MART = "oee_daily"
MERGED = "oee_daily_merged"
GROUPS = 16

# Partition columns come last.
RUN_DAYS = "run_id string, run_date date, line_id string, planned boolean, run_group int, batch string"
DOWNTIME = "run_id string, duration_minutes bigint, cost_impact_usd double, run_group int, batch string"
CHANGES = (
    "run_date date, line_id string, planned_runtime_min bigint, actual_runtime_min bigint, "
    "downtime_minutes bigint, units_produced bigint, units_defective bigint, "
    "downtime_cost_usd double, run_count bigint, run_month string, batch string"
)
LINE_DAY = ("run_date", "line_id")
COUNTS = ("planned_runtime_min", "actual_runtime_min", "downtime_minutes", "units_produced", "units_defective", "run_count")


def _read(store: MartStore, name: str, schema: str) -> DataFrame:
    try:
        return store.spark.read.schema(schema).parquet(f"{store.root}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store.spark.createDataFrame([], schema)


def _replace_partitions(store: MartStore, name: str, df: DataFrame, *partition_by: str) -> None:
    """Write ``df``, replacing only the partitions that it has rows for."""
    # Spark makes files of an even size here, splitting large partitions and joining small ones.
    (
        df.hint("rebalance", partition_by[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(f"{store.root}/{name}")
    )


def read_mart(store: MartStore) -> DataFrame:
    """The mart after the last merged batch; empty before the first."""
    return _read(store, MART, f"{MART_DDL[MART]}, run_month string").drop("run_month")


def _group() -> Column:
    return F.pmod(F.hash("run_id"), F.lit(GROUPS)).alias("run_group")


def _month() -> Column:
    return F.coalesce(F.date_format("run_date", "yyyy-MM"), F.lit("none")).alias("run_month")


def _values(df: DataFrame, column: str) -> list:
    """The distinct partitions of ``df``: one for each hash group or month, however many rows there are."""
    return [row[0] for row in df.select(column).distinct().collect()]


def merge_batch(
    store: MartStore,
    batch_id: str,
    runs: DataFrame,
    machine_events: DataFrame,
    lines: DataFrame,
    shortage_events: DataFrame | None = None,
) -> DataFrame:
    """Merge one batch of raw runs and downtime into the stored OEE mart.

    Returns the mart after the batch.  Batches merge one after another.  A batch id that
    was merged already is skipped.  Shortage events name no run, so they never change the mart.
    """
    if batch_id in store.tags(MERGED):
        return read_mart(store)
    if shortage_events is None:
        shortage_events = store.spark.createDataFrame([], RAW_SCHEMAS["fact_material_shortage_downtime"])
    batch = F.lit(batch_id).alias("batch")
    new_runs = stage_runs(runs)
    new_downtime = downtime_by_run(stage_downtime(machine_events, shortage_events))
    run_days = new_runs.select(
        "run_id", *LINE_DAY, F.col("planned_runtime_min").isNotNull().alias("planned"), _group(), batch
    )
    downtime = new_downtime.toDF("run_id", "duration_minutes", "cost_impact_usd").select("*", _group(), batch)
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(_replace_partitions, store, f"{MART}_run_days", run_days, "run_group", "batch"),
            pool.submit(_replace_partitions, store, f"{MART}_downtime", downtime, "run_group", "batch"),
        ]
        for write in writes:
            write.result()

    all_days = _read(store, f"{MART}_run_days", RUN_DAYS)
    all_downtime = _read(store, f"{MART}_downtime", DOWNTIME)
    mine = F.col("batch") == batch_id
    run_groups = _values(all_days.where(mine), "run_group")
    event_groups = _values(all_downtime.where(mine), "run_group")

    known = all_downtime.where(F.col("run_group").isin(run_groups))
    added = daily_sums(enrich_runs(new_runs, lines.limit(0), known), LINE_DAY)
    earlier = all_days.where(~mine & F.col("run_group").isin(event_groups))
    late = all_downtime.where(mine).select("run_id", "duration_minutes", "cost_impact_usd")
    minutes = F.coalesce("duration_minutes", F.lit(0).cast("bigint"))
    nothing = F.lit(None).cast("bigint")
    corrections = earlier.join(late, "run_id").select(
        *LINE_DAY,
        nothing.alias("planned_runtime_min"),
        F.when(F.col("planned"), -minutes).alias("actual_runtime_min"),
        minutes.alias("downtime_minutes"),
        nothing.alias("units_produced"),
        nothing.alias("units_defective"),
        F.coalesce("cost_impact_usd", F.lit(0.0)).alias("downtime_cost_usd"),
        F.lit(0).cast("bigint").alias("run_count"),
    )
    changes = (
        added.unionByName(corrections)
        .groupBy(*LINE_DAY)
        .agg(*[F.sum(c).alias(c) for c in (*COUNTS, "downtime_cost_usd")])
        .select("*", _month(), batch)
    )
    _replace_partitions(store, f"{MART}_changes", changes, "run_month", "batch")

    all_changes = _read(store, f"{MART}_changes", CHANGES)
    months = _values(all_changes.where(mine), "run_month")
    # Costs are added up in one order, so a line-day without news keeps its row to the last bit.
    cost = F.aggregate(F.array_sort(F.collect_list("downtime_cost_usd")), F.lit(0.0), lambda a, b: a + b)
    sums = (
        all_changes.where(F.col("run_month").isin(months))
        .groupBy("run_month", *LINE_DAY)
        .agg(*[F.sum(c).alias(c) for c in COUNTS], cost.alias("downtime_cost_usd"))
        .join(lines.select("line_id", "plant_id"), "line_id", "left")
    )
    mart = oee_from_sums(sums, keys=("run_month", "run_date", "line_id", "plant_id"))
    columns = [F.col(f.name).cast(f.dataType) for f in MART_SCHEMAS[MART].fields]
    _replace_partitions(store, MART, mart.select(*columns, "run_month"), "run_month")
    store.write(MERGED, store.spark.range(1).select(batch), tag=batch_id)
    return read_mart(store)


def batches_by_date(
    runs: DataFrame, machine_events: DataFrame, months_per_batch: int
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """``(batch_id, runs, machine_events)`` of whole tables, some months at a time.

    For catching up on a long history.  Rows without a date come with the first batch.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    number = F.coalesce(F.floor(month / months_per_batch), F.lit(0).cast("bigint"))
    dated = runs.select(number.alias("n")).union(machine_events.select(number.alias("n")))
    for n in sorted(_values(dated, "n")):  # as many as the calendar has periods
        yield f"{months_per_batch}-months-{n}", runs.where(number == n), machine_events.where(number == n)


def refresh(
    store: MartStore,
    batches: Iterable[tuple[str, DataFrame, DataFrame]],
    lines: DataFrame,
) -> DataFrame:
    """Merge ``(batch_id, runs, machine_events)`` batches in order; return the mart."""
    for batch_id, runs, events in batches:
        merge_batch(store, batch_id, runs, events, lines)
    return read_mart(store)
