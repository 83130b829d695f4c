"""Staging: select, rename and type the raw tables for the marts.

Staging never trims, case-folds, filters or de-duplicates; dirty values pass
through so the data tests can see them.  Everything here is a projection and
stays lazy, so Catalyst prunes unused columns right down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.schemas import DIMENSIONS, RAW_SCHEMAS


def stage_dimension(raw: DataFrame, name: str) -> DataFrame:
    """Select and type one dimension table in its declared column order."""
    schema = RAW_SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_dimensions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven dimensions, typed."""
    return {name: stage_dimension(tables[name], name) for name in DIMENSIONS}


def stage_runs(raw: DataFrame) -> DataFrame:
    """Production runs with ``date`` renamed ``run_date`` and counts typed."""
    return raw.select(
        F.col("run_id").cast("string"),
        F.col("date").cast("date").alias("run_date"),
        F.col("shift").cast("string"),
        F.col("line_id").cast("string"),
        F.col("machine_id").cast("string"),
        F.col("work_order_id").cast("string"),
        F.col("planned_runtime_min").cast("int"),
        F.col("units_produced").cast("int"),
        F.col("units_defective").cast("int"),
        F.col("defect_rate").cast("double"),
    )


def stage_deliveries(raw: DataFrame) -> DataFrame:
    """Supplier deliveries plus ``is_on_time``: 1 only for zero days of delay.

    Early deliveries (negative delay) and unknown delays count as not on time,
    so the flag is never NULL.
    """
    return raw.select(
        F.col("delivery_id").cast("string"),
        F.col("supplier_id").cast("string"),
        F.col("material_id").cast("string"),
        F.col("scheduled_date").cast("date"),
        F.col("actual_date").cast("date"),
        F.col("delay_days").cast("int"),
        F.col("qty_ordered").cast("int"),
        F.col("qty_received").cast("int"),
        F.when(F.col("delay_days") == 0, F.lit(1)).otherwise(F.lit(0)).alias("is_on_time"),
    )


_EVENT_COLUMNS = (
    ("downtime_id", "string"),
    ("run_id", "string"),
    ("machine_id", "string"),
    ("downtime_date", "date"),
    ("reason_code", "string"),
    ("duration_minutes", "int"),
    ("cost_impact_usd", "double"),
    ("supplier_id", "string"),
    ("material_id", "string"),
    ("line_id", "string"),
)


def _typed_events(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, typ in _EVENT_COLUMNS:
        source = "date" if name == "downtime_date" else name
        if source in present:
            cols.append(F.col(source).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def stage_downtime(machine_events: DataFrame, shortage_events: DataFrame) -> DataFrame:
    """Machine and material-shortage downtime stacked into one event table.

    A bag union: repeated rows and repeated ids are kept.  Machine events get
    NULL supplier, material and line.
    """
    return _typed_events(machine_events).unionByName(_typed_events(shortage_events))
