"""Build raw tables from a few hand-written rows for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantlens.schemas import RAW_SCHEMAS, RAW_TABLES

D0 = dt.date(2024, 3, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **given: list[dict]) -> dict[str, DataFrame]:
    """All raw tables; the ones not given are empty."""
    return {name: table(spark, name, given.get(name, [])) for name in RAW_TABLES}


def run(run_id, machine, line, units, defective=0, date=None, planned=480, shift="Day"):
    return {
        "run_id": run_id,
        "date": date or D0,
        "shift": shift,
        "line_id": line,
        "machine_id": machine,
        "work_order_id": "WO-1",
        "planned_runtime_min": planned,
        "units_produced": units,
        "units_defective": defective,
        "defect_rate": 0.01,
    }


def downtime(dt_id, run_id, machine, minutes, cost=None, code="TOOLING_CHANGEOVER", date=None):
    return {
        "downtime_id": dt_id,
        "run_id": run_id,
        "machine_id": machine,
        "date": date or D0,
        "reason_code": code,
        "duration_minutes": minutes,
        "cost_impact_usd": cost if cost is not None else (None if minutes is None else minutes * 45.0),
    }


def delivery(del_id, supplier, material, delay, date=None):
    sched = date or D0
    return {
        "delivery_id": del_id,
        "supplier_id": supplier,
        "material_id": material,
        "scheduled_date": sched,
        "actual_date": None if delay is None else sched + dt.timedelta(days=delay),
        "delay_days": delay,
        "qty_ordered": 100,
        "qty_received": 100,
    }


def supplier(sid, name="Name", region="Germany", lpi=3.5, tier="Tier 1", rate=0.8):
    return {
        "supplier_id": sid,
        "supplier_name": name,
        "region": region,
        "lpi_score": lpi,
        "tier": tier,
        "on_time_delivery_rate": rate,
    }


def material(mid, sid, rank="Critical"):
    return {
        "material_id": mid,
        "material_name": f"{mid} name",
        "category": "Metal",
        "supplier_id": sid,
        "criticality_rank": rank,
    }


def machine(mid, line="L1", kind="CNC Mill"):
    return {
        "machine_id": mid,
        "line_id": line,
        "machine_type": kind,
        "install_date": D0,
        "baseline_failure_rate": 0.03,
        "rotational_speed_rpm_mean": 1500.0,
        "torque_nm_mean": 40.0,
    }


def line(lid, plant="P1"):
    return {"line_id": lid, "plant_id": plant, "line_name": f"Line {lid}"}
