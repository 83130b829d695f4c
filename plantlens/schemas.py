"""Declared schemas of the raw tables and the marts.

Every raw table is read against one of these; a file whose columns or types
differ is rejected instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}

RAW_DDL = {
    "dim_plant": "plant_id string, plant_name string, region string, plant_type string, "
    "capacity_units_per_day int",
    "dim_line": "line_id string, plant_id string, line_name string",
    "dim_machine": "machine_id string, line_id string, machine_type string, install_date date, "
    "baseline_failure_rate double, rotational_speed_rpm_mean double, torque_nm_mean double",
    "dim_supplier": "supplier_id string, supplier_name string, region string, lpi_score double, "
    "tier string, on_time_delivery_rate double",
    "dim_material": "material_id string, material_name string, category string, supplier_id string, "
    "criticality_rank string",
    "dim_product": "product_id string, sku string, product_family string, margin_class string",
    "dim_work_order": "work_order_id string, product_id string, customer_order_id string, "
    "planned_qty int, priority string, due_date date",
    "fact_production_run": "run_id string, date date, shift string, line_id string, machine_id string, "
    "work_order_id string, planned_runtime_min int, units_produced int, units_defective int, "
    "defect_rate double",
    "fact_downtime": "downtime_id string, run_id string, machine_id string, date date, "
    "reason_code string, duration_minutes int, cost_impact_usd double",
    "fact_supplier_delivery": "delivery_id string, supplier_id string, material_id string, "
    "scheduled_date date, actual_date date, delay_days int, qty_ordered int, qty_received int",
    "fact_material_shortage_downtime": "downtime_id string, run_id string, machine_id string, date date, "
    "reason_code string, duration_minutes int, cost_impact_usd double, supplier_id string, "
    "material_id string, line_id string",
    "supplier_extracts": "batch_ts timestamp, supplier_id string, supplier_name string, region string, "
    "lpi_score double, tier string, on_time_delivery_rate double",
}

RAW_TABLES = tuple(RAW_DDL)
# The tables that a plant delivers once as files; supplier extracts keep arriving from the master system.
SEED_TABLES = tuple(name for name in RAW_TABLES if name != "supplier_extracts")
RAW_SCHEMAS = {name: _schema(ddl) for name, ddl in RAW_DDL.items()}

DIMENSIONS = (
    "dim_plant",
    "dim_line",
    "dim_machine",
    "dim_supplier",
    "dim_material",
    "dim_product",
    "dim_work_order",
)

MART_DDL = {
    "production_run_enriched": "run_id string, run_date date, shift string, line_id string, "
    "plant_id string, machine_id string, work_order_id string, planned_runtime_min int, "
    "downtime_minutes bigint, actual_runtime_min bigint, units_produced int, units_defective int, "
    "defect_rate double, downtime_cost_usd double",
    "oee_daily": "run_date date, line_id string, plant_id string, planned_runtime_min bigint, "
    "downtime_minutes bigint, units_produced bigint, units_defective bigint, availability double, "
    "performance double, quality double, oee double, downtime_cost_usd double, scrap_cost_usd double, "
    "lost_production_revenue_usd double",
    "forecast_30day": "line_id string, forecast_date date, days_into_future bigint, "
    "forecasted_oee double, forecasted_throughput_units double, expected_downtime_minutes double",
    "machine_risk_score": "machine_id string, line_id string, machine_type string, total_runs bigint, "
    "total_failures bigint, mtbf_minutes double, total_downtime_minutes bigint, "
    "machine_risk_score double",
    "supplier_risk_score": "supplier_id string, supplier_name string, region string, lpi_score double, "
    "tier string, observed_late_rate double, critical_materials_sourced bigint, "
    "total_shortage_cost_usd double, supplier_risk_score double",
    "command_center_top_risks": "risk_type string, entity_id string, description string, "
    "risk_score double, estimated_financial_impact_usd double, recommended_action string, "
    "impact_rank bigint",
}

MARTS = tuple(MART_DDL)
# The order in which people expect the rows of an exported mart.
MART_ORDER = {
    "production_run_enriched": ("run_date", "line_id", "run_id"),
    "oee_daily": ("run_date", "line_id", "plant_id"),
    "forecast_30day": ("line_id", "forecast_date"),
    "machine_risk_score": ("machine_id",),
    "supplier_risk_score": ("supplier_id",),
    "command_center_top_risks": ("impact_rank", "risk_type", "entity_id"),
}
MART_SCHEMAS = {name: _schema(ddl) for name, ddl in MART_DDL.items()}

HISTORY_DDL = (
    "supplier_id string, supplier_name string, region string, lpi_score double, tier string, "
    "on_time_delivery_rate double, valid_from timestamp, valid_to timestamp"
)
HISTORY_SCHEMA = _schema(HISTORY_DDL)

SUPPLIER_COLUMNS = (
    "supplier_id",
    "supplier_name",
    "region",
    "lpi_score",
    "tier",
    "on_time_delivery_rate",
)
