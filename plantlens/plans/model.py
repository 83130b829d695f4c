"""The dependency graph of staged tables and marts, built lazily from raw tables.

``Model`` exposes each staged table and mart as a lazy DataFrame, computed at
most once per instance.  Nothing runs until an action; Catalyst plans each
requested output as a whole, pruning columns to the scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantlens.operators import forecast as fc
from plantlens.operators import history, oee, reliability, reports, risks, scenarios, supply
from plantlens.operators.staging import stage_deliveries, stage_dimension, stage_downtime, stage_runs
from plantlens.sources.raw import Tables


class Model:
    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Model:
        return cls(Tables(spark, data_dir, fmt))

    def settle(self, *names: str) -> Model:
        """Compute some marts now and keep them, so that all that builds on them reads the result.

        They are stored as checkpoints in the shared folder, side by side.
        """
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            kept = pool.map(lambda name: getattr(self, name).checkpoint(), names)
            self.__dict__.update(zip(names, kept))
        return self

    def dim(self, name: str) -> DataFrame:
        return stage_dimension(self.tables[name], name)

    # staging
    @cached_property
    def runs(self) -> DataFrame:
        return stage_runs(self.tables["fact_production_run"])

    @cached_property
    def deliveries(self) -> DataFrame:
        return stage_deliveries(self.tables["fact_supplier_delivery"])

    @cached_property
    def events(self) -> DataFrame:
        return stage_downtime(self.tables["fact_downtime"], self.tables["fact_material_shortage_downtime"])

    @cached_property
    def lines(self) -> DataFrame:
        return self.dim("dim_line")

    @cached_property
    def machines(self) -> DataFrame:
        return self.dim("dim_machine")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.dim("dim_supplier")

    @cached_property
    def materials(self) -> DataFrame:
        return self.dim("dim_material")

    @cached_property
    def plants(self) -> DataFrame:
        return self.dim("dim_plant")

    # OEE
    @cached_property
    def downtime_by_run(self) -> DataFrame:
        return oee.downtime_by_run(self.events)

    @cached_property
    def enriched(self) -> DataFrame:
        return oee.enrich_runs(self.runs, self.lines, self.events)

    @cached_property
    def daily(self) -> DataFrame:
        return oee.oee_daily(self.enriched)

    # reliability and supply
    @cached_property
    def machine_reliability(self) -> DataFrame:
        return reliability.machine_reliability(self.machines, self.runs, self.events)

    @cached_property
    def machine_scores(self) -> DataFrame:
        return reliability.machine_risk_score(self.machines, self.runs, self.events)

    @cached_property
    def supplier_features(self) -> DataFrame:
        return supply.supplier_features(self.suppliers, self.deliveries, self.materials, self.events)

    @cached_property
    def supplier_scores(self) -> DataFrame:
        return supply.supplier_risk_score(self.suppliers, self.deliveries, self.materials, self.events)

    @cached_property
    def edges(self) -> DataFrame:
        return supply.material_line_edges(self.tables["fact_material_shortage_downtime"])

    @cached_property
    def derived_shortages(self) -> DataFrame:
        return supply.derive_shortages(self.deliveries, self.materials)

    @cached_property
    def priced_downtime(self) -> DataFrame:
        return supply.price_downtime(self.events)

    # risks
    @cached_property
    def register(self) -> DataFrame:
        return risks.risk_register(self.machine_scores, self.supplier_scores)

    @cached_property
    def top(self) -> DataFrame:
        return risks.top_risks(self.register)

    # forecast
    @cached_property
    def forecast(self) -> DataFrame:
        return fc.capacity_forecast(self.daily)

    # reports
    @cached_property
    def benchmark(self) -> DataFrame:
        return reports.plant_benchmark(self.daily, self.plants)

    @cached_property
    def totals(self) -> DataFrame:
        return reports.financial_totals(self.daily)

    @cached_property
    def failure_rate(self) -> DataFrame:
        return reports.failure_rate_check(self.tables["fact_production_run"], self.tables["fact_downtime"])

    @cached_property
    def supplier_impact(self) -> DataFrame:
        return scenarios.supplier_failure_impact(self.supplier_scores)

    @cached_property
    def gain_value(self) -> DataFrame:
        return scenarios.oee_gain_value(self.daily)

    # history
    @cached_property
    def supplier_history(self) -> DataFrame:
        spark = self.tables["supplier_extracts"].sparkSession
        merged, _ = history.merge_extracts(history.empty_history(spark), self.tables["supplier_extracts"])
        return merged

    def mart(self, name: str) -> DataFrame:
        """One of the six marts by name."""
        return {
            "production_run_enriched": lambda: self.enriched,
            "oee_daily": lambda: self.daily,
            "forecast_30day": lambda: self.forecast,
            "machine_risk_score": lambda: self.machine_scores,
            "supplier_risk_score": lambda: self.supplier_scores,
            "command_center_top_risks": lambda: self.top,
        }[name]()
