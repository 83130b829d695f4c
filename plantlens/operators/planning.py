"""What to prepare for: orders that a supplier could delay, and stock that bridges late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def orders_at_risk(orders: DataFrame, runs: DataFrame, flow: DataFrame) -> DataFrame:
    """Unfinished work orders made on lines that a high-risk supplier's materials feed.

    ``orders`` comes from ``work_order_fulfilment`` and ``flow`` from ``material_flow``.  One row per order
    and supplier, with the lines where the two meet and the supplier's materials used there.
    """
    made_on = runs.where("work_order_id is not null and line_id is not null").select("work_order_id", "line_id")
    about_order = ["work_order_id", "customer_order_id", "priority", "due_date", "shortfall_units"]
    about_supplier = ["supplier_id", "supplier_name", "supplier_risk_score"]
    return (
        orders.where("shortfall_units > 0")
        .select(*about_order)
        .join(made_on.distinct(), "work_order_id")
        .join(flow.where("risk_tier = 'High'").select(*about_supplier, "line_id", "material_id"), "line_id")
        .groupBy(*about_order, *about_supplier)
        .agg(
            F.count_distinct("line_id").alias("lines_exposed"),
            F.count_distinct("material_id").alias("materials_exposed"),
        )
    )


def buffer_stock_plan(
    supplier_scores: DataFrame,
    materials: DataFrame,
    deliveries: DataFrame,
    low: float = 40.0,
    high: float = 70.0,
) -> DataFrame:
    """Per material of a medium-risk supplier, the stock that would have bridged every late delivery.

    A delivery is missing from its scheduled day until it arrives.  Only days on which the missing
    total changes are looked at, so a long delay costs no more than a short one.  A delivery
    sent twice unchanged counts once.
    """
    late = deliveries.distinct().where("actual_date > scheduled_date")
    units = F.col("qty_ordered").cast("bigint")

    def change(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("day"), (units * sign).alias("units"), F.lit(sign).alias("open"))

    changes = F.explode(F.array(change("scheduled_date", 1), change("actual_date", -1)))
    by_day = (
        late.select("material_id", changes.alias("change"))
        .groupBy("material_id", "change.day")
        .agg(F.sum("change.units").alias("units"), F.sum("change.open").alias("open"))
    )
    by_date = Window.partitionBy("material_id").orderBy("day")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = by_day.select(
        "material_id",
        "day",
        F.sum("units").over(so_far).alias("units"),
        F.sum("open").over(so_far).alias("open"),
        F.date_diff(F.lead("day").over(by_date), "day").alias("days"),
    ).where("open > 0")
    worst = missing.groupBy("material_id").agg(
        F.max("units").alias("buffer_units"),
        F.min_by("day", F.struct(-F.col("units"), F.col("day"))).alias("peak_date"),
        F.sum("days").alias("days_overdue"),
    )
    score = F.col("supplier_risk_score")
    medium = supplier_scores.where((score >= low) & (score < high)).select("supplier_id", "supplier_risk_score")
    return (
        materials.select("material_id", "supplier_id")
        .join(medium, "supplier_id")
        .join(worst, "material_id", "left")
        .select(
            "material_id",
            "supplier_id",
            "supplier_risk_score",
            F.coalesce("buffer_units", F.lit(0)).cast("bigint").alias("buffer_units"),
            "peak_date",
            F.coalesce("days_overdue", F.lit(0)).cast("bigint").alias("days_overdue"),
        )
    )
