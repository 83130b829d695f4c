"""Where losses come from and when they fall: by failure mode, month, supplier and work order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def downtime_reason_pareto(events: DataFrame, machines: DataFrame, lines: DataFrame) -> DataFrame:
    """Machine downtime per plant and cleaned reason code, the costliest code first.

    Events are summed per machine before they meet the dimensions.  A machine or line that is
    not known gives the plant NULL.  The running share shows how few codes cause most of the cost.
    """
    per_machine = events.groupBy(
        "machine_id", F.upper(_stripped(F.col("reason_code"))).alias("reason_code")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("duration_minutes").alias("minutes"),
        F.sum("cost_impact_usd").alias("cost"),
    )
    plants = machines.select("machine_id", "line_id").join(
        lines.select("line_id", "plant_id"), "line_id", "left"
    )
    per_code = (
        per_machine.join(plants, "machine_id", "left")
        .groupBy("plant_id", "reason_code")
        .agg(
            F.sum("events").alias("events"),
            F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("downtime_minutes"),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost_usd"),
        )
    )
    plant = Window.partitionBy("plant_id")
    ranked = plant.orderBy(F.desc("cost_usd"), "reason_code")
    so_far = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("cost_usd").over(plant)
    return per_code.select(
        "*",
        F.row_number().over(ranked).cast("bigint").alias("cost_rank"),
        F.try_divide("cost_usd", total).alias("cost_share"),
        F.try_divide(F.sum("cost_usd").over(so_far), total).alias("cumulative_cost_share"),
    )


def supplier_lead_time_trend(deliveries: DataFrame) -> DataFrame:
    """Deliveries, mean delay and its sample deviation per supplier and scheduled month."""
    delay = F.col("delay_days").cast("double")
    return deliveries.groupBy("supplier_id", _month(F.col("scheduled_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(delay).alias("avg_delay_days"),
        F.when(F.count(delay) > 1, F.stddev_samp(delay)).alias("delay_days_stddev"),
    )


def monthly_loss_statement(daily: DataFrame, shortages: DataFrame, lines: DataFrame) -> DataFrame:
    """Losses per month and plant, per month for the company, and over the whole period.

    The daily OEE mart gives downtime, scrap and lost production; the shortage log adds the cost
    of missing material, which the mart leaves out.
    """
    amounts = [
        "downtime_cost_usd",
        "shortage_cost_usd",
        "scrap_cost_usd",
        "lost_production_revenue_usd",
    ]
    from_daily = daily.select(
        _month(F.col("run_date")).alias("month"),
        "plant_id",
        *[F.lit(0.0).alias(a) if a == "shortage_cost_usd" else F.col(a) for a in amounts],
    )
    by_line = shortages.groupBy("line_id", _month(F.col("date")).alias("month")).agg(
        F.sum("cost_impact_usd").alias("cost")
    )
    from_shortages = by_line.join(lines.select("line_id", "plant_id"), "line_id", "left").select(
        "month",
        "plant_id",
        *[F.col("cost").alias(a) if a == "shortage_cost_usd" else F.lit(0.0).alias(a) for a in amounts],
    )
    sums = [F.coalesce(F.sum(a), F.lit(0.0)).alias(a) for a in amounts]
    plants = from_daily.unionByName(from_shortages).groupBy("month", "plant_id").agg(*sums)
    level = F.when(F.grouping("month") == 1, "total").when(F.grouping("plant_id") == 1, "company")
    return (
        plants.groupingSets(
            [["month", "plant_id"], ["month"], []], "month", "plant_id"
        )
        .agg(level.otherwise("plant").alias("level"), *sums)
        .select("level", "month", "plant_id", *amounts)
    )


def work_order_fulfilment(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Good units made for each work order, and when they reached the planned quantity.

    Runs sent twice count once.  They are summed per order and day first, so the running
    sum sees at most one row a day.
    """
    made = F.when(F.col("units_produced").isNull(), 0).otherwise(
        F.col("units_produced") - F.coalesce("units_defective", F.lit(0))
    )
    days = (
        runs.filter(F.col("work_order_id").isNotNull())
        .distinct()
        .groupBy("work_order_id", "date")
        .agg(F.sum(made).alias("good"))
    )
    order = Window.partitionBy("work_order_id").orderBy(F.asc_nulls_last("date"))
    so_far = F.sum("good").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    planned = orders.select("work_order_id", F.col("planned_qty").alias("planned")).distinct()
    reached = (
        days.withColumn("so_far", so_far)
        .join(planned, "work_order_id")
        .groupBy(F.col("work_order_id").alias("made_for"), "planned")
        .agg(
            F.sum("good").alias("good_units"),
            F.min(F.when(F.col("so_far") >= F.col("planned"), F.col("date"))).alias("completed_date"),
        )
    )
    priority = _stripped(F.col("priority"))
    same = (F.col("work_order_id") == F.col("made_for")) & F.col("planned_qty").eqNullSafe(F.col("planned"))
    good = F.coalesce("good_units", F.lit(0)).cast("bigint")
    return orders.join(reached, same, "left").select(
        "work_order_id",
        "customer_order_id",
        "product_id",
        F.concat(F.upper(F.substring(priority, 1, 1)), F.lower(F.substr(priority, F.lit(2)))).alias("priority"),
        "planned_qty",
        "due_date",
        good.alias("good_units"),
        F.when(F.col("planned_qty").isNotNull(), F.greatest(F.col("planned_qty") - good, F.lit(0)))
        .cast("bigint")
        .alias("shortfall_units"),
        "completed_date",
        F.date_diff("completed_date", "due_date").alias("days_late"),
    )
