"""Linear-trend capacity forecast per line.

The trailing window is a ``row_number`` per line with a literal bound, which
Catalyst turns into a ``WindowGroupLimit`` on both sides of the shuffle, so
each task forwards at most n rows per line.  The fit is the built-in
``regr_slope`` / ``regr_intercept`` aggregate; the horizon is an ``explode``
of a fixed-length sequence, so nothing is collected or looped over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions import round_half_away

LOOKBACK_ROWS = 60
HORIZON_DAYS = 30
IDEAL_DAILY_UNITS = 350 * 3
OEE_STEPS = 10_000


def trailing_rows(df: DataFrame, keys: Sequence[str], order: str, n: int = LOOKBACK_ROWS) -> DataFrame:
    """The latest ``n`` rows per key, numbered ``days_ago`` = 1 (newest) to n.

    Rows, not calendar days: date gaps are ignored.  NULL keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return df.withColumn("days_ago", F.row_number().over(w)).filter(F.col("days_ago") <= n).withColumn(
        "days_ago", F.col("days_ago").cast("bigint")
    )


def trailing_60_days(daily: DataFrame, n: int = LOOKBACK_ROWS) -> DataFrame:
    return trailing_rows(daily, ["line_id"], "run_date", n).select(
        "line_id", "run_date", "days_ago", "oee", "units_produced", "downtime_minutes"
    )


def trend_fit(trailing: DataFrame) -> DataFrame:
    """Per line: least-squares trend of OEE and of units on ``days_ago``.

    A fit with fewer than two points or no spread in ``days_ago`` is NULL.
    """
    x = F.col("days_ago").cast("double")
    return trailing.groupBy("line_id").agg(
        F.regr_slope(F.col("oee"), x).alias("oee_slope"),
        F.regr_intercept(F.col("oee"), x).alias("oee_intercept"),
        F.regr_slope(F.col("units_produced").cast("double"), x).alias("throughput_slope"),
        F.regr_intercept(F.col("units_produced").cast("double"), x).alias("throughput_intercept"),
        F.avg("downtime_minutes").alias("avg_downtime_minutes"),
        F.max("run_date").alias("last_actual_date"),
        F.count(F.lit(1)).alias("n_points"),
    )


def expand_horizon(fits: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """One row per line and future day h = 1..days, dated last actual + h."""
    return fits.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn(
        "forecast_date", F.date_add(F.col("last_actual_date"), F.col("h"))
    )


def _at(intercept: Column, slope: Column, x: Column) -> Column:
    return intercept + slope * x


def capacity_forecast(
    daily: DataFrame,
    lookback: int = LOOKBACK_ROWS,
    horizon: int = HORIZON_DAYS,
    aligned: bool = False,
) -> DataFrame:
    """Forecast OEE (clamped to [0, 1], 4 places), units (at least 0, 0 places)
    and the flat mean downtime (1 place) for each of the next ``horizon`` days.

    By default day h is evaluated at ``days_ago = -h``, one step beyond its date
    along the trend; ``aligned`` evaluates it at ``1 - h``.  A NULL fit
    forecasts 0.
    """
    fits = trend_fit(trailing_60_days(daily, lookback))
    h = F.col("h").cast("double")
    x = (F.lit(1.0) - h) if aligned else -h
    oee = _at(F.col("oee_intercept"), F.col("oee_slope"), x)
    units = _at(F.col("throughput_intercept"), F.col("throughput_slope"), x)
    return expand_horizon(fits, horizon).select(
        "line_id",
        "forecast_date",
        F.col("h").cast("bigint").alias("days_into_future"),
        round_half_away(F.least(F.lit(1.0), F.greatest(F.lit(0.0), oee)), 4).alias("forecasted_oee"),
        round_half_away(F.greatest(F.lit(0.0), units), 0).alias("forecasted_throughput_units"),
        round_half_away(F.col("avg_downtime_minutes"), 1).alias("expected_downtime_minutes"),
    )


def forecast_summary(daily: DataFrame, forecast: DataFrame, days: int = 30) -> DataFrame:
    """Per forecast line: mean OEE of its last ``days`` actual rows and of its
    forecast, and units expected to be lost against 350 units x 3 shifts."""
    actual = (
        trailing_rows(daily, ["line_id"], "run_date", days)
        .groupBy("line_id")
        .agg(F.avg("oee").alias("actual_avg_oee_30d"))
        .withColumnRenamed("line_id", "__line")
    )
    ahead = forecast.groupBy("line_id").agg(
        F.avg("forecasted_oee").alias("forecast_avg_oee_30d"),
        F.sum(F.greatest(F.lit(0.0), F.lit(float(IDEAL_DAILY_UNITS)) - F.col("forecasted_throughput_units"))).alias(
            "expected_lost_units"
        ),
    )
    return ahead.join(actual, ahead["line_id"].eqNullSafe(actual["__line"]), "left").select(
        "line_id", "actual_avg_oee_30d", "forecast_avg_oee_30d", "expected_lost_units"
    )


def actual_vs_forecast(daily: DataFrame, forecast: DataFrame, as_of=None) -> DataFrame:
    """One series per line: actual rows up to ``as_of``, then forecast rows after
    it, labelled Actual or Forecast.  ``as_of`` defaults to the latest actual date."""
    if as_of is None:
        as_of = daily.agg(F.max("run_date").alias("__as_of"))
    else:
        as_of = daily.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("__as_of"))
    actual = daily.crossJoin(F.broadcast(as_of)).filter(F.col("run_date") <= F.col("__as_of")).select(
        "line_id",
        F.col("run_date").alias("series_date"),
        F.lit("Actual").alias("series_type"),
        "oee",
        F.col("units_produced").cast("double").alias("throughput_units"),
    )
    ahead = (
        forecast.crossJoin(F.broadcast(as_of))
        .filter(F.col("forecast_date") > F.col("__as_of"))
        .select(
            "line_id",
            F.col("forecast_date").alias("series_date"),
            F.lit("Forecast").alias("series_type"),
            F.col("forecasted_oee").alias("oee"),
            F.col("forecasted_throughput_units").alias("throughput_units"),
        )
    )
    return actual.unionByName(ahead)


def _running_fit(y: str) -> dict[str, Column]:
    """Least-squares slope and centre of ``y`` on ``place`` from the sums before and after some rows.

    The sums are whole numbers, so taking one from the other loses nothing.
    """

    def total(name: str) -> Column:
        return F.col("sums")[f"{y}_{name}"] - F.coalesce(F.col("earlier")[f"{y}_{name}"], F.lit(0))

    n, x, values = total("n"), total("x"), total("y")
    slope = F.try_divide((n * total("xy") - x * values).cast("double"), (n * total("xx") - x * x).cast("double"))
    return {f"{y}_slope": slope, f"{y}_x": F.try_divide(x, n), f"{y}_y": F.try_divide(values, n)}


def forecast_backtest(daily: DataFrame, lookback: int = LOOKBACK_ROWS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How far the forecast would have missed, had it been made at each past month end.

    One row per line and month end with ``lookback`` daily rows on or before it and at least one
    later row to compare with.  A month without rows repeats the forecast of the last one.
    The trend at a row comes from running sums up to it less those up to ``lookback`` rows
    earlier, so the work per row does not grow with ``lookback``, and later rows never change it.
    OEE counts with the four places that the daily mart keeps.
    """
    line = Window.partitionBy("line_id").orderBy("run_date")
    x = F.col("place")
    sums = []
    for y, value in (("oee", F.round(F.col("oee") * OEE_STEPS)), ("units", F.col("units_produced"))):
        value = value.cast("bigint")
        known = value.isNotNull()
        for name, term in (
            ("n", F.when(known, 1)),
            ("x", F.when(known, x)),
            ("y", value),
            ("xy", x * value),
            ("xx", F.when(known, x * x)),
        ):
            so_far = F.sum(term).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            sums.append(F.coalesce(so_far, F.lit(0)).alias(f"{y}_{name}"))
    fits = (
        daily.withColumn("place", F.row_number().over(line).cast("bigint"))
        .select("line_id", "run_date", "place", F.lead("run_date").over(line).alias("next_date"), F.struct(*sums).alias("sums"))
        .withColumn("earlier", F.lag("sums", lookback).over(line))
        .select("line_id", "run_date", "place", "next_date", *[c.alias(n) for y in ("oee", "units") for n, c in _running_fit(y).items()])
    )
    month = F.make_interval(months=F.lit(1))
    month_ends = F.transform(
        F.sequence(F.trunc("run_date", "month"), F.trunc("next_date", "month"), month), F.last_day
    )
    made = (
        fits.where((F.col("place") >= lookback) & (F.last_day("run_date") < F.col("next_date")))
        .withColumn("month_end", F.explode(month_ends))
        .where("month_end < next_date")
        .withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    )
    x = F.col("place") + 1 + F.col("h")
    oee = _at(F.col("oee_y"), F.col("oee_slope"), x - F.col("oee_x")) / OEE_STEPS
    units = _at(F.col("units_y"), F.col("units_slope"), x - F.col("units_x"))
    ahead = made.select(
        F.col("line_id").alias("line"),
        "month_end",
        F.date_add("run_date", F.col("h")).alias("forecast_date"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), oee)).alias("forecast_oee"),
        F.greatest(F.lit(0.0), units).alias("forecast_units"),
    )
    actual = daily.where("oee IS NOT NULL").select("line_id", "run_date", "oee", "units_produced")
    same_day = F.col("line").eqNullSafe(F.col("line_id")) & (F.col("forecast_date") == F.col("run_date"))
    return (
        ahead.join(actual, same_day)
        .groupBy("line_id", "month_end")
        .agg(
            F.count(F.lit(1)).alias("days_compared"),
            F.avg("oee").alias("avg_actual_oee"),
            F.avg("forecast_oee").alias("avg_forecast_oee"),
            F.avg(F.abs(F.col("oee") - F.col("forecast_oee"))).alias("oee_mae"),
            F.avg(F.abs(F.col("units_produced") - F.col("forecast_units"))).alias("throughput_mae"),
        )
    )
