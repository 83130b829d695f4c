"""The figures behind the business pages of the plant dashboard, as one table.

Every row is one figure: the page that shows it, the measure's name, what it belongs to, and its value.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.operators import reports, risks, scenarios, supply
from plantlens.operators.forecast import trailing_rows

PLACES = {"entity_id": "string", "material_id": "string", "line_id": "string", "day": "date", "setting": "double"}
DAYS_SHOWN = 30


def _figures(df: DataFrame, page: str, measure: str, **places: str) -> DataFrame:
    """One figure for each row of ``df``; ``places`` names the columns that say what it belongs to."""
    return df.select(
        F.lit(page).alias("page"),
        F.lit(measure).alias("measure"),
        *[F.col(places[p]).cast(t).alias(p) if p in places else F.lit(None).cast(t).alias(p) for p, t in PLACES.items()],
        F.col(measure).cast("double").alias("value"),
    )


def dashboard_figures(
    marts,
    persona: str,
    severities: Iterable[int],
    gains: Iterable[float],
    outage_hours: Iterable[float],
) -> DataFrame:
    """All figures for one persona and the given what-if settings.

    ``marts`` is a ``Model``; its daily mart and scores are used by several pages, so they
    should be stored first (``Model.settle``).
    """
    kpis = reports.executive_kpis(marts.benchmark, marts.totals, marts.failure_rate, marts.top)
    worst = reports.worst_line(marts.daily).select("line_id")
    actual = trailing_rows(marts.daily.join(worst, "line_id", "left_semi"), ["line_id"], "run_date", DAYS_SHOWN)
    ahead = marts.forecast.join(worst, "line_id", "left_semi")
    failure = scenarios.supplier_failure_impact(marts.supplier_scores, severities)
    gain = scenarios.oee_gain_value(marts.daily, gains=gains)
    hours = F.array(*[F.lit(float(h)) for h in outage_hours]).cast("array<double>")
    outage = kpis.sparkSession.range(1).select(F.explode(hours).alias("hours"))
    outage = outage.withColumn("lost_revenue_usd", scenarios.outage_value(F.col("hours")))
    flow = supply.material_flow(marts.supplier_scores, marts.materials, marts.edges, marts.lines)
    pages = [
        _figures(marts.benchmark, "Plant Overview", "avg_oee", entity_id="plant_id"),
        *[_figures(kpis, "Plant Overview", name) for name, kind in kpis.dtypes if kind == "double"],
        _figures(risks.machine_scorecard(marts.machine_scores), "Machine Risk", "machine_risk_score", entity_id="machine_id"),
        _figures(
            flow, "Supplier Network", "supplier_risk_score", entity_id="supplier_id", material_id="material_id", line_id="line_id"
        ),
        _figures(actual, "Forecast", "oee", line_id="line_id", day="run_date"),
        _figures(ahead, "Forecast", "forecasted_oee", line_id="line_id", day="forecast_date"),
        _figures(failure, "Scenario Simulator", "impact_usd", setting="severity_pct"),
        _figures(gain, "Scenario Simulator", "value_usd", setting="gain_pct"),
        _figures(outage, "Scenario Simulator", "lost_revenue_usd", setting="hours"),
        _figures(
            risks.persona_view(marts.top, persona), "Top Risks", "estimated_financial_impact_usd", entity_id="entity_id"
        ),
    ]
    return reduce(DataFrame.unionByName, pages)
