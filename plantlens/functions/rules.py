"""Business rules as column expressions: risk tiers, actions and downtime rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed downtime cost in USD per minute for each reason code.
REASON_RATES_USD_PER_MIN = {
    "TOOLING_CHANGEOVER": 45.0,
    "MECHANICAL_THERMAL": 80.0,
    "ELECTRICAL_FAULT": 70.0,
    "OVERLOAD_STOPPAGE": 60.0,
    "UNPLANNED_OTHER": 50.0,
    "MATERIAL_SHORTAGE": 95.0,
}

# Risk tier bounds on a 0-100 score: High from 70, Medium from 40, else Low.
TIER_BOUNDS = ((70.0, "High"), (40.0, "Medium"))
LOW_TIER = "Low"

# Recommended actions, tested against the score rounded to one place.
MONITOR_ACTION = "Monitor -- no action needed"
MACHINE_ACTIONS = (
    (80.0, "Schedule maintenance within 48 hours"),
    (50.0, "Add to next scheduled maintenance window"),
)
SUPPLIER_ACTIONS = (
    (70.0, "Identify alternate vendor for critical materials"),
    (40.0, "Renegotiate lead-time SLA / add buffer stock"),
)


def _threshold_chain(score: Column, rules: Sequence[tuple[float, str]], default: str) -> Column:
    expr = None
    for bound, label in rules:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def tier_for(score: Column, bounds: Sequence[tuple[float, str]] = TIER_BOUNDS) -> Column:
    """High / Medium / Low tier of a score; a NULL score is Low."""
    return _threshold_chain(score, bounds, LOW_TIER)


def action_for(score: Column, rules: Sequence[tuple[float, str]]) -> Column:
    """First action whose threshold the score reaches, else the monitor text."""
    return _threshold_chain(score, rules, MONITOR_ACTION)
