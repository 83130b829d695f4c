"""Column helpers shared by the operators."""

from plantlens.functions.numeric import ratio, round_half_away, sample_deviation
from plantlens.functions.rules import (
    MACHINE_ACTIONS,
    MONITOR_ACTION,
    REASON_RATES_USD_PER_MIN,
    SUPPLIER_ACTIONS,
    action_for,
    tier_for,
)

__all__ = [
    "MACHINE_ACTIONS",
    "MONITOR_ACTION",
    "REASON_RATES_USD_PER_MIN",
    "SUPPLIER_ACTIONS",
    "action_for",
    "ratio",
    "round_half_away",
    "sample_deviation",
    "tier_for",
]
