"""Min-max scaling and weighted 0-100 scores.

Scaling needs the bounds of every feature over all rows.  A window ``OVER ()``
would pull every row into one partition, so the bounds are computed as one
global aggregate (partial aggregates per partition, then a single row) and
joined back as a broadcast: the broadcast side is one row by construction.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.functions import round_half_away


def minmax_normalize(
    df: DataFrame,
    cols: Mapping[str, str],
    invert: Iterable[str] = (),
    within: str | None = None,
) -> DataFrame:
    """Add ``out = (x - min) / (max - min)`` for each ``x -> out`` in ``cols``.

    The result is NULL when x is NULL or the column is constant (max = min);
    for a name in ``invert`` it is 1 minus the scaled value.  Bounds skip NULLs, and are
    taken over all rows or, given ``within``, over those with the same value there.
    """
    flipped = set(invert)
    bounds = []
    for i, src in enumerate(cols):
        bounds.append(F.min(src).alias(f"__lo{i}"))
        bounds.append(F.max(src).alias(f"__hi{i}"))
    if within is None:
        out = df.crossJoin(F.broadcast(df.agg(*bounds)))
    else:
        out = df.join(df.groupBy(within).agg(*bounds), within)
    scaled = {}
    for i, (src, dst) in enumerate(cols.items()):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        value = F.when(hi == lo, F.lit(None).cast("double")).otherwise(
            (F.col(src).cast("double") - lo) / (hi - lo)
        )
        if src in flipped:
            value = F.lit(1.0) - value
        scaled[dst] = value
    return out.withColumns(scaled).drop(*[c for c in out.columns if c.startswith("__lo") or c.startswith("__hi")])


def weighted_sum(weights: Sequence[tuple[str, float]]) -> Column:
    """sum(weight x component), NULL components counting as 0, in the given order."""
    total = None
    for col, w in weights:
        term = F.lit(float(w)) * F.coalesce(F.col(col), F.lit(0.0))
        total = term if total is None else total + term
    return total


def weighted_score(weights: Sequence[tuple[str, float]], places: int = 1) -> Column:
    """100 x the weighted sum, rounded; weights are not rescaled."""
    return round_half_away(F.lit(100.0) * weighted_sum(weights), places)
