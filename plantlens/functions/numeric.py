"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    Scaling first makes the tie test see the binary value (1.005 is just
    below 1.005 and rounds to 1.0), which is how SQL engines that round the
    stored double behave; ``F.round`` alone rounds the shortest decimal text.
    """
    if places == 0:
        return F.round(col, 0)
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sample_deviation(count: str, total: str, squares: str) -> Column:
    """Sample standard deviation from a count and whole-number sums; NULL below two values.

    The difference that doubles would lose digits in is taken exactly.
    """
    n, x, xx = (F.col(c).cast("decimal(19, 0)") for c in (count, total, squares))
    known = F.col(count).cast("double")
    return F.when(known > 1, F.sqrt((n * xx - x * x).cast("double") / (known * (known - 1))))
