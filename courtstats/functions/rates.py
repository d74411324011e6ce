"""Guarded, half-up rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_up(value: Column | str, scale: int) -> Column:
    """Round half-up to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_c(value), scale)


def guarded_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half-up, NULL unless the divisor is > 0.

    The guard is ``> 0`` rather than ``!= 0``: a negative divisor (a dirty count)
    yields NULL instead of a negative rate.
    """
    num, den = _c(numerator), _c(denominator)
    return F.when(den > 0, F.round(num / den, scale))
