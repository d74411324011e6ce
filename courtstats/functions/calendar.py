"""Calendar bucketing of game dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def month_start(col: Column | str) -> Column:
    """The first day of the date's calendar month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
