"""Cleaning of player-profile text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstats.functions.casts import lenient_integer

# Two integers joined by '-', optional spaces around each and an optional '+'.
HEIGHT_TEXT = r"^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$"
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592
# Draft fields hold this exact word for players who were never drafted.
UNDRAFTED = "Undrafted"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def birthdate_from_text(col: Column | str) -> Column:
    """First 10 characters as a zero-padded ``yyyy-MM-dd`` date; otherwise NULL."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def draft_value(col: Column | str) -> Column:
    """Exactly "Undrafted" (case-sensitive) -> NULL, else the lenient integer."""
    c = _c(col)
    return F.when(c == F.lit(UNDRAFTED), F.lit(None).cast("int")).otherwise(lenient_integer(c))


def height_to_cm(col: Column | str) -> Column:
    """"feet-inches" -> (feet * 12 + inches) * 2.54 rounded half-up to 1 decimal."""
    c = _c(col)
    feet = F.regexp_extract(c, HEIGHT_TEXT, 1).try_cast("double")
    inches = F.regexp_extract(c, HEIGHT_TEXT, 2).try_cast("double")
    return F.when(c.rlike(HEIGHT_TEXT), F.round((feet * 12 + inches) * CM_PER_INCH, 1))


def weight_to_kg(col: Column | str) -> Column:
    """Whole pounds -> kilograms rounded to 1 decimal; NULL stays NULL."""
    return F.round(_c(col) * KG_PER_POUND, 1)
