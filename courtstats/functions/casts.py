"""Lenient text-to-number casts.

Raw extracts arrive as text written by a tabular writer that renders an integer
column holding gaps as floats ("215.0"), pads some values with spaces and uses
placeholders such as "n/a".  The curated tables want the old non-ANSI cast
behaviour - bad text becomes NULL, a fraction is dropped - while the session
keeps ANSI mode on.  ``try_cast`` alone is not enough: it rejects "215.0".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then an optional fraction that is discarded.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"

# Optional sign, digits with or without a point, and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_integer(col: Column | str, dtype: str = "int") -> Column:
    """Trimmed integer text with an optional sign and fraction -> ``dtype``; else NULL.

    "215", "215.0" and "215.7" give 215, "-3.7" gives -3, " 12 " gives 12;
    empty, "n/a", "1e2" and values out of range of ``dtype`` give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(F.trim(c.cast("string")), INTEGER_TEXT, 1).try_cast(dtype)


def lenient_double(col: Column | str) -> Column:
    """Trimmed decimal text -> double; anything else, such as "NaN" or "1.5d", gives NULL."""
    c = F.trim((F.col(col) if isinstance(col, str) else col).cast("string"))
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
