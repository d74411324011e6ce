"""Column -> Column expressions.  All are built-in Spark SQL functions so they stay
inside whole-stage code generation; the one exception is Unicode normalization,
which Spark SQL lacks and which runs as an Arrow-batched pandas UDF."""

from courtstats.functions.casts import lenient_double, lenient_integer
from courtstats.functions.rates import guarded_ratio, half_up
from courtstats.functions.profile import (
    birthdate_from_text,
    draft_value,
    height_to_cm,
    weight_to_kg,
)
from courtstats.functions.calendar import month_start, week_start
from courtstats.functions.text import name_normal_form

__all__ = [
    "lenient_double", "lenient_integer", "guarded_ratio", "half_up", "birthdate_from_text",
    "draft_value", "height_to_cm", "weight_to_kg", "month_start", "week_start",
    "name_normal_form",
]
