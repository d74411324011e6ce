"""Typing of raw text columns by a mapping list, matched by name ignoring case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.functions.casts import lenient_double, lenient_integer

_INTEGERS = {"int", "bigint", "smallint", "tinyint"}


def typed_value(col: Column, dtype: str) -> Column:
    """One raw text value typed leniently: integers by the integer-text rule,
    doubles by decimal parsing, strings unchanged."""
    if dtype in _INTEGERS:
        return lenient_integer(col, dtype)
    if dtype == "double":
        return lenient_double(col)
    if dtype == "string":
        return col.cast("string")
    return col.try_cast(dtype)


def resolve_columns(df: DataFrame, names: list[str]) -> dict[str, str]:
    """Map each wanted name to the frame's column of that name, ignoring case.

    A wanted column the frame lacks is an error naming it.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks mapped column(s): {', '.join(missing)}")
    return {n: by_lower[n.lower()] for n in names}


def apply_mapping(
    df: DataFrame, mapping: list[tuple[str, str]], keep: list[str] | None = None, lower: bool = True
) -> DataFrame:
    """Select, type and rename the mapped columns in one projection.

    Columns not in the mapping are dropped, except those named in ``keep``
    (carried through unchanged, e.g. extract metadata).  Output names are the
    mapped names in lower case unless ``lower`` is False.
    """
    actual = resolve_columns(df, [name for name, _ in mapping])
    kept = [F.col(k) for k in (keep or [])]
    typed = [
        typed_value(F.col(actual[name]), dtype).alias(name.lower() if lower else name)
        for name, dtype in mapping
    ]
    return df.select(*kept, *typed)


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order and types, matched by name ignoring case."""
    actual = resolve_columns(df, schema.fieldNames())
    return df.select(*[F.col(actual[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])
