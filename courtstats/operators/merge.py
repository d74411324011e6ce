"""Upsert without a table format.

A MERGE that replaces matched rows whole, inserts new keys and keeps target-only
rows equals ``target ANTI JOIN source ON key`` plus ``source``, as long as the
source holds each non-null key once (checked upstream).  Key equality is not
null-safe, so a NULL key never matches and is inserted again on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace matched rows whole, insert new keys, keep the rest."""
    incoming_keys = source.select(key).where(F.col(key).isNotNull())
    return target.join(incoming_keys, key, "left_anti").select(*target.columns).unionByName(source)


def apply_in_order(increments: DataFrame, key: str, order: str, upto: int | None = None) -> DataFrame:
    """The table left by upserting each ``order`` group of ``increments`` in turn
    into an empty table, computed in one pass.

    Whole-row replacement means the last writer wins: each non-null key keeps its
    row from the greatest ``order`` value, and every NULL-key row stays.  The
    window is partitioned by key, and a key appears at most once per increment,
    so no task holds more rows than there are increments.  ``upto`` limits the
    result to increments with ``order <= upto`` (an earlier version).
    """
    inc = increments if upto is None else increments.where(F.col(order) <= upto)
    keyed = inc.where(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    latest = keyed.withColumn("_w", F.row_number().over(w)).where("_w = 1").drop("_w")
    return latest.unionByName(inc.where(F.col(key).isNull()))
