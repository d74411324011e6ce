"""Exact ranks and top-k at scale.

``rank()`` over an unpartitioned window sends every row to one task.  Ranks
with gaps depend only on how many rows hold each value, so full ranks are
worked out on value counts:

1. all ranked columns are unpivoted and counted per (group, metric, value) -
   one distributed aggregation with map-side combining, however skewed;
2. per (group, metric) the running sum of counts over the ordered distinct
   values gives ``rank = 1 + rows ranked ahead``;
3. an ordinary equi-join on group, metric and value gives every row its ranks,
   for all ranked columns at once.

The first ranks of a group need no such table: a filter on ``rank()`` lets
Spark trim each group before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RankSpec:
    """Rank ``value`` into ``out``; highest first when ``descending``.

    NULL values are ranked too: by default last when descending and first when
    ascending (a player with no games ranks first for fewest turnovers).
    """

    value: str
    out: str
    descending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first


def _cells(specs: list[RankSpec]) -> Column:
    """One row per ranked column: its number and value."""
    pairs = [F.struct(F.lit(i).alias("_metric"), F.col(s.value).cast("double").alias("_value")) for i, s in enumerate(specs)]
    return F.inline(F.array(*pairs))


def rank_table(df: DataFrame, specs: list[RankSpec], partition_by: list[str] | None = None) -> DataFrame:
    """(partition columns..., ``_metric``, ``_value``, ``_rank``) for every distinct value."""
    parts = list(partition_by or [])
    counts = df.select(*parts, _cells(specs)).groupBy(*parts, "_metric", "_value").agg(F.count(F.lit(1)).alias("_n"))
    descending = F.col("_metric").isin([i for i, s in enumerate(specs) if s.descending])
    nulls_first = F.col("_metric").isin([i for i, s in enumerate(specs) if s.nulls_go_first])
    null_slot = F.when(F.col("_value").isNotNull(), 1).when(nulls_first, 0).otherwise(2)
    signed = F.when(descending, -F.col("_value")).otherwise(F.col("_value"))
    ahead = Window.partitionBy(*parts, "_metric").orderBy(null_slot, signed).rowsBetween(Window.unboundedPreceding, -1)
    rank = 1 + F.coalesce(F.sum("_n").over(ahead), F.lit(0))
    return counts.select(*parts, "_metric", "_value", rank.cast("int").alias("_rank"))


def with_ranks(df: DataFrame, specs: list[RankSpec], partition_by: list[str] | None = None) -> DataFrame:
    """``df`` with one int rank column per spec, ranked within ``partition_by``
    groups (the whole frame when empty), with gaps (1, 1, 3).

    Rows whose group columns are NULL form a group of their own.  The rows are
    written once to the checkpoint folder, since counting and joining read them.
    """
    if not specs:
        return df
    parts = list(partition_by or [])
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    table = rank_table(rows, specs, parts).withColumnsRenamed({c: f"_of{c}" for c in [*parts, "_metric", "_value"]})
    same = F.lit(True)
    for c in [*parts, "_metric", "_value"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_of{c}"))
    found = rows.select("_row", *parts, _cells(specs)).join(table, same)
    ranks = found.groupBy("_row").agg(*[F.max(F.when(F.col("_metric") == i, F.col("_rank"))).alias(s.out) for i, s in enumerate(specs)])
    return rows.join(ranks, "_row").select(*[rows[c] for c in df.columns], *[ranks[s.out] for s in specs])


def top_k_with_ties(
    df: DataFrame, value: str, k: int, out: str = "rank", partition_by: list[str] | None = None, descending: bool = True
) -> DataFrame:
    """Rows whose rank (with gaps) within their group is at most ``k``; all ties
    are kept.  NULL values are never selected."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = F.rank().over(Window.partitionBy(*(partition_by or [])).orderBy(order))
    return df.where(F.col(value).isNotNull()).withColumn(out, ranked).where(F.col(out) <= k)


def rows_at_best(df: DataFrame, value: str, partition_by: list[str] | None = None, highest: bool = True) -> DataFrame:
    """All rows equal to the group's maximum (or minimum) non-null ``value``;
    ties are kept, and a group whose values are all NULL gives no rows."""
    return top_k_with_ties(df, value, 1, "_best_rank", partition_by, highest).drop("_best_rank")


def top_k(df: DataFrame, value: str, k: int, tiebreak: list[str], ascending: bool = False) -> DataFrame:
    """The first ``k`` rows by ``value`` (NULLs dropped), ties broken by ``tiebreak``
    ascending, with a 1-based ``position``.  Planned as a per-partition top-k
    followed by one merge of at most k rows per partition."""
    order = [F.col(value).asc() if ascending else F.col(value).desc()] + [F.col(c).asc() for c in tiebreak]
    best = df.where(F.col(value).isNotNull()).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("position", F.row_number().over(w).cast("int"))
