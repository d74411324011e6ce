"""Current versions of repeatedly delivered rows, and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts, on average.
TASK_ROWS = 250_000


def in_bounded_tasks(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the rows of a key in one task.

    The number of tasks grows with the rows, so that the memory of each does not.
    """
    tasks = -(-df.count() // TASK_ROWS)
    if tasks > 1:
        df = df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
    return df


def latest_rows(
    df: DataFrame, keys: list[str], order_by: str | list[str], together: list[str] | None = None
) -> DataFrame:
    """Per key, the row with the greatest ``order_by``; identical copies collapse.

    One shuffle on the full key, so no single hot value of a key part (such as a
    team pseudo-player) lands in one task.  ``together`` names key parts without hot
    values to shuffle on instead: grouping the result by them takes no other shuffle
    or sort.  Ties on ``order_by`` must be exact copies for the result to be
    deterministic.
    """
    first = together or keys
    df = in_bounded_tasks(df, first)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*first, *[k for k in keys if k not in first]).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def fail_on_conflicts(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass rows through, failing the job if two rows share a non-null key.

    Meant for rows already made distinct: any remaining repeat of a key means two
    different rows claim it.  The check is part of the plan (no extra job); the
    window shares the shuffle of the keys with later per-key work.
    """
    w = Window.partitionBy(*keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    bad = not_null & (F.col("_key_rows") > 1)
    msg = F.concat(
        F.lit(f"conflicting rows for one {what} key: "),
        F.concat_ws(",", *[F.col(k).cast("string") for k in keys]),
    )
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(w))
    return counted.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True))).drop("_key_rows")
