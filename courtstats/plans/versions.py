"""Reads and comparisons across versions of the curated player_stats table.

Version ``k`` is the table after extracts ``1..k``.  Stored versions are read
from their snapshot folders; comparisons over every version are computed from
the staged extracts directly, where each staged row is the stored row of its
key from its own extract until the next extract that carries the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstats.operators.snapshots import SnapshotTable
from courtstats.schemas import STATS_MAPPING

TYPED_COLUMNS = [name.lower() for name, _ in STATS_MAPPING]


def extract_ids(staged: DataFrame, extract_col: str = "extract_id") -> list[int]:
    """The extract ids present (a handful of values, not data rows)."""
    return sorted(r[0] for r in staged.select(extract_col).distinct().collect())


def version_rows(staged: DataFrame, ids: list[int], key: str = "player_id", extract_col: str = "extract_id") -> DataFrame:
    """Every row of every version, with a ``version`` column - the content of the
    snapshot history, derived in one pass.  The per-key window runs on non-null
    keys only and holds at most one row per extract."""
    w = Window.partitionBy(key).orderBy(extract_col)
    keyed = staged.where(F.col(key).isNotNull()).withColumn("_next", F.lead(extract_col).over(w))
    # A NULL-key row is never replaced: it stays in every later version.
    unkeyed = staged.where(F.col(key).isNull()).withColumn("_next", F.lit(None).cast("bigint"))
    all_ids = F.array(*[F.lit(int(i)).cast("bigint") for i in ids])
    versions = F.filter(all_ids, lambda v: (v >= F.col(extract_col)) & (F.col("_next").isNull() | (v < F.col("_next"))))
    rows = keyed.unionByName(unkeyed)
    return rows.select("*", F.explode(versions).alias("version")).drop("_next")


def _following_version(ids: list[int], version):
    """Column: the version that follows ``version`` in ``ids`` (NULL after the last)."""
    if len(ids) < 2:
        return F.lit(None).cast("bigint")
    pairs = F.create_map(*[x for a, b in zip(ids[:-1], ids[1:]) for x in (F.lit(a), F.lit(b).cast("bigint"))])
    return F.element_at(pairs, version)


def snapshot_diff(table: SnapshotTable, old: int, new: int) -> DataFrame:
    """Points of each player in two stored versions (keys in only one drop out)."""
    o = table.read(old).where(F.col("player_id").isNotNull()).select(
        "player_id", "player_name", F.col("pts").alias("pts_old")
    )
    n = table.read(new).where(F.col("player_id").isNotNull()).select("player_id", F.col("pts").alias("pts_new"))
    return o.join(n, "player_id").select(
        "player_id", "player_name", "pts_old", "pts_new", (F.col("pts_new") - F.col("pts_old")).alias("new_pts_scored")
    )


def player_lookup(table: SnapshotTable, name: str, version: int | None = None) -> DataFrame:
    """A named player's points in one stored version (exact name match)."""
    return table.read(version).where(F.col("player_name") == F.lit(name)).select("player_id", "player_name", "pts")


def rank_movement(staged: DataFrame, ids: list[int]) -> DataFrame:
    """Per version after the first, how each player's stored points-per-game rank moved."""
    rows = version_rows(staged, ids).where(F.col("player_id").isNotNull() & F.col("pts_per_game_rank").isNotNull())
    new = rows.select("player_id", F.col("version").alias("extract_id"), F.col("pts_per_game_rank").alias("new_rank"))
    old = rows.select(
        "player_id",
        _following_version(ids, F.col("version")).alias("extract_id"),
        F.col("pts_per_game_rank").alias("old_rank"),
    ).where(F.col("extract_id").isNotNull())
    return old.join(new, ["player_id", "extract_id"]).select(
        "player_id", "extract_id", "old_rank", "new_rank", (F.col("old_rank") - F.col("new_rank")).alias("rank_change")
    )


def merge_outcomes(staged: DataFrame, ids: list[int]) -> DataFrame:
    """Per applied extract: incoming, inserted, changed, unchanged and retained
    rows and the size of the resulting version - what a merge that skips
    unchanged rows would do."""
    versions = version_rows(staged, ids)
    sizes = versions.groupBy(F.col("version").alias("extract_id")).agg(F.count(F.lit(1)).alias("rows_after"))
    # Version k-1 seen from extract k: each row relabelled with the following version.
    prev = versions.select(_following_version(ids, F.col("version")).alias("extract_id"), *TYPED_COLUMNS).where(
        F.col("extract_id").isNotNull()
    )
    prev_sizes = prev.groupBy("extract_id").agg(F.count(F.lit(1)).alias("_prev_rows"))
    inc = staged.select("extract_id", *TYPED_COLUMNS)
    incoming = inc.groupBy("extract_id").agg(F.count(F.lit(1)).alias("incoming"))
    p = prev.where(F.col("player_id").isNotNull()).select([F.col(c).alias(f"p_{c}") for c in ["extract_id"] + TYPED_COLUMNS])
    matched = inc.where(F.col("player_id").isNotNull()).join(
        p, (F.col("extract_id") == F.col("p_extract_id")) & (F.col("player_id") == F.col("p_player_id"))
    )
    same = F.lit(True)
    for c in TYPED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    match_counts = matched.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("_matched"), F.count(F.when(same, 1)).alias("unchanged")
    )
    out = incoming.join(sizes, "extract_id").join(prev_sizes, "extract_id", "left").join(match_counts, "extract_id", "left")
    m = F.coalesce(F.col("_matched"), F.lit(0))
    u = F.coalesce(F.col("unchanged"), F.lit(0))
    return out.select(
        F.col("extract_id").cast("bigint"),
        F.col("incoming").cast("bigint"),
        (F.col("incoming") - m).cast("bigint").alias("inserted"),
        (m - u).cast("bigint").alias("changed"),
        u.cast("bigint").alias("unchanged"),
        (F.coalesce(F.col("_prev_rows"), F.lit(0)) - m).cast("bigint").alias("retained"),
        F.col("rows_after").cast("bigint"),
    )


def expire_versions(table: SnapshotTable, landed: DataFrame, report: str) -> DataFrame:
    """Delete every stored version but the last of each calendar month; all versions, with ``kept``.

    ``landed`` (``version, landed_at``) dates them.  The newest version is the last
    of its month, so the current table stays.  What goes is written to ``report``
    before anything is deleted.
    """
    sizes = table.history().groupBy(F.col("snapshot_id").alias("version")).agg(F.count(F.lit(1)).alias("table_rows"))
    month = Window.partitionBy(F.trunc("landed_at", "month"))
    dated = sizes.join(landed, "version").withColumn("kept", F.col("version") == F.max("version").over(month))
    dated.select("version", "landed_at", "table_rows", "kept").write.parquet(report)
    done = table.spark.read.parquet(report)
    for row in done.where(~F.col("kept")).select("version").collect():
        table.drop(row["version"])
    return done
