"""player_stats: typed, rated and ranked season totals, upserted extract by extract.

Each landed totals extract is typed column by column, made distinct, checked for
two different rows claiming one player, stamped, given per-game rates and ranked
*within the extract*.  The staged extracts are then applied in ascending
``extract_id``: a match replaces the whole row, a new key inserts, other rows
stay, and a NULL ``player_id`` inserts every time.

Version ``k`` of the table is the state after extracts ``1..k``.  Because whole
rows are replaced, version ``k`` is also "each key's row from its latest extract
up to ``k``, plus every NULL-key row", which lets all versions be written by one
distributed job instead of one job per extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats import storage
from courtstats.functions.rates import guarded_ratio
from courtstats.operators.dedupe import fail_on_conflicts
from courtstats.operators.mapping import apply_mapping
from courtstats.operators.merge import apply_in_order
from courtstats.operators.ranking import RankSpec, with_ranks
from courtstats.operators.snapshots import SnapshotTable
from courtstats.schemas import PER_GAME_RATES, PLAYER_STATS_SCHEMA, RATE_RANKS, RAW_TOTALS_COLUMNS, STATS_MAPPING
from courtstats.sources.csv_files import scan_csv

STATS_COLUMNS = PLAYER_STATS_SCHEMA.fieldNames()


def ingestion_stamp(run_date: dt.date | str | None) -> Column:
    """The run date as a date literal, or today's date when none is given."""
    return F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")


def stage_stats_extracts(
    raw: DataFrame, run_date=None, extract_col: str = "extract_id", ranks: bool = True, scope: Sequence[str] = ()
) -> DataFrame:
    """Raw text totals (one row per player per extract) -> curated rows per extract.

    Columns are matched by name ignoring case; a missing mapped column is an
    error.  Output: ``extract_col``, the columns of ``scope``, which belong to
    the key beside the player id, and the 81 player_stats columns; without
    ``ranks`` the eight rate ranks are NULL, which saves ranking where no one
    reads them.
    """
    typed = apply_mapping(raw, STATS_MAPPING, keep=[extract_col, *scope]).withColumn(
        extract_col, F.col(extract_col).cast("bigint")
    )
    # Keyed rows: one shuffle by player serves the dedupe, the conflict check and
    # the later last-writer-wins window (each needs a clustering containing
    # player_id); a player appears at most twice per extract.  Rows without a
    # player id never match anything, so they skip those steps and are made
    # distinct on their own, spread over all columns - a flood of them cannot
    # pile up in one task.
    keyed = typed.where(F.col("player_id").isNotNull()).repartition("player_id")
    keyed = fail_on_conflicts(keyed.distinct(), [extract_col, *scope, "player_id"], "player_id")
    unkeyed = typed.where(F.col("player_id").isNull()).distinct()
    distinct = keyed.unionByName(unkeyed)
    rated = distinct.select(
        "*",
        ingestion_stamp(run_date).alias("ingestion_date"),
        *[guarded_ratio(num, "gp", 1).alias(rate) for rate, num in PER_GAME_RATES],
        guarded_ratio("pts", "fga", 2).alias("pts_per_shot"),
    )
    specs = [RankSpec(rate, rank, descending) for rank, rate, descending in RATE_RANKS]
    if ranks:
        ranked = with_ranks(rated, specs, partition_by=[extract_col])
    else:
        ranked = rated.select("*", *[F.lit(None).cast("int").alias(s.out) for s in specs])
    return ranked.select(extract_col, *scope, *STATS_COLUMNS)


def final_stats(staged: DataFrame, upto: int | None = None, extract_col: str = "extract_id") -> DataFrame:
    """player_stats after applying the staged extracts (up to ``upto``) in order."""
    return apply_in_order(staged, "player_id", extract_col, upto).select(*STATS_COLUMNS)


def stats_table(
    spark: SparkSession, totals_extract: DataFrame, run_date=None, upto: int | None = None, ranks: bool = True
) -> DataFrame:
    """Final (or version ``upto``) player_stats straight from landed extracts."""
    return final_stats(stage_stats_extracts(totals_extract, run_date, ranks=ranks), upto)


# --- versioned writes -------------------------------------------------------


def write_staged(staged: DataFrame, path: str, extract_col: str = "extract_id") -> DataFrame:
    """Persist staged extracts partitioned by extract and read them back, cutting lineage."""
    staged.write.mode("errorifexists").partitionBy(extract_col).parquet(path)
    spark = staged.sparkSession
    return spark.read.parquet(path).withColumn(extract_col, F.col(extract_col).cast("bigint"))


def staged_extract_ids(spark: SparkSession, path: str, extract_col: str = "extract_id") -> list[int]:
    """Extract ids present in a staged folder, from its partition folders (no scan)."""
    prefix = f"{extract_col}="
    return sorted(int(n[len(prefix):]) for n in storage.list_children(spark, path) if n.startswith(prefix))


def write_versions(
    staged: DataFrame,
    table: SnapshotTable,
    ids: list[int],
    base: DataFrame | None = None,
    base_version: int | None = None,
    key: str = "player_id",
    extract_col: str = "extract_id",
) -> None:
    """Write versions ``ids`` of the table in one job.

    ``base`` is the stored version ``base_version`` the extracts apply to (none
    for an empty table).  A row of extract ``e`` is the stored row of its key in
    every version from ``e`` up to (not including) the next extract that carries
    the key; a NULL-key row stays in every later version.  Exploding rows over
    those versions yields exactly the rows of all versions, written partitioned
    by ``snapshot_id``.  Only the written versions' folders are replaced
    (dynamic partition overwrite), so a replay after a failure rewrites them
    whole; each is marked complete afterwards.
    """
    from courtstats.plans.versions import version_rows

    rows = staged
    if base is not None:
        rows = base.select(F.lit(base_version).cast("bigint").alias(extract_col), *staged.drop(extract_col).columns).unionByName(staged)
    exploded = version_rows(rows, ids, key, extract_col).drop(extract_col).withColumnRenamed("version", "snapshot_id")
    (
        exploded.repartition("snapshot_id", key, F.when(F.col(key).isNull(), F.xxhash64(*exploded.columns)))  # spread NULL keys
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(table.root)
    )
    for v in ids:
        storage.touch(table.spark, f"{table.path(v)}/_SUCCESS")


def apply_extracts(table: SnapshotTable, staged: DataFrame, ids: list[int], extract_col: str = "extract_id") -> None:
    """Write one version for each of the staged extracts ``ids``, on top of the
    newest stored version below them.  Versions already stored are replaced, so
    ``ids`` must hold every later extract as well."""
    base_version = table.latest_version(below=min(ids))
    base = table.read(base_version) if base_version is not None else None
    write_versions(staged, table, sorted(ids), base, base_version, extract_col=extract_col)


def run_stats_curation(spark: SparkSession, totals_extract: DataFrame, root: str, run_date=None) -> SnapshotTable:
    """Stage all extracts under ``root``, then write one table version per extract."""
    staged = write_staged(stage_stats_extracts(totals_extract, run_date), f"{root}/staged")
    table = SnapshotTable(spark, f"{root}/player_stats")
    write_versions(staged, table, staged_extract_ids(spark, f"{root}/staged"))
    return table


def stats_job(
    spark: SparkSession, warehouse: str, database: str, table: str, bucket: str, input_prefix: str, run_date=None
) -> SnapshotTable:
    """The stats job as deployed: read every header CSV under ``bucket/input_prefix``
    (extract folders named ``extract_id=<n>``) as text and curate into
    ``warehouse/database/table``."""
    raw = scan_csv(spark, f"{bucket.rstrip('/')}/{input_prefix.strip('/')}", RAW_TOTALS_COLUMNS)
    raw = raw.withColumn("extract_id", F.regexp_extract("source_file", r"extract_id=([0-9]+)", 1).cast("bigint"))
    return run_stats_curation(spark, raw, f"{warehouse.rstrip('/')}/{database}/{table}", run_date)
