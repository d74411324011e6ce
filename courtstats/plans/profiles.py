"""player_metadata: typed and cleaned player profiles, upserted extract by extract,
plus the attribute history of each player across extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtstats.functions.casts import lenient_integer
from courtstats.functions.profile import birthdate_from_text, draft_value, height_to_cm, weight_to_kg
from courtstats.operators.dedupe import fail_on_conflicts
from courtstats.operators.mapping import apply_mapping, resolve_columns
from courtstats.operators.merge import apply_in_order
from courtstats.operators.snapshots import SnapshotTable
from courtstats.plans.stats import ingestion_stamp, staged_extract_ids, write_staged, write_versions
from courtstats.schemas import PLAYER_METADATA_SCHEMA, PROFILE_MAPPING, RAW_PROFILE_COLUMNS
from courtstats.sources.csv_files import scan_csv

METADATA_COLUMNS = PLAYER_METADATA_SCHEMA.fieldNames()
# Profile attributes whose changes are tracked between extracts.
TRACKED_ATTRIBUTES = ["team_name", "position", "height", "weight", "country"]


def clean_profiles(typed: DataFrame, run_date=None) -> DataFrame:
    """Typed profile rows -> the 15 player_metadata columns."""
    return typed.select(
        *[c for c in typed.columns if c not in {n.lower() for n, _ in PROFILE_MAPPING}],
        "player_id",
        "player_name",
        "team_name",
        "position",
        "height",
        height_to_cm("height").alias("height_cm"),
        "weight",
        "country",
        birthdate_from_text("birthdate").alias("birthdate"),
        draft_value("draft_year").alias("draft_year"),
        draft_value("draft_number").alias("draft_number"),
        "from_year",
        "to_year",
        ingestion_stamp(run_date).alias("ingestion_date"),
        weight_to_kg("weight").alias("weight_kg"),
    )


def stage_profile_extracts(raw: DataFrame, run_date=None, extract_col: str = "extract_id") -> DataFrame:
    """Raw text profiles (one row per player per extract) -> cleaned rows per extract.

    Identical rows of one extract count once; two different rows for one
    non-null player_id in an extract fail the job.
    """
    typed = apply_mapping(raw, PROFILE_MAPPING, keep=[extract_col]).withColumn(
        extract_col, F.col(extract_col).cast("bigint")
    )
    keyed = typed.where(F.col("player_id").isNotNull()).repartition("player_id").distinct()
    keyed = fail_on_conflicts(keyed, [extract_col, "player_id"], "player_id")
    unkeyed = typed.where(F.col("player_id").isNull()).distinct()
    return clean_profiles(keyed.unionByName(unkeyed), run_date).select(extract_col, *METADATA_COLUMNS)


def final_metadata(staged: DataFrame, upto: int | None = None, extract_col: str = "extract_id") -> DataFrame:
    return apply_in_order(staged, "player_id", extract_col, upto).select(*METADATA_COLUMNS)


def metadata_table(spark: SparkSession, profile_extract: DataFrame, run_date=None) -> DataFrame:
    """Final player_metadata straight from landed extracts, no files written."""
    return final_metadata(stage_profile_extracts(profile_extract, run_date))


def run_metadata_curation(spark: SparkSession, profile_extract: DataFrame, root: str, run_date=None) -> SnapshotTable:
    """Stage all profile extracts under ``root`` and write one version per extract."""
    staged = write_staged(stage_profile_extracts(profile_extract, run_date), f"{root}/staged")
    table = SnapshotTable(spark, f"{root}/player_metadata")
    write_versions(staged, table, staged_extract_ids(spark, f"{root}/staged"))
    return table


def metadata_job(
    spark: SparkSession, warehouse: str, database: str, table: str, bucket: str, input_prefix: str, run_date=None
) -> SnapshotTable:
    """The profile job as deployed: header CSVs under ``bucket/input_prefix`` in
    ``extract_id=<n>`` folders -> ``warehouse/database/table``."""
    raw = scan_csv(spark, f"{bucket.rstrip('/')}/{input_prefix.strip('/')}", RAW_PROFILE_COLUMNS)
    raw = raw.withColumn("extract_id", F.regexp_extract("source_file", r"extract_id=([0-9]+)", 1).cast("bigint"))
    return run_metadata_curation(spark, raw, f"{warehouse.rstrip('/')}/{database}/{table}", run_date)


# --- history -----------------------------------------------------------------


def tracked_profile_rows(profile_extract: DataFrame, extract_col: str = "extract_id") -> DataFrame:
    """One row per (player, extract) with the tracked attributes as landed
    (weight as an integer); rows without a player id are dropped, identical rows
    count once, and different rows for one player in one extract fail."""
    cols = resolve_columns(profile_extract, RAW_PROFILE_COLUMNS)
    typed = profile_extract.select(
        F.col(extract_col).cast("bigint").alias(extract_col),
        lenient_integer(F.col(cols["PLAYER_ID"]), "bigint").alias("player_id"),
        *[F.col(cols[c]).alias(c.lower()) for c in RAW_PROFILE_COLUMNS if c not in ("PLAYER_ID", "WEIGHT")],
        lenient_integer(F.col(cols["WEIGHT"])).alias("weight"),
    ).where(F.col("player_id").isNotNull())
    distinct = fail_on_conflicts(typed.distinct(), [extract_col, "player_id"], "player_id")
    return distinct.select("player_id", extract_col, *TRACKED_ATTRIBUTES)


def _changed_from_previous(rows: DataFrame, extract_col: str) -> tuple[DataFrame, Window]:
    w = Window.partitionBy("player_id").orderBy(extract_col)
    prev = rows.select(
        "*", *[F.lag(a).over(w).alias(f"_prev_{a}") for a in TRACKED_ATTRIBUTES], F.lag(extract_col).over(w).alias("_prev_extract")
    )
    return prev, w


def profile_history(profile_extract: DataFrame, extract_col: str = "extract_id") -> DataFrame:
    """Versions of each player's tracked attributes (a type-2 history).

    A player's rows, ordered by extract, start a new version whenever any tracked
    attribute differs from the previous row (NULL equals NULL); an extract that
    lacks the player changes nothing.  The per-player window holds at most one
    row per extract.
    """
    rows = tracked_profile_rows(profile_extract, extract_col)
    prev, w = _changed_from_previous(rows, extract_col)
    changed = F.lit(False)
    for a in TRACKED_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    starts = prev.withColumn(
        "_starts", F.when(F.col("_prev_extract").isNull() | changed, 1).otherwise(0)
    ).withColumn("_version", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = starts.groupBy("player_id", "_version").agg(
        *[F.first(a).alias(a) for a in ["team_name", "position", "height", "weight", "country"]],
        F.min(extract_col).alias("valid_from_extract"),
        F.max(extract_col).alias("valid_to_extract"),
    )
    latest = Window.partitionBy("player_id")
    return versions.select(
        "player_id", "team_name", "position", "height", "weight", "country",
        "valid_from_extract", "valid_to_extract",
        (F.col("_version") == F.max("_version").over(latest)).alias("is_current"),
    )


def profile_changes(profile_extract: DataFrame, extract_col: str = "extract_id") -> DataFrame:
    """One row per (player, extract, attribute) whose value differs from the
    player's row in the greatest earlier extract; NULL equals NULL."""
    rows = tracked_profile_rows(profile_extract, extract_col)
    prev, _ = _changed_from_previous(rows, extract_col)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("attribute"),
                    F.col(f"_prev_{a}").cast("string").alias("old_value"),
                    F.col(a).cast("string").alias("new_value"),
                    F.col(a).eqNullSafe(F.col(f"_prev_{a}")).alias("_same"),
                )
                for a in TRACKED_ATTRIBUTES
            ]
        )
    ).alias("c")
    return (
        prev.where(F.col("_prev_extract").isNotNull())
        .select("player_id", F.col(extract_col).alias("extract_id"), cells)
        .where(~F.col("c._same"))
        .select("player_id", "extract_id", "c.attribute", "c.old_value", "c.new_value")
    )
