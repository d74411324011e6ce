"""Player ids for landed rows that lack one, found by name.

A row without a player id is inserted anew by every extract that carries it.
Where its name belongs to one known player only, the id is filled in before the
extracts are curated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.functions.casts import lenient_integer
from courtstats.functions.text import name_normal_form
from courtstats.operators.mapping import apply_mapping
from courtstats.schemas import PROFILE_MAPPING, STATS_MAPPING

REPORT_COLUMNS = ["dataset", "extract_id", "name_form", "landed_rows", "candidates", "player_id"]


def recoverable_ids(totals_extract: DataFrame, profile_extract: DataFrame) -> DataFrame:
    """One row per dataset, extract and name of rows without a player id: ``REPORT_COLUMNS`` and ``player_name``.

    ``player_id`` is filled if exactly one id goes by the name in all extracts of both
    datasets, the rows are copies of one, and no other row of the extract has that id.
    Names match in any case, spacing or Unicode composition; a null name matches none.
    """
    typed = {
        "stats": apply_mapping(totals_extract, STATS_MAPPING, keep=["extract_id"]),
        "profiles": apply_mapping(profile_extract, PROFILE_MAPPING, keep=["extract_id"]),
    }
    known = [rows.where("player_id is not null").select("extract_id", "player_id", "player_name") for rows in typed.values()]
    names = known[0].unionByName(known[1]).select("player_name", "player_id").distinct()
    names = names.select(name_normal_form("player_name").alias("name_form"), "player_id").groupBy("name_form").agg(
        F.count_distinct("player_id").alias("candidates"), F.min("player_id").alias("found")
    )
    groups = None
    for (dataset, rows), taken in zip(typed.items(), known, strict=True):
        found = _without_id(rows).join(names, "name_form", "left")
        taken = taken.select("extract_id", F.col("player_id").alias("found"), F.lit(True).alias("taken")).distinct()
        sure = (F.col("candidates") == 1) & F.col("one_row") & F.col("taken").isNull()
        own = found.join(taken, ["extract_id", "found"], "left").select(
            F.lit(dataset).alias("dataset"), "extract_id", "name_form", "landed_rows",
            F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(sure, F.col("found")).alias("player_id"), "player_name",
        )
        groups = own if groups is None else groups.unionByName(own)
    return groups


def _without_id(typed: DataFrame) -> DataFrame:
    """Rows without a player id by extract and name, and whether they are all copies of one row."""
    row = F.struct(*[c for c in typed.columns if c not in ("extract_id", "player_id")])
    spelled = typed.where("player_id is null").groupBy("extract_id", "player_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("low"), F.max(row).alias("high")
    )
    # Spellings are few beside rows, so the normal form is made of them.
    return spelled.withColumn("name_form", name_normal_form("player_name")).groupBy("extract_id", "name_form").agg(
        F.sum("n").alias("landed_rows"),
        F.min("low").eqNullSafe(F.max("high")).alias("one_row"),
        F.min("player_name").alias("player_name"),
    )


def with_recovered_ids(landed: DataFrame, recovered: DataFrame, dataset: str) -> DataFrame:
    """The landed rows with recovered ids filled in.

    If rows of two names in one extract would get the same id, neither does: they
    would be conflicting rows of one player.
    """
    sure = recovered.where((F.col("dataset") == dataset) & F.col("player_id").isNotNull())
    sure = sure.groupBy("extract_id", "player_id").agg(F.count(F.lit(1)).alias("names"), F.min("player_name").alias("name"))
    sure = sure.where("names = 1").select(F.col("extract_id").alias("_extract"), F.col("name").alias("_name"), F.col("player_id").alias("_found"))
    missing = lenient_integer("PLAYER_ID", "bigint").isNull()
    filled = landed.where(missing).join(sure, (F.col("extract_id") == F.col("_extract")) & (F.col("PLAYER_NAME") == F.col("_name")), "left")
    filled = filled.withColumn("PLAYER_ID", F.coalesce(F.col("_found").cast("string"), "PLAYER_ID"))
    return landed.where(~missing).unionByName(filled.select(*landed.columns))


def still_without_id(landed: DataFrame) -> DataFrame:
    """The landed rows that have no player id."""
    return landed.where(lenient_integer("PLAYER_ID", "bigint").isNull())
