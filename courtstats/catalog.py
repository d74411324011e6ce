"""The curated tables in the session's catalogue, so that SQL finds them by name.

A name is declared once, with all columns, and answers queries from then on,
empty before anything is loaded.  Publishing points it at the folder of a
finished write, so queries never meet a half-written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstats import storage
from courtstats.operators.mapping import conform
from courtstats.schemas import PLAYER_METADATA_SCHEMA, PLAYER_STATS_SCHEMA

CURATED = {"player_stats": PLAYER_STATS_SCHEMA, "player_metadata": PLAYER_METADATA_SCHEMA}


def declare_tables(spark: SparkSession, database: str = "default") -> None:
    """Declare the curated tables, empty; names that exist already stay as they are."""
    for name, schema in CURATED.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            empty = storage.new_work_dir(spark, f"empty-{name}")
            spark.createDataFrame([], schema).write.parquet(empty)
            spark.catalog.createTable(f"{database}.{name}", path=empty, source="parquet", schema=schema)


def publish(rows: DataFrame, name: str, database: str = "default") -> None:
    """Write ``rows`` as the new contents of a declared table."""
    spark = rows.sparkSession
    path = storage.new_work_dir(spark, name)
    conform(rows, CURATED[name]).write.parquet(path)
    spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{name}")


def column_profile(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows, nulls and distinct values of every column of the curated tables, in one pass over each."""
    profiles = [_profile(spark.table(f"{database}.{name}"), name) for name in CURATED]
    return profiles[0].unionByName(profiles[1])


def _profile(table: DataFrame, name: str) -> DataFrame:
    def text(field: T.StructField) -> Column:
        value = F.col(field.name)
        return (value + 0.0 if field.dataType.typeName() == "double" else value).cast("string")  # -0.0 is 0.0

    cells = [F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema.fields]
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "value").count()
    counts = values.groupBy("column_name").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    declared = [(name, f.name, f.dataType.simpleString()) for f in table.schema.fields]
    columns = table.sparkSession.createDataFrame(declared, "table_name string, column_name string, data_type string")
    return columns.join(counts, "column_name", "left").fillna(0).select(
        "table_name", "column_name", "data_type", "rows", "nulls", "distinct_values"
    )
