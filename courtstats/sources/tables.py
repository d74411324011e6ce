"""A table folder holds one Parquet file (or folder) per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtstats import storage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    pattern: str | None = None,
    **options: str,
) -> DataFrame:
    """The same table as a file stream.

    Each new file is read once, tracked by the query's checkpoint: those under
    ``root`` whose name matches ``pattern``, or without a pattern the table's
    own file, or the files in it when the table is a folder.  The
    schema is given or taken from the table, never inferred per file.
    """
    schema = schema or read_table(spark, root, name).schema
    path = table_path(root, name)
    if pattern is None and storage.is_folder(spark, path):
        root, pattern = path, "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern or f"{name}.parquet")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(root)
