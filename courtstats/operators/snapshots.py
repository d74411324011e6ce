"""Versioned tables as plain Parquet: one folder per version.

``<root>/snapshot_id=<n>/`` holds the whole table as of version ``n``.  A version
counts only once Spark's ``_SUCCESS`` marker exists, so a half-written folder
is never read.  Versions are immutable once complete; a replayed write of the
same version recomputes it from the newest complete version below it and so
produces the same rows.  Reading ``<root>`` as a whole gives a history table
partitioned by ``snapshot_id``, pruned by filters on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstats import storage


class UnknownVersionError(KeyError):
    """Raised when a requested table version was never written."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/snapshot_id={int(version)}"

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        out = []
        for name in storage.list_children(self.spark, self.root):
            if name.startswith("snapshot_id=") and storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def latest_version(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise UnknownVersionError(f"{self.root} has no versions")
        if not storage.exists(self.spark, f"{self.path(version)}/_SUCCESS"):
            raise UnknownVersionError(f"{self.root} has no version {version}")
        return self.spark.read.parquet(self.path(version))

    def drop(self, version: int) -> None:
        """Delete a version that this run stored.  Its marker goes first, so half a version is never read."""
        storage.remove_own(self.spark, f"{self.path(version)}/_SUCCESS")
        storage.remove_own(self.spark, self.path(version))

    def read_or_empty(self, version: int | None, schema: T.StructType) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.read(version)

    def history(self) -> DataFrame:
        """All complete versions with a ``snapshot_id`` bigint column, for pruned reads."""
        paths = [self.path(version) for version in self.versions()]
        if not paths:
            raise UnknownVersionError(f"{self.root} has no versions")
        rows = self.spark.read.option("basePath", self.root).parquet(*paths)
        return rows.withColumn("snapshot_id", F.col("snapshot_id").cast("bigint"))
