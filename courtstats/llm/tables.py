"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.storage import new_work_dir


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later uses neither repeat the work nor depend on an executor that computed
    it.  The files stay there for as long as the result may be read.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most about ``per_label`` rows for each value of ``label``, the same ones on every run.

    Keys are dealt into ``per_label`` buckets by hash and each bucket gives the
    row whose second hash is smallest.  Only ``key`` and ``label`` are read to choose.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(per_label))
    pick = F.xxhash64(key, F.lit(1))
    chosen = rows.groupBy(F.col(label).alias("_label"), bucket.alias("_bucket")).agg(F.min(pick).alias("_pick"))
    same = (F.col("_label") == F.col(label)) & (F.col("_bucket") == bucket) & (F.col("_pick") == pick)
    return rows.join(F.broadcast(chosen), same, "left_semi")


def write_bytes(spark: SparkSession, name: str, data: bytes) -> str:
    """Write one file under ``spark.checkpoint.dir``, whatever store that is in, and return its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'file')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(data), 1 << 24):
        stream.write(data[start : start + (1 << 24)])
    stream.close()
    return path.toString()
