"""Work folders and small file-system operations.

Jobs that write intermediate or versioned tables put them under the folder the
session names in ``spark.checkpoint.dir`` - a shared location on a cluster - so
that lineage can be cut and any executor can read the result.  File-system
calls go through Hadoop's FileSystem API, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: The work folders named by this process; only what lies in them may be removed.
_own_folders: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only when none is configured and Spark runs in local mode is a private
    folder created and registered; on a cluster a missing setting is an error,
    because a machine-local folder is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="courtstats-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/courtstats/{label}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder inside a work folder of this process; any other path is refused."""
    if ".." in path.split("/") or not any(path.startswith(f"{own}/") for own in _own_folders):
        raise PermissionError(f"{path} was not made by this run")
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() or not dirs_only]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark reports file locations."""
    fs, p = _fs(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file into place, creating the parent folder; fails if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a completion marker), replacing any existing one."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it appears whole or, if ``path`` exists, not at all."""
    fs, part = _fs(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = fs.create(part)
    stream.write(text.encode())
    stream.close()
    rename(spark, part.toString(), path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
