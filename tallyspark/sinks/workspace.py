"""Where jobs keep the tables they store.

Stored tables and staged copies go to the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can read it, and it survives the loss
of any one machine). The setting is read from the session; nothing here
chooses a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_directory(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return d.rstrip("/")


def run_directory(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_directory(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staged copies only)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
