"""Where jobs keep their outputs, ledgers and checkpoints.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (read from the session), so every executor and a
restarted driver see the same files. A local session without that setting
gets a fresh folder of its own; a cluster session without it is an error,
because a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one in local mode."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a Hadoop glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def count_files(spark: SparkSession, pattern: str) -> int:
    """How many paths match a Hadoop glob pattern."""
    return len(list_paths(spark, pattern))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file or folder that this run wrote; ``target`` must be new and in the same file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(target)) or not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def read_parquet_if_exists(spark: SparkSession, path: str,
                           schema: T.StructType) -> DataFrame:
    """A Parquet folder read with ``schema``, or an empty frame when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


RUN_DATABASE = "adtally_runs"


def run_database(spark: SparkSession, name: str = RUN_DATABASE) -> str:
    """A catalog database stored under the shared folder, for tables that runs create."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_dir(spark)}/{name}.db'")
    return name
