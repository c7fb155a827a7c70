"""File manifests: which raw files exist, and which of them are recent candidates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """A ``(path, size)`` manifest of the files under ``root``, read from the listing only.

    Uses the ``binaryFile`` source and selects paths and lengths only, so no
    file content is read; paths are spelled as in ``src_file``. ``glob`` filters file names (for example ``*.tsv.gz``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(F.col("_metadata.file_path").alias("path"), F.col("length").alias("size"))


def day_window(run_date: str, history_depth: int) -> list[str]:
    """``yyyyMMdd`` keys from ``run_date - history_depth`` days to ``run_date`` inclusive."""
    run = _dt.datetime.strptime(run_date, "%Y%m%d").date()
    return [(run - _dt.timedelta(days=d)).strftime("%Y%m%d")
            for d in range(history_depth, -1, -1)]


def list_recent_files(spark: SparkSession, root: str, run_date: str, history_depth: int,
                      partition_prefix: str = "dt=", suffix: str = "",
                      partitioned: bool = True) -> DataFrame:
    """A ``(path, size)`` manifest of files in the day folders of the history window.

    With ``partitioned`` only the folders ``root/<prefix><yyyyMMdd>`` of the
    window are listed (one glob, so older partitions are never touched);
    otherwise the whole of ``root`` is listed. ``suffix`` filters file names.
    An empty window gives an empty manifest.
    """
    glob = f"*{suffix}" if suffix else None
    if not partitioned:
        return list_files(spark, root, glob)
    days = ",".join(day_window(run_date, history_depth))
    pattern = f"{root.rstrip('/')}/{partition_prefix}{{{days}}}"
    if not path_exists_glob(spark, pattern):
        return spark.createDataFrame([], "path string, size bigint")
    return list_files(spark, pattern, glob)


def path_exists_glob(spark: SparkSession, pattern: str) -> bool:
    """Whether a Hadoop glob pattern matches at least one path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def recent_files(manifest: DataFrame, run_date: str, history_depth: int,
                 prefix: str = "", suffix: str = "") -> DataFrame:
    """Distinct candidate files of recent day partitions, with their largest size.

    Keeps paths that start with ``prefix``, end with ``suffix`` and contain a
    ``dt=yyyyMMdd`` segment whose day lies in the history window.
    """
    days = day_window(run_date, history_depth)
    day = F.regexp_extract("path", r"(?:^|/)dt=(\d{8})(?:/|$)", 1)
    return (manifest
            .where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix)
                   & day.isin(days))
            .groupBy("path").agg(F.max("size").alias("size")))
