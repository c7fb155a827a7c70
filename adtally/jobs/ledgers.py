"""Append-only ledgers of processed files and rebuilt days.

A ledger is read from one or more Parquet locations (for example an
inherited snapshot plus the folder this deployment appends to) and written
only by appending. Jobs append their marks *after* their output is written,
so a crash in between re-processes work rather than losing it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.storage import list_paths, move_path, read_parquet_if_exists

FILE_LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("version", T.LongType()),
])
DAY_LEDGER_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("version", T.LongType()),
])


def read_ledger(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Union of the ledger rows at ``paths``; missing locations count as empty."""
    parts = [read_parquet_if_exists(spark, p, schema).select(*schema.fieldNames())
             for p in paths]
    return reduce(DataFrame.unionByName, parts)


def mark_files(spark: SparkSession, paths: Sequence[str], ledger_out: str,
               job: str, version: int) -> None:
    """Append ``(path, job, version)`` for each processed file."""
    rows = [(p, job, int(version)) for p in paths]
    if rows:
        (spark.createDataFrame(rows, FILE_LEDGER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(ledger_out))


def mark_days(spark: SparkSession, days: Sequence[str], ledger_out: str,
              job: str, version: int) -> None:
    """Append ``(dt, job, version)`` for each rebuilt day."""
    rows = [(d, job, int(version)) for d in days]
    if rows:
        (spark.createDataFrame(rows, DAY_LEDGER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(ledger_out))


@dataclass(frozen=True)
class PreparedMarks:
    """Marks of one round, written to a hidden folder of the ledger, where no reader sees them yet."""

    spark: SparkSession
    folder: str


def prepare_marks(rounds: DataFrame, ledger_out: str, job: str, version: int) -> str:
    """Writes the marks of all rounds (``path, round``) in one go, hidden; returns their folder.

    Round 1 gets ``version``, each later one the next number. ``mark_batch``
    shows the marks of one round, found in the subfolder ``round=N``.
    """
    folder = f"{ledger_out.rstrip('/')}/_marks-{uuid.uuid4().hex}"
    (rounds.select("path", F.lit(job).alias("job"), (F.col("round") + F.lit(version - 1).cast("long")).alias("version"),
                   "round")
     .repartition("round").write.partitionBy("round").parquet(folder))
    return folder


def mark_batch(files: DataFrame | PreparedMarks, ledger_out: str, job: str, version: int) -> None:
    """Append ``(path, job, version)`` for each ``path`` of a table; no path passes through the driver.

    Prepared marks hold job and version already. They only move into the
    ledger, which takes no Spark job.
    """
    if isinstance(files, PreparedMarks):
        for n, part in enumerate(list_paths(files.spark, f"{files.folder}/part-*")):
            move_path(files.spark, part, f"{ledger_out.rstrip('/')}/part-{version}-{n}-{uuid.uuid4().hex}.parquet")
        return
    (files.select("path", F.lit(job).alias("job"), F.lit(version).cast("long").alias("version"))
     .write.mode("append").parquet(ledger_out))


def next_version(ledger: DataFrame, run_time: _dt.datetime | None = None) -> int:
    """The run time in epoch seconds, or more if the ledger holds that version already."""
    last = ledger.agg(F.max("version")).first()[0] or 0
    return max(int((run_time or _dt.datetime.now(_dt.timezone.utc)).timestamp()), last + 1)


def lines_of_batch(bids: DataFrame, files: DataFrame) -> DataFrame:
    """Log lines whose ``src_file`` is a ``path`` of ``files``.

    The smallest and largest path reach the scan, which skips what landed before or after the batch.
    """
    first, last = files.agg(F.min("path"), F.max("path")).first()
    return (bids.where(F.col("src_file").between(first, last))
            .join(files.select(F.col("path").alias("src_file")), "src_file", "left_semi"))


def lines_of_files(spark: SparkSession, bids: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Log lines whose ``src_file`` is one of ``paths``.

    The smallest and largest path are also pushed to the scan, which then skips
    the row groups of files that landed before or after the batch.
    """
    files = spark.createDataFrame([(p,) for p in paths], "src_file string")
    if paths:
        bids = bids.where(F.col("src_file").between(min(paths), max(paths)))
    return bids.join(files, "src_file", "left_semi")
