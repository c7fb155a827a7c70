"""Adds newly landed bid-log files to the typed bid table, each file once.

A run first notes which files it takes, as *started* in the file ledger under
the run's version, then writes their lines, then marks them done. The table is
partitioned by day and, below that, by ``batch``, the version of the run that
added the lines. A run that stops halfway is completed by the next one: it
takes the same files under the same version, so its write replaces whatever
the stopped run left behind and no line is stored twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.jobs.ledgers import FILE_LEDGER_SCHEMA, lines_of_batch, mark_batch, next_version, read_ledger
from adtally.operators.bids import parse_bid_log
from adtally.operators.ledger import batch_stats, done_paths, new_files, started
from adtally.sources.tsv import read_bid_tsv

BID_TABLE_JOB = "bid_to_parquet"


@dataclass
class AddedBatch:
    """One batch of a run: its version, number of files, and hash buckets of its lines."""

    version: int
    files: int
    buckets: int


@dataclass
class AddedFiles:
    """What a run added: batches that an earlier run left unfinished, then the new files."""

    batches: list[AddedBatch] = field(default_factory=list)


def table_lines(bids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Gives a batch's lines out of a table that holds the lines of all files (``src_file``)."""
    return lambda files: lines_of_batch(bids, files)


def landed_lines(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Gives a batch's lines by opening its tab-separated files, and no others; unreadable ones are passed over.

    The batch's paths pass through the driver, as Spark's readers take a list.
    """
    return lambda files: read_bid_tsv(spark, [row.path for row in files.select("path").collect()])


def add_landed_bids(spark: SparkSession, manifest: DataFrame, lines: Callable[[DataFrame], DataFrame],
                    ledger_paths: Sequence[str], ledger_out: str, table: str, normal_gb: float,
                    run_time: _dt.datetime | None = None, job: str = BID_TABLE_JOB) -> AddedFiles:
    """Appends the lines of all files of ``manifest`` (``path, size``) that ``job`` has not marked done.

    ``lines`` turns a table of ``path`` into raw bid lines. The number of hash
    buckets follows from the batch's bytes (see ``batch_stats``). Without a new
    or unfinished file nothing is written. Runs must not overlap.
    """
    ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
    waiting = (ledger.where(F.col("job") == started(job))
               .join(done_paths(ledger, job), "path", "left_anti"))
    versions = sorted(row.version for row in waiting.select("version").distinct().collect())
    new = new_files(manifest, ledger, job).join(waiting.select("path"), "path", "left_anti")
    if not new.isEmpty():
        versions.append(next_version(ledger, run_time))
        mark_batch(new, ledger_out, started(job), versions[-1])

    result = AddedFiles()
    sizes = manifest.groupBy("path").agg(F.max("size").alias("size"))
    for version in versions:
        ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
        files = (ledger.where((F.col("job") == started(job)) & (F.col("version") == version)).select("path").distinct()
                 .join(done_paths(ledger, job), "path", "left_anti"))
        stats = batch_stats(files.join(sizes, "path", "left"), normal_gb).first()
        (parse_bid_log(lines(files), stats.buckets).withColumn("batch", F.lit(version)).hint("rebalance", F.col("dt"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "batch").parquet(table))
        mark_batch(files, ledger_out, job, version)
        result.batches.append(AddedBatch(version, stats.file_count, stats.buckets))
    return result
