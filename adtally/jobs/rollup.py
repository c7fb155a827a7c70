"""Incremental deal rollups over bid-log files.

Three ways to consume the files the rollup has not processed yet:

* ``deal_rollup_job``: one batch of all pending files, appended as one gzip
  JSON-lines file named from the run time, then the files are marked done.
* ``rollup_catchup``: the backlog in rounds of a fixed number of files, summed up
  together; each round is appended and marked before the next one is.
* ``deal_totals_upsert``: each batch merged into a running totals table keyed
  by deal and banner, applied at most once even when a run is retried.

Only ``deal_rollup_job`` lists its batch's paths on the driver. Lines are read
and aggregated on the executors.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.jobs.ledgers import (
    FILE_LEDGER_SCHEMA,
    PreparedMarks,
    lines_of_batch,
    lines_of_files,
    mark_batch,
    mark_files,
    next_version,
    prepare_marks,
    read_ledger,
)
from adtally.operators.bids import ROLLUP_COLUMNS, deal_rollup, sum_rollups
from adtally.operators.ledger import ROLLUP_JOB, done_paths, new_files, number_rounds, pending_source_files
from adtally.sinks import RUN_PATH, append_json_batch, run_time_path
from adtally.storage import count_files, move_path, path_exists, read_parquet_if_exists, run_dir

ROLLUP_SCHEMA = T.StructType([
    T.StructField("thirdPartyDealId", T.StringType()),
    T.StructField("accumulatingPrice", T.DoubleType()),
    T.StructField("bannerId", T.IntegerType()),
    T.StructField("totalRequests", T.IntegerType()),
    T.StructField("totalResponses", T.IntegerType()),
])
ROUND_SCHEMA = T.StructType([T.StructField("round", T.IntegerType()), *ROLLUP_SCHEMA.fields])
APPLIED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("version", T.LongType()),
])
#: Outputs that a run was about to append: where, with how many files there before, and what they sum up.
BATCH_SCHEMA = T.StructType([
    T.StructField("output_path", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("files_before", T.IntegerType()),
])


@dataclass
class BatchResult:
    """What a run processed: the files, where it wrote and the ledger version."""

    paths: list[str]
    version: int
    outputs: list[str] = field(default_factory=list)


@dataclass
class MergedFiles:
    """How many files a run processed, the first ledger version it used, and where it wrote."""

    files: int
    version: int
    outputs: list[str] = field(default_factory=list)
    folder: str = ""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def pending_file_list(bids: DataFrame, ledger: DataFrame, job: str = ROLLUP_JOB) -> list[str]:
    """Sorted (byte order) ``src_file`` paths the job has not marked done."""
    rows = pending_source_files(bids, ledger, job).collect()
    return sorted((r["path"] for r in rows), key=lambda p: p.encode("utf-8"))


def new_file_list(manifest: DataFrame, ledger: DataFrame, job: str = ROLLUP_JOB) -> list[str]:
    """Sorted paths of a listing that the job has not marked done; no file is opened."""
    return sorted(r.path for r in new_files(manifest, ledger, job).select("path").collect())


def read_rollup_json(spark: SparkSession, path: str) -> DataFrame:
    """Read rollup JSON lines back with the rollup schema."""
    return spark.read.schema(ROLLUP_SCHEMA).json(path)


def written_batches(spark: SparkSession, output_root: str) -> DataFrame:
    """``output_path, version, files`` of the batches under ``output_root`` whose output exists."""
    batches = read_parquet_if_exists(spark, f"{output_root.rstrip('/')}/_batches", BATCH_SCHEMA)
    places = batches.select("output_path", "files_before").distinct().collect()
    found = {path: count_files(spark, f"{path}/part-*") for path in {p.output_path for p in places}}
    there = [(p.output_path, p.files_before) for p in places if found[p.output_path] > p.files_before]
    keys = spark.createDataFrame(there, "output_path string, files_before int")
    return batches.join(keys, ["output_path", "files_before"], "left_semi").drop("files_before")


def finish_batches(spark: SparkSession, output_root: str, ledger: DataFrame, ledger_out: str,
                   job: str = ROLLUP_JOB) -> int:
    """Marks files done that an earlier run wrote but stopped before marking; returns their number."""
    done = done_paths(ledger, job)
    held = (written_batches(spark, output_root).select("version", F.explode("files").alias("path"))
            .join(done, "path", "left_anti"))
    counts = {row.version: row["count"] for row in held.groupBy("version").count().collect()}
    for version in counts:
        mark_batch(held.where(F.col("version") == version), ledger_out, job, version)
    return sum(counts.values())


def deal_rollup_job(spark: SparkSession, bids: DataFrame, ledger_paths: Sequence[str],
                    ledger_out: str, output_root: str, run_time: _dt.datetime | None = None,
                    job: str = ROLLUP_JOB, manifest: DataFrame | None = None,
                    template: str = RUN_PATH) -> BatchResult:
    """Roll up every pending file, append one gzip JSON file, then mark the files done.

    Candidates are the files of ``manifest`` (``path, size``) or else all that the
    log has lines of. With no pending file nothing is written or marked.
    ``template`` names the output folder from the run time (see ``RUN_PATH``).

    The batch is noted under the output's ``_batches`` before the write. A run
    that follows one which stopped after its write so finds the output there,
    marks its files and does not append them again. The rollup is small
    (deals x banners), so it is written as a single file; ``repartition(1)``
    keeps the aggregation itself parallel. Runs must not overlap.
    """
    run_time = run_time or _now()
    version = int(run_time.timestamp())
    if finish_batches(spark, output_root, read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA), ledger_out, job):
        ledger_paths = [*dict.fromkeys([*ledger_paths, ledger_out])]
    ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
    if manifest is None:
        paths = pending_file_list(bids, ledger, job)
    else:
        paths = new_file_list(manifest, ledger, job)
    if not paths:
        return BatchResult([], version)
    out = run_time_path(output_root, run_time, "deal_rollup", template)
    (spark.createDataFrame([(out, version, paths, count_files(spark, f"{out}/part-*"))], BATCH_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{output_root.rstrip('/')}/_batches"))
    append_json_batch(deal_rollup(lines_of_files(spark, bids, paths)), output_root, "deal_rollup", run_time, template)
    mark_files(spark, paths, ledger_out, job, version)
    return BatchResult(paths, version, [out])


def _pending(bids: DataFrame | None, ledger: DataFrame, job: str, manifest: DataFrame | None) -> DataFrame:
    """``path`` of the files that ``job`` has not marked done, of ``manifest`` or else of the log's lines."""
    files = pending_source_files(bids, ledger, job) if manifest is None else new_files(manifest, ledger, job)
    return files.select("path").where(F.col("path").isNotNull())


def rollup_catchup(spark: SparkSession, bids: DataFrame | None, ledger_paths: Sequence[str],
                   ledger_out: str, output_root: str, round_size: int = 20,
                   run_time: _dt.datetime | None = None, job: str = ROLLUP_JOB,
                   manifest: DataFrame | None = None) -> MergedFiles:
    """Work through the backlog in rounds of at most ``round_size`` files.

    Candidates are the files of ``manifest`` (``path, size``) or else all that
    the log has lines of; ``bids`` may be None if none of them is pending.
    Pending paths are cut in order into consecutive rounds (1, 2, ...). The
    backlog is read once: one Spark job sums up the lines of every round and
    stages the sums by round, another one the marks. The rounds are then
    appended one after the other: ``round=N`` moves into place, then its files
    are marked done, and only then the next round follows; the run stops when
    no file is left. A round so costs a few renames, however long the backlog
    is. Renames must be cheap where ``output_root`` and ``ledger_out`` lie, as
    they are in HDFS and local file systems. Everything goes under a new folder of the run's own (``folder`` of the
    result), so a rerun after a crash, which starts again at round 1 with the
    files still pending, never overwrites rounds an earlier run committed.
    """
    ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
    files = number_rounds(_pending(bids, ledger, job, manifest), round_size, run_dir(spark, "rollup-files"))
    count, last = files.agg(F.count("*"), F.max("round")).first()
    # A ledger version and a folder of its own, also for a retry with the same run time.
    result = MergedFiles(count, next_version(ledger, run_time))
    if not count:
        return result
    run_root = result.folder = f"{output_root.rstrip('/')}/run={result.version}-{uuid.uuid4().hex[:8]}"
    staged = f"{run_root}/_staged"
    per_file = deal_rollup(lines_of_batch(bids, files), by=["src_file"])
    (sum_rollups(per_file.join(files.withColumnRenamed("path", "src_file"), "src_file"), by=["round"])
     .repartition("round").write.partitionBy("round").parquet(staged))
    marks = prepare_marks(files, ledger_out, job, result.version)
    for n in range(1, last + 1):
        out = f"{run_root}/round={n}"
        if path_exists(spark, f"{staged}/round={n}"):
            move_path(spark, f"{staged}/round={n}", out)
        else:  # none of the round's lines counts
            spark.createDataFrame([], ROLLUP_SCHEMA).write.parquet(out)
        mark_batch(PreparedMarks(spark, f"{marks}/round={n}"), ledger_out, job, result.version + n - 1)
        result.outputs.append(out)
    return result


def read_rounds(spark: SparkSession, run_root: str) -> DataFrame:
    """The rounds of one catch-up run (the ``folder`` of its result), with round numbers."""
    root = run_root.rstrip("/")
    return (spark.read.schema(ROUND_SCHEMA).option("basePath", root)
            .parquet(f"{root}/round=*")
            .select(*ROUND_SCHEMA.fieldNames()))


def current_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """The latest committed totals table (empty before the first batch)."""
    applied = read_parquet_if_exists(spark, f"{totals_root}/_applied", APPLIED_SCHEMA)
    latest = applied.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(f"{totals_root}/v={latest}")


def deal_totals_upsert(spark: SparkSession, bids: DataFrame | None, ledger_paths: Sequence[str],
                       ledger_out: str, totals_root: str,
                       run_time: _dt.datetime | None = None,
                       job: str = ROLLUP_JOB, manifest: DataFrame | None = None) -> MergedFiles:
    """Merge the pending files' rollup into the running totals, then mark the files.

    Candidates are chosen as in ``rollup_catchup``. Commit order: the merged
    totals are written to a new version folder, then the batch's paths are
    appended to ``_applied`` (the commit point, a single file), then the ledger
    is marked. A retry after a crash between the last two steps finds the paths
    already applied and only marks them, so no batch counts twice.
    """
    ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
    staged = run_dir(spark, "totals-files")
    _pending(bids, ledger, job, manifest).write.parquet(staged)
    files = spark.read.schema("path string").parquet(staged)
    applied_path = f"{totals_root}/_applied"
    applied = read_parquet_if_exists(spark, applied_path, APPLIED_SCHEMA)
    latest = applied.agg(F.max("version")).first()[0] or 0
    result = MergedFiles(files.count(), max(int((run_time or _now()).timestamp()), latest + 1))
    if not result.files:
        return result
    to_apply = files.join(applied, "path", "left_anti")
    if not to_apply.isEmpty():
        batch = deal_rollup(lines_of_batch(bids, to_apply))
        merged = sum_rollups(current_totals(spark, totals_root).unionByName(batch))
        out = f"{totals_root}/v={result.version}"
        merged.select(*ROLLUP_COLUMNS).write.mode("overwrite").parquet(out)
        (to_apply.select("path", F.lit(result.version).cast("long").alias("version"))
         .repartition(1).write.mode("append").parquet(applied_path))
        result.outputs.append(out)
    mark_batch(files, ledger_out, job, result.version)
    return result
