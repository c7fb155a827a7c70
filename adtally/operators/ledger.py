"""Ledger operators: which files and days still need work.

A *file ledger* has ``path, job, version`` rows, one per file a job marked
done (a path may be marked more than once). A *day ledger* has ``dt, job,
version`` rows recording when a job (re)built a day. Both are small compared
with the logs; they grow with files and days, not with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import path_day_key
from adtally.sources.files import day_window

ROLLUP_JOB = "deal_rollup"
UPSTREAM_JOB = "request_funnel"
EXPLOSION_JOB = "deal_explosion"


def started(job: str) -> str:
    """The ledger's job name for files that a run of ``job`` took up, whether or not it finished."""
    return f"{job}:started"


def done_paths(ledger: DataFrame, job: str) -> DataFrame:
    """Distinct paths the job has marked done."""
    return ledger.where(F.col("job") == job).select("path").distinct()


def new_files(manifest: DataFrame, ledger: DataFrame, job: str = ROLLUP_JOB) -> DataFrame:
    """Manifest files the job has not marked done, deduplicated, with the largest size."""
    files = manifest.groupBy("path").agg(F.max("size").alias("size"))
    return files.join(done_paths(ledger, job), "path", "left_anti")


def pending_source_files(bids: DataFrame, ledger: DataFrame, job: str = ROLLUP_JOB) -> DataFrame:
    """Distinct ``src_file`` values of a log that the job has not marked done."""
    files = bids.select(F.col("src_file").alias("path")).distinct()
    return files.join(done_paths(ledger, job), "path", "left_anti")


def number_rounds(files: DataFrame, size: int, folder: str) -> DataFrame:
    """``path, round``: the paths in order, ``size`` of them to each round, from round 1 on.

    Paths are sorted in ranges, and numbered by their place in the range and the
    sizes of the ranges before it, so no task sorts them all. Stored in the new ``folder``.
    """
    (files.select("path").repartitionByRange("path").withColumn("part", F.spark_partition_id())
     .write.parquet(f"{folder}/parts"))
    parts = files.sparkSession.read.parquet(f"{folder}/parts")
    # One row per range.
    before = parts.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("path")) - 1
    (parts.withColumn("place", place).join(before, "part")
     .select("path", (F.floor((F.col("place") + F.col("before")) / size) + 1).cast("int").alias("round"))
     .write.parquet(f"{folder}/rounds"))
    return files.sparkSession.read.schema("path string, round int").parquet(f"{folder}/rounds")


def batch_stats(files: DataFrame, normal_gb: float, base_buckets: int = 200) -> DataFrame:
    """File count, bytes, GiB and the hash-bucket count a batch calls for.

    ``base_buckets`` up to ``normal_gb``; above it, ``int(gib / (normal_gb / base))``.
    """
    gib = F.col("total_bytes") / F.lit(float(1 << 30))
    buckets = F.when(F.col("gib") <= normal_gb, F.lit(base_buckets)).otherwise(
        F.floor(F.col("gib") / F.lit(normal_gb / base_buckets)))
    return (files.agg(F.count(F.lit(1)).alias("file_count"),
                      F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"))
            .withColumn("gib", gib)
            .withColumn("buckets", buckets.cast("int")))


def files_pending_by_day(bids: DataFrame, ledger: DataFrame, job: str = ROLLUP_JOB) -> DataFrame:
    """Per file day: files seen in the log, files the job has done, files pending."""
    files = bids.select(F.col("src_file").alias("path")).distinct()
    done = done_paths(ledger, job).withColumn("done", F.lit(True))
    return (files.join(done, "path", "left")
            .select(path_day_key("path").alias("file_day"),
                    F.coalesce(F.col("done"), F.lit(False)).alias("done"))
            .groupBy("file_day")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if("done").alias("done"))
            .withColumn("pending", F.col("files") - F.col("done")))


def stale_ledger_entries(ledger: DataFrame, bids: DataFrame) -> DataFrame:
    """Ledger (path, job) entries whose path no longer appears in the log."""
    present = bids.select(F.col("src_file").alias("path")).distinct()
    return (ledger.join(present, "path", "left_anti")
            .groupBy("path", "job")
            .agg(F.count(F.lit(1)).alias("marks"), F.max("version").alias("last_version")))


def dirty_dates(day_ledger: DataFrame, run_date: str, history_depth: int,
                job: str = EXPLOSION_JOB, upstream_job: str = UPSTREAM_JOB) -> DataFrame:
    """Days in the window whose upstream version is newer than the job's own (or it has none)."""
    days = day_window(run_date, history_depth)
    v = F.col("version")
    return (day_ledger.where(F.col("dt").isin(days) & F.col("job").isin(job, upstream_job))
            .groupBy("dt")
            .agg(F.max(F.when(F.col("job") == upstream_job, v)).alias("upstream_version"),
                 F.max(F.when(F.col("job") == job, v)).alias("own_version"))
            .where(F.col("upstream_version").isNotNull()
                   & (F.col("own_version").isNull()
                      | (F.col("own_version") < F.col("upstream_version")))))


def duplicate_batches(batches: DataFrame, bids: DataFrame) -> DataFrame:
    """Rollup outputs that hold files which an earlier output holds too, so that their lines count twice.

    ``batches`` lists the outputs that exist: ``output_path, version, files``.
    Of outputs with one version, the first by path is the earlier one. Per later
    output: its ``files``, the ``repeated_files`` among them, ``first_version``,
    the earliest version that holds one of these, and ``lines_counted_twice``.
    """
    held = (batches.select("output_path", "version", F.explode(F.array_distinct("files")).alias("path"))
            .where(F.col("path").isNotNull()))
    first = F.min(F.struct("version", "output_path")).over(Window.partitionBy("path"))
    lines = bids.groupBy(F.col("src_file").alias("path")).agg(F.count(F.lit(1)).alias("lines"))
    repeated = F.struct("version", "output_path") > F.col("first")
    return (held.withColumn("first", first).join(lines, "path", "left")
            .groupBy("output_path", "version")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(repeated).alias("repeated_files"),
                 F.min(F.when(repeated, F.col("first.version"))).alias("first_version"),
                 F.coalesce(F.sum(F.when(repeated, F.col("lines"))), F.lit(0)).alias("lines_counted_twice"))
            .where(F.col("repeated_files") > 0))


def landing_differences(announced: DataFrame, listed: DataFrame, bids: DataFrame,
                        prefix: str = "", suffix: str = "") -> DataFrame:
    """Files that only notifications or only the listing know, or whose sizes differ.

    ``announced`` and ``listed`` have ``path, size``; a path announced more than
    once counts with its largest size. ``lines`` is how many log lines came from
    the file. An announcement without a size agrees with any.
    """
    def sizes(files: DataFrame, name: str) -> DataFrame:
        return (files.where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
                .groupBy("path").agg(F.max("size").alias(name), F.lit(True).alias(f"is_{name}")))

    finding = (F.when(F.col("is_announced_size").isNull(), "not_announced")
               .when(F.col("is_listed_size").isNull(), "not_listed")
               .when(F.col("announced_size") != F.col("listed_size"), "size_differs"))
    lines = bids.groupBy(F.col("src_file").alias("path")).agg(F.count(F.lit(1)).alias("lines"))
    return (sizes(announced, "announced_size").join(sizes(listed, "listed_size"), "path", "full")
            .withColumn("finding", finding).where(F.col("finding").isNotNull())
            .join(lines, "path", "left")
            .select("path", "finding", "announced_size", "listed_size",
                    F.coalesce("lines", F.lit(0)).alias("lines")))
