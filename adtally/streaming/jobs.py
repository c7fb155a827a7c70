"""Structured Streaming jobs: the incremental jobs as file streams with checkpoints.

Every job runs with ``trigger(availableNow=True)``: it consumes the files
present when it starts, in one or more micro-batches, and stops. The
checkpoint records which files were read, so a restart neither skips nor
repeats a file. No job uses a watermark: late lines still count with the file
they arrive in.

Outputs written from ``foreachBatch`` go to a folder named after the batch id
and are overwritten on replay, which makes a replayed batch replace its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.jobs.hourly import COUNT_SCHEMA
from adtally.jobs.rollup import ROLLUP_SCHEMA
from adtally.operators.adlogs import REQUESTS, LogLayout, hourly_counts, parse_ad_log
from adtally.operators.bids import ROLLUP_COLUMNS, deal_rollup, sum_rollups
from adtally.operators.privacy import request_ids
from adtally.sources.notifications import notifications_to_manifest
from adtally.sources.privacy import REQUEST_COLUMNS, name_request_cells
from adtally.storage import list_paths, read_parquet_if_exists
from adtally.streaming.sources import bid_tsv_stream


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_until_done(query) -> None:
    """Block until an available-now query has consumed its input, re-raising failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# ------------------------------------------------------------- deal rollup

def deal_rollup_stream(lines: DataFrame, out_root: str, checkpoint: str):
    """Roll up each micro-batch of bid files and write it under its batch id."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (deal_rollup(batch).write.mode("overwrite")
         .parquet(_batch_dir(out_root, batch_id)))

    return (lines.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def incremental_deal_rollup(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                            file_glob: str | None = "*.tsv*",
                            max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Roll up the bid files that landed since the last run, then stop.

    Reads new TSV files under ``landing`` (gzip included) in micro-batches of at
    most ``max_files_per_trigger`` files, so a large backlog is worked off in
    bounded batches; writes one rollup per batch under its batch id and returns
    all batches summed per deal and banner.
    """
    lines = bid_tsv_stream(spark, landing, file_glob, max_files_per_trigger)
    run_until_done(deal_rollup_stream(lines, out_root, checkpoint))
    return read_stream_rollup(spark, out_root)


def read_stream_rollup(spark: SparkSession, out_root: str) -> DataFrame:
    """The batch outputs summed per deal and banner."""
    schema = T.StructType([*ROLLUP_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return sum_rollups(read_parquet_if_exists(spark, out_root, schema)).select(*ROLLUP_COLUMNS)


# ---------------------------------------------------------- hourly counts

def hourly_counts_stream(lines: DataFrame, out_root: str, checkpoint: str,
                         layout: LogLayout = REQUESTS):
    """Keep hourly counts current: each batch writes the groups it changed.

    The running counts live in the streaming state store (in the checkpoint);
    ``update`` mode emits every changed group with its new total, written under
    the batch id. The current value of a group is the one from its latest batch.
    """
    counts = hourly_counts(parse_ad_log(lines, layout))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out_root, batch_id))

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newest_batch(spark: SparkSession, root: str) -> int:
    """The highest batch id with a complete output under ``root``; -1 if there is none."""
    done = [int(path.rsplit("/", 2)[1].removeprefix("batch_id=")) for path in list_paths(spark, f"{root}/batch_id=*/_SUCCESS")]
    return max(done, default=-1)


def read_current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Each group's count from the latest batch that updated it: the last snapshot and the updates since."""
    root = out_root.rstrip("/")
    schema = T.StructType([*COUNT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    snapshot = _newest_batch(spark, f"{root}/_snapshots")
    # Only the folders of later batches are listed and read.
    later = [path for path in list_paths(spark, f"{root}/batch_id=*") if int(path.rsplit("=", 1)[1]) > snapshot]
    counts = spark.createDataFrame([], schema)
    if later:
        counts = spark.read.schema(schema).option("basePath", root).parquet(*later)
    if snapshot >= 0:
        counts = counts.unionByName(spark.read.schema(COUNT_SCHEMA).parquet(_batch_dir(f"{root}/_snapshots", snapshot))
                                    .withColumn("batch_id", F.lit(snapshot).cast("long")))
    keys = ["intervalStart", "zoneId", "bannerId"]
    return (counts.groupBy(*keys)
            .agg(F.max_by("count", "batch_id").alias("count"))
            .select(*COUNT_SCHEMA.fieldNames()))


def compact_counts(spark: SparkSession, out_root: str) -> int:
    """Stores the current counts as a snapshot, so that reading them skips all updates up to now.

    Run it between runs of the stream. Returns the last batch that the snapshot
    covers, or -1 if there is no batch. A snapshot counts once it is complete;
    updates and older snapshots stay where they are.
    """
    root = out_root.rstrip("/")
    newest = _newest_batch(spark, root)
    if newest > _newest_batch(spark, f"{root}/_snapshots"):
        read_current_counts(spark, root).write.mode("overwrite").parquet(_batch_dir(f"{root}/_snapshots", newest))
    return newest


# ------------------------------------------------------ file notifications

def notification_manifest_stream(notifications: DataFrame, out_path: str, checkpoint: str):
    """Append manifest rows of each notification batch to a Parquet folder.

    The file sink commits each batch once through its own log, so a restart
    neither loses nor repeats rows; malformed messages give no row.
    """
    return (notifications_to_manifest(notifications).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out_path))


def read_manifest(spark: SparkSession, out_path: str) -> DataFrame:
    """Read the streamed manifest back."""
    return spark.read.schema("path string, size bigint").parquet(out_path)


# -------------------------------------------------------- privacy requests

def privacy_access_stream(raw_requests: DataFrame, table_root: str, ids_root: str,
                          checkpoint: str):
    """Append each batch of request lines to the request table and emit its access ids."""
    named = name_request_cells(raw_requests)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(table_root, batch_id))
        (request_ids(batch.sparkSession.read.parquet(_batch_dir(table_root, batch_id)))
         .write.mode("overwrite").parquet(_batch_dir(ids_root, batch_id)))

    return (named.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_request_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the streamed request table back."""
    schema = ", ".join(f"{c} string" for c in REQUEST_COLUMNS)
    return spark.read.schema(schema).parquet(table_root).select(*REQUEST_COLUMNS)


def read_access_ids(spark: SparkSession, ids_root: str) -> DataFrame:
    """Read the streamed access ids back."""
    schema = T.StructType([T.StructField("Id", T.StringType())])
    return read_parquet_if_exists(spark, ids_root, schema).select("Id")
