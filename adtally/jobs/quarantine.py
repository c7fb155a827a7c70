"""Validation jobs that set failing lines aside instead of dropping them silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import DEFAULT_BUCKETS
from adtally.jobs.bid_table import write_bid_table
from adtally.operators.adlogs import ad_log_quarantine
from adtally.operators.bids import bid_problem


def bid_log_quarantine_job(raw: DataFrame, quarantine_path: str, table_path: str,
                           buckets: int = DEFAULT_BUCKETS, mode: str = "overwrite") -> None:
    """Write failing bid lines with their first failing check; write clean lines, typed.

    The quarantine pass reads only the columns the checks use; the clean pass
    writes the typed bid table partitioned by day.
    """
    reason = bid_problem()
    (raw.select("rawid", "src_file", reason.alias("reason"))
     .where(F.col("reason").isNotNull())
     .write.mode(mode).parquet(quarantine_path))
    write_bid_table(raw.where(reason.isNull()), table_path, buckets, mode)


def ad_log_quarantine_job(logs: Mapping[str, DataFrame], quarantine_path: str,
                          mode: str = "overwrite") -> None:
    """Write dropped ad-log lines with their log and reason, partitioned by log."""
    ad_log_quarantine(logs).write.mode(mode).partitionBy("log").parquet(quarantine_path)


def read_quarantine(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a quarantine table back with the given text columns; empty when no line was set aside."""
    return (spark.read.schema(", ".join(f"{c} string" for c in columns)).parquet(path)
            .select(*columns))
