"""Daily deal totals, rebuilt for every bid day that new files touch.

Lines arrive up to several days late. Adding them to a total would count them
twice after a rerun, so each touched day is summed up again from the whole log
and replaces what was stored. That gives the same totals however often it runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.jobs.ledgers import FILE_LEDGER_SCHEMA, lines_of_batch, mark_batch, next_version, read_ledger
from adtally.jobs.rollup import ROLLUP_SCHEMA
from adtally.operators.bids import day_col, deal_rollup
from adtally.operators.ledger import ROLLUP_JOB, pending_source_files, started
from adtally.sinks import overwrite_partitions
from adtally.storage import read_parquet_if_exists, run_dir

DAILY_SCHEMA = T.StructType([T.StructField("dt", T.StringType()), *ROLLUP_SCHEMA.fields])
#: Name of the folder that holds lines without a valid day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class RefreshedDays:
    """The days rebuilt (None for lines without one), those of them without totals, and the run's version."""

    days: list[str | None]
    empty_days: list[str | None]
    version: int | None = None


def _among(day: Column, days: Sequence[str | None]) -> Column:
    found = day.isin([d for d in days if d is not None])
    return F.coalesce(found, F.lit(False)) | day.isNull() if None in days else found


def refresh_bid_days(spark: SparkSession, bids: DataFrame, ledger_paths: Sequence[str], ledger_out: str,
                     table: str, run_time: _dt.datetime | None = None, job: str = ROLLUP_JOB) -> RefreshedDays:
    """Rebuilds the days of all lines in files that ``job`` has not marked done, then marks these files.

    ``table`` is stored by ``dt``; other days stay as they are, and a touched
    day without totals is emptied. The files are noted as started before
    the write, so files that land meanwhile wait for the next run. Only the list
    of days reaches the driver.
    """
    ledger = read_ledger(spark, ledger_paths, FILE_LEDGER_SCHEMA)
    pending = pending_source_files(bids, ledger, job)
    if pending.isEmpty():
        return RefreshedDays([], [])
    version = next_version(ledger, run_time)
    mark_batch(pending, ledger_out, started(job), version)
    files = (spark.read.schema(FILE_LEDGER_SCHEMA).parquet(ledger_out)
             .where((F.col("job") == started(job)) & (F.col("version") == version)).select("path"))

    touched = lines_of_batch(bids, files).select(day_col().alias("dt")).distinct()
    days = sorted((row.dt for row in touched.collect()), key=lambda day: day or "")
    staged = run_dir(spark, "bid-days")
    (deal_rollup(bids.where(_among(day_col(), days)), by=[day_col().alias("dt")])
     .write.parquet(staged))
    totals = spark.read.schema(DAILY_SCHEMA).parquet(staged)
    kept = {row.dt for row in totals.select("dt").distinct().collect()}
    empty = [day for day in days if day not in kept]
    overwrite_partitions(totals.repartition("dt"), table)
    for day in empty:
        spark.createDataFrame([], ROLLUP_SCHEMA).write.mode("overwrite").parquet(f"{table}/dt={day or NO_DAY}")
    mark_batch(files, ledger_out, job, version)
    return RefreshedDays(days, empty, version)


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The stored totals of all days."""
    return read_parquet_if_exists(spark, table, DAILY_SCHEMA).select(*DAILY_SCHEMA.fieldNames())
