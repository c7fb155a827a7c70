"""Daily rebuild of the exploded-deal table for days whose funnel changed.

Steps: find the dirty days from the day ledger (a short list on the driver);
explode only those funnel partitions (the day filter prunes the scan);
overwrite exactly those ``dt`` partitions of a Parquet table; clear any dirty
day that now yields no rows; publish the days in the catalog table; and only
then record each day in the day ledger.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.jobs.ledgers import DAY_LEDGER_SCHEMA, mark_days, read_ledger
from adtally.operators.funnel import drop_reason, explode_funnel_deals
from adtally.operators.ledger import EXPLOSION_JOB, UPSTREAM_JOB, dirty_dates
from adtally.sinks import overwrite_partitions, publish_partitions
from adtally.storage import path_exists


@dataclass
class RebuildResult:
    days: list[str]
    empty_days: list[str]
    version: int


def _sql_type(dtype) -> str:
    return dtype.simpleString()


def ensure_partitioned_table(spark: SparkSession, table: str, schema_df: DataFrame,
                             location: str, partition_col: str = "dt") -> None:
    """Create an external Parquet table partitioned by ``partition_col`` if it is missing.

    A table created over a folder that already holds partitions registers them.
    """
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema_df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def clear_partitions(spark: SparkSession, table: str, rows: DataFrame, days: Sequence[str],
                     partition_col: str = "dt") -> None:
    """Replace each listed partition with no rows (a static-partition overwrite)."""
    data_cols = [f for f in rows.schema.fields if f.name != partition_col]
    select = ", ".join(f"CAST(NULL AS {_sql_type(f.dataType)}) AS `{f.name}`" for f in data_cols)
    for d in days:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}`='{d}') "
                  f"SELECT {select} FROM range(0)")


def daily_deal_explosion_job(spark: SparkSession, funnel: DataFrame,
                             day_ledger_paths: Sequence[str], day_ledger_out: str,
                             table: str, location: str, run_date: str, history_depth: int,
                             run_time: _dt.datetime | None = None,
                             job: str = EXPLOSION_JOB,
                             upstream_job: str = UPSTREAM_JOB) -> RebuildResult:
    """Rebuild every dirty day of the exploded-deal table and record it in the ledger."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    version = int(run_time.timestamp())
    ledger = read_ledger(spark, day_ledger_paths, DAY_LEDGER_SCHEMA)
    days = sorted(r["dt"] for r in
                  dirty_dates(ledger, run_date, history_depth, job, upstream_job)
                  .select("dt").collect())
    rows = explode_funnel_deals(funnel.where(F.col("dt").isin(days)))
    ensure_partitioned_table(spark, table, rows, location)
    if not days:
        return RebuildResult([], [], version)
    overwrite_partitions(rows, location, "dt")
    # Days with at least one kept row; reads only dt and the deal arrays.
    present = {r["dt"] for r in funnel.where(F.col("dt").isin(days) & drop_reason().isNull())
               .select("dt").distinct().collect()}
    empty = [d for d in days if d not in present]
    publish_partitions(spark, table, days)
    clear_partitions(spark, table, rows, empty)
    spark.catalog.refreshTable(table)
    mark_days(spark, days, day_ledger_out, job, version)
    return RebuildResult(days, empty, version)


def rebuilt_rows(spark: SparkSession, table: str, days: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """The rows of the rebuilt days, read back from the catalog table in ``columns`` order."""
    return spark.table(table).where(F.col("dt").isin(list(days))).select(*columns)
