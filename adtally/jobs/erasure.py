"""Erases users from the logs and the device table, in all tables or in none.

The tables are stored together as one version, in a folder of its own. A log of
versions says which one counts, and a run adds its version to it by one small
write after everything else is stored. A run that stops earlier leaves a folder
that nobody reads, and the tables as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.privacy import request_ids
from adtally.storage import read_parquet_if_exists

#: Each table's own id and the column that names its user.
USER_TABLES = {
    "bid_log": ("rawid", "user_id"),
    "ad_requests": ("request_id", "user_id"),
    "ad_impressions": ("impression_id", "user_id"),
    "ad_clicks": ("click_id", "user_id"),
    "devices": ("device_id", "device_id"),
}
DELETE_ACTION = "delete"
#: Cells that name nobody.
NO_USER = ("", "N/A", "\\N")
VERSIONS_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("run_time", T.TimestampType()),
])


def erased_ids(requests: DataFrame) -> DataFrame:
    """Distinct ``erased_id`` of users who asked for deletion; ids count exactly as written."""
    return (request_ids(requests, DELETE_ACTION).select(F.col("Id").alias("erased_id"))
            .where(~F.col("erased_id").isin(*NO_USER)).distinct())


def _same_user(table: str) -> Column:
    return F.trim(USER_TABLES[table][1]) == F.col("erased_id")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version that counts, or None before the first one."""
    versions = read_parquet_if_exists(spark, f"{root}/_versions", VERSIONS_SCHEMA)
    latest = versions.orderBy(F.desc("number")).first()
    return f"{root}/{latest.folder}" if latest else None


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the version that counts."""
    folder = current_version(spark, root)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in USER_TABLES} if folder else {}


def erase_users(spark: SparkSession, requests: DataFrame, tables: Mapping[str, DataFrame], root: str,
                run_time: _dt.datetime | None = None) -> str:
    """Stores all ``tables`` again without the rows of users who asked for deletion; returns the version's folder.

    ``requests`` are named request lines, ``tables`` those of ``USER_TABLES``,
    from ``current_tables`` after the first run. A row is erased if its user
    id, without spaces around it, equals an erased id. Rows that name no user stay.
    ``read_erasures`` tells how many rows each id lost in each table.
    """
    folder = f"version-{uuid.uuid4().hex}"
    path = f"{root}/{folder}"
    erased_ids(requests).write.parquet(f"{path}/_ids")
    ids = spark.read.parquet(f"{path}/_ids")
    counts = []
    for name in USER_TABLES:
        table = tables[name]
        table.join(ids, _same_user(name), "left_anti").write.parquet(f"{path}/{name}")
        counts.append(table.select(USER_TABLES[name][1]).join(ids, _same_user(name))
                      .groupBy("erased_id").agg(F.count("*").alias("rows")).withColumn("log", F.lit(name)))
    every = ids.select("erased_id", F.explode(F.array(*map(F.lit, USER_TABLES))).alias("log"))
    (every.join(reduce(DataFrame.unionByName, counts), ["erased_id", "log"], "left")
     .select("erased_id", "log", F.coalesce("rows", F.lit(0)).alias("rows")).write.parquet(f"{path}/_erased"))

    versions = read_parquet_if_exists(spark, f"{root}/_versions", VERSIONS_SCHEMA)
    number = (versions.agg(F.max("number")).first()[0] or 0) + 1
    row = (number, folder, run_time or _dt.datetime.now(_dt.timezone.utc))
    spark.createDataFrame([row], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return path


def read_erasures(spark: SparkSession, version: str) -> DataFrame:
    """``erased_id, log, rows`` of the run that stored ``version``, 0 included."""
    return spark.read.parquet(f"{version}/_erased")


def remaining_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``log, line_id, user_id`` of every row of the tables, user ids as stored."""
    return reduce(DataFrame.unionByName, (
        tables[name].select(F.lit(name).alias("log"), F.col(line).alias("line_id"), F.col(user).alias("user_id"))
        for name, (line, user) in USER_TABLES.items()))
