"""Readers for tables stored as Parquet under a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` (one Parquet file or folder per table).

    Column pruning and filters reach the Parquet scan, so callers select only
    what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))


def scan_dates(spark: SparkSession, table: str, dates: Sequence[str],
               column: str = "dt") -> DataFrame:
    """The listed day partitions of a catalog table; an empty list selects no day.

    The literal list becomes a partition filter, so only those days are listed
    and read.
    """
    return spark.table(table).where(F.col(column).isin(list(dates)))
