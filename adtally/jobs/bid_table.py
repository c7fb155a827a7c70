"""The typed bid table: the raw bid log parsed into 43 columns, stored as Parquet by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import DEFAULT_BUCKETS
from adtally.operators.bids import DOUBLE_COLUMNS, INT_COLUMNS, parse_bid_log
from adtally.sources.tsv import BID_LOG_COLUMNS


def _field(name: str) -> T.StructField:
    if name == "banner_id" or name in INT_COLUMNS:
        return T.StructField(name, T.IntegerType())
    if name in DOUBLE_COLUMNS:
        return T.StructField(name, T.DoubleType())
    return T.StructField(name, T.StringType())


BID_TABLE_SCHEMA = T.StructType([
    *[_field(n) for n in BID_LOG_COLUMNS],
    T.StructField("dt", T.StringType()),
    T.StructField("hash_partition", T.IntegerType()),
])


def write_bid_table(raw: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS,
                    mode: str = "overwrite") -> None:
    """Parse and write Parquet partitioned by ``dt``; ``hash_partition`` stays a data column.

    The typed lines are rebalanced by day before the write: adaptive execution
    splits large days over several tasks and merges small ones, so files are
    large and no day is written by one task alone. Lines without a day go to the
    null partition.
    """
    parse_bid_log(raw, buckets).hint("rebalance", F.col("dt")).write.mode(mode).partitionBy("dt").parquet(path)


def read_bid_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table back with its declared schema (``dt`` stays a string)."""
    return (spark.read.schema(BID_TABLE_SCHEMA).parquet(path)
            .select(*BID_TABLE_SCHEMA.fieldNames()))
