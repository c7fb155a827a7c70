"""Headerless tab-separated logs, read with a declared all-string schema.

Declaring the schema (instead of inferring the width from the first line)
keeps the column count fixed and lets batch and streaming readers share it.
An empty cell reads as NULL; the ``\\N`` marker is left for the cleaning rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 41 fields of a raw bid-log line, in line order.
BID_LOG_COLUMNS = (
    "rawid", "time_stamp", "request_id", "user_id", "publisherid", "domain",
    "banner_id", "variant_id", "client_ip_address", "country", "user_agent_string",
    "referrer_url", "width", "height", "score", "deal_id", "dsp", "original_price",
    "bid", "advertiser", "deal_type", "floor_price", "dsp_user_id", "sever_location",
    "auction_type", "auction_win", "result", "status", "system", "no_bid_message",
    "dsp_request_id", "dsp_response_time", "ttd_id", "request_type", "traffic_type",
    "device_type", "dma", "city", "browser", "open_market_floor_price", "iiq_status_code",
)


def string_schema(names: Sequence[str]) -> T.StructType:
    """An all-string schema with the given column names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def positional_schema(n_cols: int) -> T.StructType:
    """``_c0`` .. ``_c{n-1}``, all strings, as Spark names CSV columns."""
    return string_schema([f"_c{i}" for i in range(n_cols)])


def read_tsv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | int,
    skip_corrupt: bool = False,
    quote: str | None = None,
) -> DataFrame:
    """Read headerless TSV files or folders with a fixed all-string schema.

    ``schema`` is a StructType or a column count. ``skip_corrupt`` continues past
    unreadable files (for example truncated gzip objects).
    """
    if isinstance(schema, int):
        schema = positional_schema(schema)
    reader = spark.read.schema(schema).option("sep", "\t").option("header", "false")
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if quote is not None:
        reader = reader.option("quote", quote)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.csv(paths)


def read_bid_tsv(
    spark: SparkSession, paths: str | Sequence[str], skip_corrupt: bool = True
) -> DataFrame:
    """Raw bid-log lines with named columns plus ``src_file``, the file each line came from."""
    df = read_tsv(spark, paths, string_schema(BID_LOG_COLUMNS), skip_corrupt=skip_corrupt)
    return df.withColumn("src_file", F.col("_metadata.file_path"))
