"""File-stream sources shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sources.tsv import BID_LOG_COLUMNS, string_schema


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of a folder or path pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def tsv_stream(spark: SparkSession, folder: str, schema: T.StructType,
               file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new headerless TSV files of ``folder`` with a fixed all-string schema.

    Of a file that cannot be read to its end, the lines before the break are kept.
    """
    reader = (spark.readStream.schema(schema).option("sep", "\t").option("header", "false")
              .option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def bid_tsv_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw bid lines of newly landed TSV files, with ``src_file`` from the file path."""
    lines = tsv_stream(spark, folder, string_schema(BID_LOG_COLUMNS), file_glob,
                       max_files_per_trigger)
    return lines.withColumn("src_file", F.col("_metadata.file_path"))


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of a stored Parquet table (read from its footers only)."""
    return spark.read.parquet(path).schema
