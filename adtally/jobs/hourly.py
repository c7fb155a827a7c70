"""Hourly ad-log count jobs, written as gzip JSON lines split by hour ranges.

The counts are range-partitioned on ``intervalStart`` before the write, so each
output file covers a disjoint range of hours; a NULL hour is left out of its
JSON record by the writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtally.operators.adlogs import (
    COMPLETE_EVENT,
    EVENTS,
    LogLayout,
    hourly_counts,
    hourly_event_counts,
    parse_ad_log,
)
from adtally.sinks import write_json_ranged
from adtally.sources.tsv import read_tsv

COUNT_SCHEMA = T.StructType([
    T.StructField("intervalStart", T.LongType()),
    T.StructField("zoneId", T.IntegerType()),
    T.StructField("bannerId", T.IntegerType()),
    T.StructField("count", T.LongType()),
])
EVENT_COUNT_SCHEMA = T.StructType([
    *COUNT_SCHEMA.fields[:3],
    T.StructField("eventType", T.StringType()),
    COUNT_SCHEMA.fields[3],
])


def write_hour_ranges(counts: DataFrame, path: str, mode: str = "overwrite",
                      files: int | None = None) -> None:
    """Range-partition on ``intervalStart`` and write gzip JSON lines."""
    write_json_ranged(counts, path, "intervalStart", mode, files)


def hourly_counts_job(raw: DataFrame, layout: LogLayout, path: str,
                      mode: str = "overwrite", files: int | None = None) -> None:
    """Count a log's kept lines per hour, zone and banner and write them."""
    write_hour_ranges(hourly_counts(parse_ad_log(raw, layout)), path, mode, files)


def hourly_event_counts_job(raw: DataFrame, path: str, layout: LogLayout = EVENTS,
                            event_type: str = COMPLETE_EVENT, mode: str = "overwrite",
                            files: int | None = None) -> None:
    """Count one event type per hour, zone and banner and write them."""
    write_hour_ranges(hourly_event_counts(raw, layout, event_type), path, mode, files)


def layout_width(layout: LogLayout) -> int:
    """The number of leading fields a job must read to reach every position it uses."""
    positions = [layout.time, layout.zone, layout.banner, layout.own_id]
    positions += [p for p in (layout.event_type, layout.user) if p is not None]
    return max(positions) + 1


def hourly_counts_from_files(spark: SparkSession, paths: str | Sequence[str],
                             layout: LogLayout, out: str, mode: str = "overwrite",
                             event_type: str | None = None) -> None:
    """Read headerless log files by position, count per hour, zone and banner, write.

    Only the leading fields the layout uses are declared; trailing fields of
    wider lines are not read. With ``event_type`` only lines of that exact
    (trimmed) type are counted and the type is a fourth key.
    """
    raw = read_tsv(spark, paths, layout_width(layout))
    if event_type is None:
        hourly_counts_job(raw, layout, out, mode)
    else:
        hourly_event_counts_job(raw, out, layout, event_type, mode)


def read_counts(spark: SparkSession, path: str, with_event_type: bool = False) -> DataFrame:
    """Read written counts back with their declared schema."""
    return spark.read.schema(EVENT_COUNT_SCHEMA if with_event_type else COUNT_SCHEMA).json(path)
