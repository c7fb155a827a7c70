"""Writers used by the jobs: range-split JSON, one-file batches, partition overwrites,
catalog publishing and managed tables.

Each writer is a single Spark write, so the commit protocol of the output
format (task commit, then job commit) decides what becomes visible; a job
that fails part-way leaves no half-written output behind.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from string import Template

from pyspark.sql import DataFrame, SparkSession


def write_json_ranged(df: DataFrame, path: str, key: str, mode: str = "overwrite",
                      files: int | None = None) -> None:
    """Gzip JSON lines, range-partitioned on ``key`` so files cover disjoint key ranges.

    NULL fields are left out of the JSON records by the writer.
    """
    parts = df.repartitionByRange(files, key) if files else df.repartitionByRange(key)
    parts.write.mode(mode).json(path, compression="gzip")


#: Where a batch goes below its root: fields of the run time in UTC, zero-padded, and the batch's prefix.
RUN_PATH = "$Prefix/$Year/$Month/$Day/$Hour/$Minute"


def run_time_path(root: str, run_time: _dt.datetime, prefix: str, template: str = RUN_PATH) -> str:
    """``template`` below ``root``, with its fields filled in; an unknown field is an error."""
    t = run_time.astimezone(_dt.timezone.utc)
    filled = Template(template).substitute(
        Prefix=prefix, Year=f"{t:%Y}", Month=f"{t:%m}", Day=f"{t:%d}", Hour=f"{t:%H}", Minute=f"{t:%M}")
    return f"{root.rstrip('/')}/{filled.strip('/')}"


def append_json_batch(df: DataFrame, root: str, prefix: str, run_time: _dt.datetime, template: str = RUN_PATH) -> str:
    """Append a small result as one gzip JSON-lines file under a path named from the run time.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the stage that computes
    ``df`` parallel and moves only the final rows to the single writer task.
    """
    out = run_time_path(root, run_time, prefix, template)
    df.repartition(1).write.mode("append").json(out, compression="gzip")
    return out


def overwrite_partitions(df: DataFrame, path: str, by: str = "dt") -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def publish_partitions(spark: SparkSession, table: str, values: Sequence[str],
                       by: str = "dt") -> None:
    """Make written partitions visible in a catalog table, then refresh its file listing."""
    if values:
        specs = " ".join(f"PARTITION (`{by}`='{v}')" for v in values)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(table)


def save_table(df: DataFrame, name: str) -> None:
    """Save all rows as a managed table; fails if the table already exists."""
    df.write.mode("errorifexists").saveAsTable(name)
