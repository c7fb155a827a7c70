"""Privacy-request loading job: keep every request line, answer the access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.privacy import request_ids
from adtally.sinks import save_table


def privacy_access_job(spark: SparkSession, requests: DataFrame, table: str) -> DataFrame:
    """Save the named request lines as a managed table, then return the access ids.

    The save fails rather than overwrite when the table already exists.
    """
    save_table(requests, table)
    return request_ids(spark.table(table))
