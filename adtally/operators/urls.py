"""Exploding URL query parameters into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions import query_params


def url_params(df: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """One row per line and remaining decoded parameter: ``id_col, name, value``.

    The URL is used as is: empty and NULL URLs, and URLs without a query, give
    no rows; repeated lines give repeated rows.
    """
    return (df.select(F.col(id_col), F.inline(query_params(F.col(url_col))))
            .select(id_col, "name", "value"))


def with_url_params(df: DataFrame, url_col: str, out: str = "params") -> DataFrame:
    """Adds ``array<struct<name, value>>`` of the URL's decoded parameters."""
    return df.withColumn(out, query_params(F.col(url_col)))
