"""Small dimension mappings shared by the bid and funnel reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markets reported on their own; every other country, NULL included, is 'N/A'.
MAJOR_MARKETS = ("uk", "us", "mx", "ca")
OTHER_MARKET = "N/A"


def country_bucket(c: Column | str) -> Column:
    """The country when it is exactly one of the major markets, else ``'N/A'``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*MAJOR_MARKETS), c).otherwise(F.lit(OTHER_MARKET))


def programmatic_flag(deal_type: Column | str) -> Column:
    """0 for a deal type of exactly ``'Direct'``, otherwise 1 (NULL included)."""
    c = F.col(deal_type) if isinstance(deal_type, str) else deal_type
    return F.when(c == "Direct", F.lit(0)).otherwise(F.lit(1))
