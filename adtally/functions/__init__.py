"""Column expressions shared by every operator; all are Spark built-ins."""

from adtally.functions.cells import (
    NULL_MARKER,
    clean_text,
    empty_cell,
    first_digits_int,
    lenient_double,
    lenient_int,
    ratio,
    trimmed,
    unmark,
)
from adtally.functions.dates import (
    bid_day_key,
    bid_hour_millis,
    compact_day_key,
    compact_hour_millis,
    date_to_day_key,
    day_key_to_date,
    day_of_hour,
    iso_day_key,
    path_day_key,
    utc_date,
    utc_day_start,
)
from adtally.functions.hashing import DEFAULT_BUCKETS, hash_bucket
from adtally.functions.markets import MAJOR_MARKETS, country_bucket, programmatic_flag
from adtally.functions.urls import form_decode, query_params, query_text

__all__ = [
    "NULL_MARKER",
    "DEFAULT_BUCKETS",
    "MAJOR_MARKETS",
    "bid_day_key",
    "bid_hour_millis",
    "clean_text",
    "compact_day_key",
    "compact_hour_millis",
    "country_bucket",
    "date_to_day_key",
    "day_key_to_date",
    "day_of_hour",
    "empty_cell",
    "first_digits_int",
    "form_decode",
    "hash_bucket",
    "iso_day_key",
    "lenient_double",
    "lenient_int",
    "path_day_key",
    "programmatic_flag",
    "query_params",
    "query_text",
    "ratio",
    "trimmed",
    "unmark",
    "utc_date",
    "utc_day_start",
]
