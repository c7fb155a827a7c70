"""Day and hour keys parsed from log text, independent of the session time zone.

Times in the logs are UTC wall-clock text. Parsing appends an explicit
``+0000`` offset, so the resulting instants do not depend on
``spark.sql.session.timeZone``; day keys are derived from text or from epoch
arithmetic for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_instant(text: Column, pattern: str) -> Column:
    """Parse wall-clock text as a UTC instant; NULL when it is not a real time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def bid_day_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` of the leading ``M/d/yyyy`` date (one- or two-digit month/day).

    NULL when there is no such prefix or it is not a real date.
    """
    prefix = F.regexp_extract(_col(ts), r"^(\d{1,2}/\d{1,2}/\d{4})", 1)
    return F.date_format(F.try_to_date(prefix, "M/d/yyyy"), "yyyyMMdd")


def bid_hour_millis(ts: Column | str) -> Column:
    """Epoch ms of the start of the hour of a leading ``M/d/yyyy H:mm:ss``."""
    prefix = F.regexp_extract(_col(ts), r"^(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2})", 1)
    ms = F.unix_millis(_utc_instant(prefix, "M/d/yyyy H:mm:ss"))
    return ms - F.pmod(ms, F.lit(MS_PER_HOUR))


def compact_hour_millis(ts: Column | str) -> Column:
    """Epoch ms of the first 10 characters read as ``yyyyMMddHH`` (UTC)."""
    head = F.substring(_col(ts), 1, 10)
    parsed = F.unix_millis(_utc_instant(head, "yyyyMMddHH"))
    return F.when(head.rlike(r"^\d{10}$"), parsed)


def compact_day_key(ts: Column | str) -> Column:
    """The first 8 characters when they form a real ``yyyyMMdd`` date, else NULL."""
    head = F.substring(_col(ts), 1, 8)
    return F.when(head.rlike(r"^\d{8}$") & F.try_to_date(head, "yyyyMMdd").isNotNull(), head)


def day_of_hour(hour_ms: Column | str, ts: Column | str) -> Column:
    """UTC day ``yyyyMMdd`` of a parsed compact hour; NULL when the hour is NULL."""
    return F.when(_col(hour_ms).isNotNull(), F.substring(_col(ts), 1, 8))


def iso_day_key(ts: Column | str) -> Column:
    """First 10 characters read as ``yyyy-MM-dd``, written ``yyyyMMdd``."""
    head = F.substring(_col(ts), 1, 10)
    ok = head.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.date_format(F.try_to_date(head, "yyyy-MM-dd"), "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_day_start(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC day."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_DAY)))


def day_key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` text to a date (NULL when invalid)."""
    return F.try_to_date(_col(key), "yyyyMMdd")


def date_to_day_key(d: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(_col(d), "yyyyMMdd")


def path_day_key(path: Column | str) -> Column:
    """The eight digits after ``dt=`` in a storage path, NULL when absent."""
    key = F.regexp_extract(_col(path), r"dt=(\d{8})", 1)
    return F.when(key != "", key)
