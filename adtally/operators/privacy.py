"""Privacy-request operators: who asked for access, and where their id appears.

Request ids compare exactly: no trimming or case folding, so an upper-case or
padded id matches nothing. The requested-id set is small compared with the
logs it is matched against; the semi joins below let Spark broadcast it when
its measured size is under the broadcast threshold and fall back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import clean_text, iso_day_key, trimmed

ACCESS = "access"
UNKNOWN_ID = "N/A"


def request_ids(requests: DataFrame, action: str = ACCESS) -> DataFrame:
    """``Id`` of every request whose action matches exactly; repeats and N/A kept."""
    return requests.where(F.col("Action") == action).select(F.col("Id").cast("string"))


def requested_ids(requests: DataFrame, action: str = ACCESS) -> DataFrame:
    """Distinct real ids (not NULL, not ``N/A``) that asked for ``action``."""
    return (requests.where((F.col("Action") == action) & F.col("Id").isNotNull()
                           & (F.col("Id") != UNKNOWN_ID))
            .select(F.col("Id").alias("id")).distinct())


def actionable_requests(requests: DataFrame, days: Sequence[str],
                        action: str = ACCESS) -> DataFrame:
    """Requests to act on for ``days``: exact action, a real id, a request day in the list."""
    day = iso_day_key("Date")
    return (requests.where((F.col("Action") == action) & F.col("Id").isNotNull()
                           & (F.col("Id") != UNKNOWN_ID) & day.isin(list(days)))
            .select("Id"))


def match_devices(devices: DataFrame, requests: DataFrame, action: str = ACCESS) -> DataFrame:
    """``device_id`` of each device named in a request; each device once."""
    ids = requests.where(F.col("Action") == action).select(F.col("Id").alias("_id"))
    return (devices.join(ids, devices["device_id"] == ids["_id"], "left_semi")
            .select("device_id"))


def unmatched_requests(devices: DataFrame, requests: DataFrame,
                       action: str = ACCESS) -> DataFrame:
    """Requested real ids that equal no device id."""
    ids = requested_ids(requests, action)
    return ids.join(devices.select(F.col("device_id").alias("id")), "id", "left_anti")


def privacy_requests_daily(requests: DataFrame) -> DataFrame:
    """Lines and distinct ids per request day and trimmed action."""
    return (requests.select(iso_day_key("Date").alias("day"),
                            F.trim("Action").alias("action"), "Id")
            .groupBy("day", "action")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Id").alias("ids")))


def user_bid_rows(bids: DataFrame, ids: DataFrame) -> DataFrame:
    """Bid lines whose cleaned user id is a requested id; each line once."""
    user = clean_text("user_id")
    rows = bids.select(user.alias("user_id"), "rawid", "src_file",
                       F.when(F.col("time_stamp") != "", F.col("time_stamp")).alias("time_stamp"))
    return rows.join(ids, rows["user_id"] == ids["id"], "left_semi")


def user_activity(ids: DataFrame, logs: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Per requested id, how many lines of each log hold it (0 when none).

    ``logs`` maps an output column name to ``(log, user_id expression)``. The
    logs' user ids are unioned with a label, semi-joined to the (small) id set,
    and counted per id and log in one aggregation, so each log is scanned once
    for one column and only matching lines reach the shuffle.
    """
    parts = [log.select(F.lit(name).alias("_log"), user.alias("id"))
             for name, (log, user) in logs.items()]
    lines = reduce(DataFrame.unionByName, parts).join(ids, "id", "left_semi")
    counts = lines.groupBy("id").agg(
        *[F.count_if(F.col("_log") == name).alias(name) for name in logs])
    return (ids.join(counts, "id", "left")
            .select("id", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in logs]))


def bid_user(c: str = "user_id") -> Column:
    """A bid-log user id: cleaned, with ``''`` treated as NULL."""
    u = clean_text(c)
    return F.when(u != "", u)


def ad_user(c: str) -> Column:
    """An ad-log user id: trimmed, with ``''`` treated as NULL."""
    u = trimmed(c)
    return F.when(u != "", u)
