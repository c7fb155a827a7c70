"""Ad-server log operators: positional parsing, hourly and daily counts.

Request, click, impression and event logs are headerless lines whose fields
are known only by position. Each layout names the positions of the time, zone
and banner fields (and, for events, the event type). A line is kept only when
its zone and banner each read as an integer above 0; ``intervalStart`` is the
UTC hour (epoch ms) of the first 10 characters of the time read as
``yyyyMMddHH``, NULL when unreadable.

Counts across logs are computed by a union followed by *one* aggregation with
conditional counts, rather than by joining per-log aggregates: one shuffle,
partial aggregation before it, and NULL hours group naturally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import (
    compact_day_key,
    compact_hour_millis,
    day_of_hour,
    first_digits_int,
    lenient_int,
    ratio,
    trimmed,
)


@dataclass(frozen=True)
class LogLayout:
    """Positions (0-based) of the fields a job reads from a log line."""

    time: int
    zone: int
    banner: int
    event_type: int | None = None
    own_id: int = 1
    user: int | None = None


# Field positions of the four ad-server logs.
REQUESTS = LogLayout(time=0, zone=4, banner=5, user=2)
CLICKS = LogLayout(time=0, zone=4, banner=5, user=3)
IMPRESSIONS = LogLayout(time=0, zone=15, banner=16, user=3)
EVENTS = LogLayout(time=0, zone=3, banner=4, event_type=5)

LAYOUTS: Mapping[str, LogLayout] = {
    "requests": REQUESTS,
    "clicks": CLICKS,
    "impressions": IMPRESSIONS,
    "events": EVENTS,
}

COMPLETE_EVENT = "complete"


def _field(raw: DataFrame, pos: int) -> Column:
    return trimmed(F.col(raw.columns[pos]))


def zone_ok(raw: DataFrame, layout: LogLayout) -> Column:
    """True when the zone field reads as an integer above 0."""
    return F.coalesce(lenient_int(_field(raw, layout.zone)) > 0, F.lit(False))


def banner_ok(raw: DataFrame, layout: LogLayout) -> Column:
    """True when the banner field reads as an integer above 0."""
    return F.coalesce(lenient_int(_field(raw, layout.banner)) > 0, F.lit(False))


def parse_ad_log(raw: DataFrame, layout: LogLayout,
                 extra: Mapping[str, int] | None = None) -> DataFrame:
    """Kept lines of a positional log: ``ts, zoneId, bannerId, intervalStart`` (+ extras).

    ``extra`` maps output names to positions of other trimmed fields to carry
    (for example the event type or the user id).
    """
    ts = _field(raw, layout.time)
    cols = [
        ts.alias("ts"),
        first_digits_int(_field(raw, layout.zone)).alias("zoneId"),
        first_digits_int(_field(raw, layout.banner)).alias("bannerId"),
        compact_hour_millis(ts).alias("intervalStart"),
    ]
    for name, pos in (extra or {}).items():
        cols.append(_field(raw, pos).alias(name))
    return raw.where(zone_ok(raw, layout) & banner_ok(raw, layout)).select(*cols)


def quarantine_ad_log(raw: DataFrame, layout: LogLayout, log: str) -> DataFrame:
    """Lines a parse drops: ``log, line_id, reason`` (``bad_zone`` before ``bad_banner``)."""
    reason = (F.when(~zone_ok(raw, layout), F.lit("bad_zone"))
              .when(~banner_ok(raw, layout), F.lit("bad_banner")))
    return (raw.select(F.lit(log).alias("log"),
                       _field(raw, layout.own_id).alias("line_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def hourly_counts(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines per hour, zone and banner (and ``by``); a NULL hour is its own group."""
    return (parsed.groupBy("intervalStart", "zoneId", "bannerId", *by)
            .agg(F.count(F.lit(1)).alias("count")))


def filter_event_type(parsed: DataFrame, value: str = COMPLETE_EVENT,
                      col: str = "eventType") -> DataFrame:
    """Keeps lines whose trimmed event type equals ``value`` exactly (case-sensitive)."""
    return parsed.where(F.col(col) == value)


def hourly_event_counts(raw: DataFrame, layout: LogLayout = EVENTS,
                        event_type: str = COMPLETE_EVENT) -> DataFrame:
    """Hourly counts of one event type, matched exactly after trimming."""
    parsed = parse_ad_log(raw, layout, {"eventType": layout.event_type})
    return hourly_counts(filter_event_type(parsed, event_type), ["eventType"])


def with_day(parsed: DataFrame) -> DataFrame:
    """Adds ``day``: the UTC ``yyyyMMdd`` of the parsed hour, NULL when the hour is NULL."""
    return parsed.withColumn("day", day_of_hour("intervalStart", "ts"))


def labelled_union(logs: Mapping[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Union of parsed logs restricted to ``cols`` with a ``log`` label column."""
    parts = [df.select(F.lit(name).alias("log"), *cols) for name, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counts_by_log(logs: Mapping[str, DataFrame], keys: Sequence[str],
                  names: Mapping[str, str]) -> DataFrame:
    """Per key, one count column per log (``names`` maps log -> column), 0 when absent."""
    u = labelled_union(logs, keys)
    aggs = [F.count_if(F.col("log") == log).alias(col) for log, col in names.items()]
    return u.groupBy(*keys).agg(*aggs)


def hourly_ctr_by_banner(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per hour, zone and banner."""
    imp = parse_ad_log(impressions, IMPRESSIONS)
    clk = parse_ad_log(clicks, CLICKS)
    keys = ["intervalStart", "zoneId", "bannerId"]
    c = counts_by_log({"impressions": imp, "clicks": clk}, keys,
                      {"impressions": "impressions", "clicks": "clicks"})
    return c.select(*keys, "impressions", "clicks", ratio("clicks", "impressions").alias("ctr"))


def daily_ctr_by_zone(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per UTC day and zone."""
    imp = with_day(parse_ad_log(impressions, IMPRESSIONS))
    clk = with_day(parse_ad_log(clicks, CLICKS))
    c = counts_by_log({"impressions": imp, "clicks": clk}, ["day", "zoneId"],
                      {"impressions": "impressions", "clicks": "clicks"})
    return c.select("day", "zoneId", "impressions", "clicks",
                    ratio("clicks", "impressions").alias("ctr"))


def request_fill_rate_hourly(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    """Requests, impressions and fill rate (impressions / requests) per hour and zone."""
    req = parse_ad_log(requests, REQUESTS)
    imp = parse_ad_log(impressions, IMPRESSIONS)
    c = counts_by_log({"requests": req, "impressions": imp}, ["intervalStart", "zoneId"],
                      {"requests": "requests", "impressions": "impressions"})
    return c.select("intervalStart", "zoneId", "requests", "impressions",
                    ratio("impressions", "requests").alias("fill_rate"))


def video_completion_rate_daily(events: DataFrame) -> DataFrame:
    """Starts, completions and completion rate per UTC day and banner."""
    ev = with_day(parse_ad_log(events, EVENTS, {"eventType": EVENTS.event_type}))
    return (ev.where(F.col("eventType").isin("start", COMPLETE_EVENT))
            .groupBy("day", "bannerId")
            .agg(F.count_if(F.col("eventType") == "start").alias("starts"),
                 F.count_if(F.col("eventType") == COMPLETE_EVENT).alias("completes"))
            .withColumn("completion_rate", ratio("completes", "starts")))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events of every type per UTC day, zone, banner and (case-kept) event type."""
    ev = with_day(parse_ad_log(events, EVENTS, {"eventType": EVENTS.event_type}))
    return (ev.groupBy("day", "zoneId", "bannerId", "eventType")
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_counts_all_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Hourly line counts per zone and banner for several logs, labelled by log."""
    parsed = {name: parse_ad_log(df, LAYOUTS[name]) for name, df in logs.items()}
    u = labelled_union(parsed, ["intervalStart", "zoneId", "bannerId"])
    return (u.groupBy("log", "intervalStart", "zoneId", "bannerId")
            .agg(F.count(F.lit(1)).alias("count")))


def ad_log_quarantine(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Dropped lines of several logs, with the log name and the reason."""
    parts = [quarantine_ad_log(df, LAYOUTS[name], name) for name, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_users_daily(requests: DataFrame, layout: LogLayout = REQUESTS) -> DataFrame:
    """Lines and exact distinct users per day of every request line (no id filter)."""
    ts = _field(requests, layout.time)
    user = _field(requests, layout.user)
    return (requests.select(compact_day_key(ts).alias("day"), user.alias("user_id"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users")))


def approx_unique_users_per_zone_daily(impressions: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day and zone, from impressions."""
    imp = with_day(parse_ad_log(impressions, IMPRESSIONS, {"user_id": IMPRESSIONS.user}))
    return (imp.groupBy("day", "zoneId")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_size))), F.lit(0)).alias("approx_users")))
