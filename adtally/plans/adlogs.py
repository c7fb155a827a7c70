"""Reports over the ad-server logs (``ad_requests``, ``ad_clicks``,
``ad_impressions``, ``ad_events`` tables under a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import adlogs as A
from adtally.operators.urls import url_params
from adtally.plans import sql_snippets as S
from adtally.sources import read_table

LOG_TABLES = {
    "requests": "ad_requests",
    "clicks": "ad_clicks",
    "impressions": "ad_impressions",
    "events": "ad_events",
}


def _log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLES[log])


def _all_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {log: _log(spark, data_dir, log) for log in LOG_TABLES}


def parse_ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept request lines with trimmed time text, integer ids and their hour."""
    return A.parse_ad_log(_log(spark, data_dir, "requests"), A.REQUESTS)


def hourly_ctr_by_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per hour, zone and banner."""
    return A.hourly_ctr_by_banner(_log(spark, data_dir, "impressions"),
                                  _log(spark, data_dir, "clicks"))


def daily_ctr_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per UTC day and zone."""
    return A.daily_ctr_by_zone(_log(spark, data_dir, "impressions"),
                               _log(spark, data_dir, "clicks"))


def request_fill_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, impressions and fill rate per hour and zone."""
    return A.request_fill_rate_hourly(_log(spark, data_dir, "requests"),
                                      _log(spark, data_dir, "impressions"))


def video_completion_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video starts, completions and completion rate per UTC day and banner."""
    return A.video_completion_rate_daily(_log(spark, data_dir, "events"))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player events of every type per UTC day, zone, banner and event type."""
    return A.daily_event_counts(_log(spark, data_dir, "events"))


def hourly_counts_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly line counts per zone and banner for all four ad logs, labelled by log."""
    return A.hourly_counts_all_logs(_all_logs(spark, data_dir))


def ad_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped lines of the four logs with their reason (query form of the quarantine job)."""
    return A.ad_log_quarantine(_all_logs(spark, data_dir))


def unique_users_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines and exact distinct users per request day."""
    return A.unique_users_daily(_log(spark, data_dir, "requests"))


def approx_unique_users_per_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day and zone, from impressions."""
    return A.approx_unique_users_per_zone_daily(_log(spark, data_dir, "impressions"))


def tracking_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded query parameters of every click tracking URL."""
    return url_params(_log(spark, data_dir, "clicks"), "click_id", "click_url")


def hourly_counts(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Hourly line counts per zone and banner of one log."""
    return A.hourly_counts(A.parse_ad_log(_log(spark, data_dir, log), A.LAYOUTS[log]))


def hourly_complete_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-view events per hour, zone and banner."""
    return A.hourly_event_counts(_log(spark, data_dir, "events"))


# --------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what each report returns.

PARSE_AD_REQUESTS_SQL = f"""WITH {S.REQUESTS_CTE}
SELECT ts, zoneId, bannerId, intervalStart FROM req"""


def _hourly_counts_sql(cte: str, name: str) -> str:
    return f"""WITH {cte}
SELECT intervalStart, zoneId, bannerId, COUNT(*) AS count
FROM {name} GROUP BY 1, 2, 3"""


HOURLY_REQUEST_COUNTS_SQL = _hourly_counts_sql(S.REQUESTS_CTE, "req")
HOURLY_CLICK_COUNTS_SQL = _hourly_counts_sql(S.CLICKS_CTE, "clk")
HOURLY_IMPRESSION_COUNTS_SQL = _hourly_counts_sql(S.IMPRESSIONS_CTE, "imp")
HOURLY_EVENT_COUNTS_SQL = _hourly_counts_sql(S.EVENTS_CTE, "evt")

HOURLY_COMPLETE_EVENT_COUNTS_SQL = f"""WITH {S.EVENTS_CTE}
SELECT intervalStart, zoneId, bannerId, eventType, COUNT(*) AS count
FROM evt WHERE eventType = 'complete'
GROUP BY 1, 2, 3, 4"""

HOURLY_CTR_BY_BANNER_SQL = f"""WITH {S.IMPRESSIONS_CTE}, {S.CLICKS_CTE},
u AS (SELECT 'i' AS log, intervalStart, zoneId, bannerId FROM imp
      UNION ALL SELECT 'c', intervalStart, zoneId, bannerId FROM clk),
g AS (SELECT intervalStart, zoneId, bannerId,
             COUNT(*) FILTER (WHERE log = 'i') AS impressions,
             COUNT(*) FILTER (WHERE log = 'c') AS clicks
      FROM u GROUP BY 1, 2, 3)
SELECT *, {S.ratio('clicks', 'impressions')} AS ctr FROM g"""

DAILY_CTR_BY_ZONE_SQL = f"""WITH {S.IMPRESSIONS_CTE}, {S.CLICKS_CTE},
u AS (SELECT 'i' AS log, day, zoneId FROM imp
      UNION ALL SELECT 'c', day, zoneId FROM clk),
g AS (SELECT day, zoneId,
             COUNT(*) FILTER (WHERE log = 'i') AS impressions,
             COUNT(*) FILTER (WHERE log = 'c') AS clicks
      FROM u GROUP BY 1, 2)
SELECT *, {S.ratio('clicks', 'impressions')} AS ctr FROM g"""

REQUEST_FILL_RATE_HOURLY_SQL = f"""WITH {S.REQUESTS_CTE}, {S.IMPRESSIONS_CTE},
u AS (SELECT 'r' AS log, intervalStart, zoneId FROM req
      UNION ALL SELECT 'i', intervalStart, zoneId FROM imp),
g AS (SELECT intervalStart, zoneId,
             COUNT(*) FILTER (WHERE log = 'r') AS requests,
             COUNT(*) FILTER (WHERE log = 'i') AS impressions
      FROM u GROUP BY 1, 2)
SELECT *, {S.ratio('impressions', 'requests')} AS fill_rate FROM g"""

VIDEO_COMPLETION_RATE_DAILY_SQL = f"""WITH {S.EVENTS_CTE},
g AS (SELECT day, bannerId,
             COUNT(*) FILTER (WHERE eventType = 'start') AS starts,
             COUNT(*) FILTER (WHERE eventType = 'complete') AS completes
      FROM evt WHERE eventType IN ('start', 'complete') GROUP BY 1, 2)
SELECT *, {S.ratio('completes', 'starts')} AS completion_rate FROM g"""

DAILY_EVENT_COUNTS_SQL = f"""WITH {S.EVENTS_CTE}
SELECT day, zoneId, bannerId, eventType, COUNT(*) AS count
FROM evt GROUP BY 1, 2, 3, 4"""

HOURLY_COUNTS_ALL_LOGS_SQL = f"""WITH {S.REQUESTS_CTE}, {S.CLICKS_CTE}, {S.IMPRESSIONS_CTE},
{S.EVENTS_CTE},
u AS (SELECT 'requests' AS log, intervalStart, zoneId, bannerId FROM req
      UNION ALL SELECT 'clicks', intervalStart, zoneId, bannerId FROM clk
      UNION ALL SELECT 'impressions', intervalStart, zoneId, bannerId FROM imp
      UNION ALL SELECT 'events', intervalStart, zoneId, bannerId FROM evt)
SELECT log, intervalStart, zoneId, bannerId, COUNT(*) AS count FROM u GROUP BY 1, 2, 3, 4"""


def _quarantine_sql(log: str, table: str, own_id: str, zone: str, banner: str) -> str:
    zone_ok = f"COALESCE({S.lenient_int(S.trimmed(zone))} > 0, false)"
    banner_ok = f"COALESCE({S.lenient_int(S.trimmed(banner))} > 0, false)"
    return f"""SELECT '{log}' AS log, {S.trimmed(own_id)} AS line_id,
       CASE WHEN NOT {zone_ok} THEN 'bad_zone' ELSE 'bad_banner' END AS reason
FROM {table} WHERE NOT ({zone_ok} AND {banner_ok})"""


AD_LOG_QUARANTINE_SQL = "\nUNION ALL\n".join([
    _quarantine_sql("requests", "ad_requests", "request_id", "zone_id", "banner_id"),
    _quarantine_sql("clicks", "ad_clicks", "click_id", "zone_id", "banner_id"),
    _quarantine_sql("impressions", "ad_impressions", "impression_id", "zone_id", "banner_id"),
    _quarantine_sql("events", "ad_events", "event_id", "zone_id", "banner_id"),
])

UNIQUE_USERS_DAILY_REQUESTS_SQL = f"""SELECT {S.compact_day(S.trimmed('ts'))} AS day,
       COUNT(*) AS requests, COUNT(DISTINCT {S.trimmed('user_id')}) AS users
FROM ad_requests GROUP BY 1"""
