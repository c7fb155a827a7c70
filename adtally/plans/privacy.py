"""Reports over privacy requests, devices and the logs that hold user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import privacy as P
from adtally.plans import sql_snippets as S
from adtally.sources import name_request_cells, read_table

# Request days acted on by the actionable-requests report.
ACTION_DAYS = ("20240305", "20240306")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table as the five named columns ``Date, Id, Flag, Action, User_Email``."""
    return name_request_cells(read_table(spark, data_dir, "privacy_requests"))


def access_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id`` of every line asking exactly for access."""
    return P.request_ids(requests(spark, data_dir))


def actionable_requests(spark: SparkSession, data_dir: str,
                        days: tuple[str, ...] = ACTION_DAYS) -> DataFrame:
    """Access requests of the given days with a real id."""
    return P.actionable_requests(requests(spark, data_dir), days)


def privacy_device_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose id was named in an access request."""
    return P.match_devices(read_table(spark, data_dir, "devices"), requests(spark, data_dir))


def unmatched_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids that match no known device."""
    return P.unmatched_requests(read_table(spark, data_dir, "devices"), requests(spark, data_dir))


def privacy_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines and distinct ids per request day and action."""
    return P.privacy_requests_daily(requests(spark, data_dir))


def privacy_user_bid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid line about a user who asked for access."""
    ids = P.requested_ids(requests(spark, data_dir))
    return P.user_bid_rows(read_table(spark, data_dir, "bid_log"), ids)


def privacy_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requesting user, the bid, request, impression and click lines holding their id."""
    ids = P.requested_ids(requests(spark, data_dir))
    logs = {
        "bid_lines": (read_table(spark, data_dir, "bid_log"), P.bid_user("user_id")),
        "request_lines": (read_table(spark, data_dir, "ad_requests"), P.ad_user("user_id")),
        "impression_lines": (read_table(spark, data_dir, "ad_impressions"), P.ad_user("user_id")),
        "click_lines": (read_table(spark, data_dir, "ad_clicks"), P.ad_user("user_id")),
    }
    return P.user_activity(ids, logs)


# --------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what each report returns.

ACCESS_REQUEST_IDS_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}
SELECT Id FROM pr WHERE Action = 'access'"""

ACTIONABLE_REQUESTS_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}
SELECT Id FROM pr
WHERE Action = 'access' AND Id IS NOT NULL AND Id <> 'N/A'
  AND {S.iso_day('Date')} IN ({", ".join(f"'{d}'" for d in ACTION_DAYS)})"""

PRIVACY_DEVICE_MATCH_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}
SELECT device_id FROM devices
WHERE device_id IN (SELECT Id FROM pr WHERE Action = 'access' AND Id IS NOT NULL)"""

UNMATCHED_ACCESS_REQUESTS_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}, {S.ACCESS_IDS_CTE}
SELECT id FROM ids WHERE id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)"""

PRIVACY_REQUESTS_DAILY_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}
SELECT {S.iso_day('Date')} AS day, trim(Action) AS action,
       COUNT(*) AS lines, COUNT(DISTINCT Id) AS ids
FROM pr GROUP BY 1, 2"""

PRIVACY_USER_BID_ROWS_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}, {S.ACCESS_IDS_CTE}
SELECT {S.clean('user_id')} AS user_id, rawid, src_file, NULLIF(time_stamp, '') AS time_stamp
FROM bid_log WHERE {S.clean('user_id')} IN (SELECT id FROM ids)"""


def _lines(table: str, user: str, name: str) -> str:
    return (f"(SELECT u AS id, COUNT(*) AS {name} FROM "
            f"(SELECT NULLIF({user}, '') AS u FROM {table}) t GROUP BY 1)")


PRIVACY_USER_ACTIVITY_SQL = f"""WITH {S.REQUESTS_TABLE_CTE}, {S.ACCESS_IDS_CTE}
SELECT ids.id,
       COALESCE(b.bid_lines, 0) AS bid_lines,
       COALESCE(r.request_lines, 0) AS request_lines,
       COALESCE(i.impression_lines, 0) AS impression_lines,
       COALESCE(c.click_lines, 0) AS click_lines
FROM ids
LEFT JOIN {_lines('bid_log', S.clean('user_id'), 'bid_lines')} b ON b.id = ids.id
LEFT JOIN {_lines('ad_requests', S.trimmed('user_id'), 'request_lines')} r ON r.id = ids.id
LEFT JOIN {_lines('ad_impressions', S.trimmed('user_id'), 'impression_lines')} i
  ON i.id = ids.id
LEFT JOIN {_lines('ad_clicks', S.trimmed('user_id'), 'click_lines')} c ON c.id = ids.id"""
