"""DuckDB SQL fragments that state the cell and parsing rules in plain SQL.

The reference SQL constants next to each report are built from these, so a
rule is written once here and once (as Spark expressions) in
``adtally.functions``; tests compare the two over the same tables.
"""

from __future__ import annotations


def unmark(c: str) -> str:
    """Empty cell to NULL, then the ``\\N`` marker to ''."""
    return f"(CASE WHEN {c} = '\\N' THEN '' WHEN {c} <> '' THEN {c} END)"


def clean(c: str) -> str:
    """Bid-log cell rule: unmark, then trim spaces."""
    return f"trim({unmark(c)})"


def trimmed(c: str) -> str:
    """Ad-log cell rule: empty cell to NULL, then trim spaces."""
    return f"trim(NULLIF({c}, ''))"


def lenient_int(x: str) -> str:
    """Integer from a sign, digits and a dropped fraction; else NULL."""
    return (f"TRY_CAST(NULLIF(regexp_extract(trim({x}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '')"
            f" AS INTEGER)")


def digits_int(x: str) -> str:
    """The first run of digits as an integer."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '([0-9]+)', 1), '') AS INTEGER)"


def dbl(x: str) -> str:
    """A double, NULL when not numeric."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END)"


def bid_day(ts: str) -> str:
    """``yyyyMMdd`` of a leading ``M/d/yyyy`` date."""
    prefix = f"NULLIF(regexp_extract({ts}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), '')"
    return f"strftime(try_strptime({prefix}, '%m/%d/%Y'), '%Y%m%d')"


def bid_hour(ts: str) -> str:
    """Epoch ms of the hour of a leading ``M/d/yyyy H:mm:ss``."""
    pattern = "^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2})"
    prefix = f"NULLIF(regexp_extract({ts}, '{pattern}', 1), '')"
    return f"epoch_ms(date_trunc('hour', try_strptime({prefix}, '%m/%d/%Y %H:%M:%S')))"


def compact_hour(ts: str) -> str:
    """Epoch ms of the first 10 characters read as ``yyyyMMddHH``."""
    head = f"substr({ts}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{10}}') "
            f"THEN epoch_ms(try_strptime({head}, '%Y%m%d%H')) END)")


def compact_day(ts: str) -> str:
    """The first 8 characters when they form a real ``yyyyMMdd`` date."""
    head = f"substr({ts}, 1, 8)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{8}}') "
            f"AND try_strptime({head}, '%Y%m%d') IS NOT NULL THEN {head} END)")


def iso_day(ts: str) -> str:
    """First 10 characters read as ``yyyy-MM-dd``, written ``yyyyMMdd``."""
    head = f"substr({ts}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN strftime(try_strptime({head}, '%Y-%m-%d'), '%Y%m%d') END)")


def path_day(path: str) -> str:
    """The eight digits after ``dt=`` in a path."""
    return f"NULLIF(regexp_extract({path}, 'dt=([0-9]{{8}})', 1), '')"


def country_bucket(c: str) -> str:
    """The country when it is a major market, else 'N/A'."""
    return f"(CASE WHEN {c} IN ('uk', 'us', 'mx', 'ca') THEN {c} ELSE 'N/A' END)"


def programmatic(c: str) -> str:
    """0 for deal type 'Direct', else 1."""
    return f"(CASE WHEN {c} = 'Direct' THEN 0 ELSE 1 END)"


def ratio(num: str, den: str) -> str:
    """A division that is NULL when the denominator is 0."""
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} END)"


# Cleaned bid-log fields used by most bid reports.
BIDS_CTE = f"""b AS (
  SELECT rawid, src_file,
         {clean('deal_id')} AS deal,
         {digits_int(unmark('banner_id'))} AS banner,
         {dbl(clean('bid'))} AS bid,
         {clean('bid')} AS bid_text,
         {clean('result')} AS result,
         {bid_day(clean('time_stamp'))} AS dt,
         {clean('dsp')} AS dsp,
         {clean('country')} AS country,
         {clean('user_id')} AS user_id,
         {dbl(clean('floor_price'))} AS floor_price,
         {lenient_int(clean('publisherid'))} AS publisher_id,
         {lenient_int(clean('auction_win'))} AS auction_win,
         {lenient_int(clean('dsp_response_time'))} AS ms,
         {bid_hour(clean('time_stamp'))} AS hour_start,
         COALESCE({dbl(clean('bid'))} > 0 AND {clean('result')} = 'success', false) AS resp
  FROM bid_log)"""

VALID_DEAL = "banner > 0 AND deal IS NOT NULL AND deal <> ''"


def ad_log_cte(name: str, table: str, time: str, zone: str, banner: str,
               extra: dict[str, str] | None = None) -> str:
    """Kept lines of an ad log: ts, zoneId, bannerId, intervalStart (+ trimmed extras)."""
    cols = "".join(f", {trimmed(c)} AS {alias}" for alias, c in (extra or {}).items())
    return f"""{name} AS (
  SELECT {trimmed(time)} AS ts,
         {digits_int(trimmed(zone))} AS zoneId,
         {digits_int(trimmed(banner))} AS bannerId,
         {compact_hour(trimmed(time))} AS intervalStart,
         CASE WHEN {compact_hour(trimmed(time))} IS NOT NULL
              THEN substr({trimmed(time)}, 1, 8) END AS day{cols}
  FROM {table}
  WHERE {lenient_int(trimmed(zone))} > 0 AND {lenient_int(trimmed(banner))} > 0)"""


REQUESTS_CTE = ad_log_cte("req", "ad_requests", "ts", "zone_id", "banner_id",
                          {"user_id": "user_id"})
CLICKS_CTE = ad_log_cte("clk", "ad_clicks", "ts", "zone_id", "banner_id")
IMPRESSIONS_CTE = ad_log_cte("imp", "ad_impressions", "ts", "zone_id", "banner_id",
                             {"user_id": "user_id"})
EVENTS_CTE = ad_log_cte("evt", "ad_events", "ts", "zone_id", "banner_id",
                        {"eventType": "event_type"})

# Request lines with the five named cells ('' cells read as NULL).
REQUESTS_TABLE_CTE = """pr AS (
  SELECT NULLIF(request_time, '') AS Date, NULLIF(id, '') AS Id, NULLIF(flag, '') AS Flag,
         NULLIF(action, '') AS Action, NULLIF(user_email, '') AS User_Email
  FROM privacy_requests)"""

ACCESS_IDS_CTE = """ids AS (
  SELECT DISTINCT Id AS id FROM pr
  WHERE Action = 'access' AND Id IS NOT NULL AND Id <> 'N/A')"""
