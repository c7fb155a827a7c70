"""Reports over the request funnel (``request_funnel``) and the day ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import funnel as Fn
from adtally.operators import ledger as L
from adtally.plans import sql_snippets as S
from adtally.sources import read_table

# Run parameters of the daily rebuild reports.
RUN_DATE = "20240314"
HISTORY_DEPTH = 7


def _funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_funnel")


def explode_funnel_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offered deal of every funnel row, with its resolved floor."""
    return Fn.explode_funnel_deals(_funnel(spark, data_dir))


def dirty_dates(spark: SparkSession, data_dir: str,
                run_date: str = RUN_DATE, history_depth: int = HISTORY_DEPTH) -> DataFrame:
    """Days whose upstream funnel changed after the explosion last ran."""
    return L.dirty_dates(read_table(spark, data_dir, "day_ledger"), run_date, history_depth)


def deal_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, impressions, clicks and cost per day and deal."""
    return Fn.deal_daily_delivery(Fn.explode_funnel_deals(_funnel(spark, data_dir)))


def deal_floor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal: offers, unresolved floors and the range of resolved floors."""
    return Fn.deal_floor_summary(Fn.explode_funnel_deals(_funnel(spark, data_dir)))


def viewability_by_deal_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-view and measured impressions and viewable rate per day and deal."""
    return Fn.viewability_by_deal_daily(Fn.explode_funnel_deals(_funnel(spark, data_dir)))


def deal_selection_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and deal: offers, how often the deal was selected, and the rate."""
    return Fn.deal_selection_rate_daily(Fn.explode_funnel_deals(_funnel(spark, data_dir)))


def programmatic_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and impressions per day, country bucket and programmatic flag."""
    return Fn.programmatic_share_daily(_funnel(spark, data_dir))


def funnel_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, rows of earlier request days and the largest delay."""
    return Fn.funnel_late_loads(_funnel(spark, data_dir))


def dropped_funnel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rows the explosion drops, per load day and reason."""
    return Fn.dropped_funnel_requests(_funnel(spark, data_dir))


# --------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what each report returns.

_MEASURES = """delivery_requests, delivery_impressions, delivery_clicks, delivery_passbacks,
       publisher_requests, creative_responses, creative_wins, creative_cost,
       COALESCE(ias_inview1s_impressions, 0) AS ias_inview1s_impressions,
       ias_inview5s_impressions, ias_inview15s_impressions, ias_fullyinview0s_impressions,
       ias_fullyinview1s_impressions, ias_fullyinview5s_impressions,
       ias_fullyinview15s_impressions, ias_video_vtc_impressions, ias_inview10s_impressions,
       ias_inview30s_impressions, ias_measured_impression, hb_win_cost"""

_DROP_REASON = """CASE WHEN request_deals IS NULL THEN 'null_deals'
            WHEN len(request_deals) = 0 THEN 'no_deals'
            WHEN list_bool_or(list_transform(request_deals, lambda x: x IS NULL)) THEN 'null_deal'
            WHEN list_contains(request_deals, 'N/A') THEN 'na_deal' END"""

_EXPLODED_CTE = f"""kept AS (
  SELECT * FROM request_funnel WHERE ({_DROP_REASON}) IS NULL),
tok AS (
  SELECT *, unnest(request_deals) AS token FROM kept),
x AS (
  SELECT dt,
       date_trunc('day', timezone('UTC', request_po_date)) AS request_po_date,
       date_trunc('day', timezone('UTC', request_utc_date)) AS request_utc_date,
       {S.country_bucket('geo_country')} AS geo_country,
       publisher_id,
       string_split(token, '__')[1] AS deal_id,
       selected_deal, device_type,
       {S.programmatic('response_programmatic_deal_type')} AS is_programmatic,
       media_supply_source_id AS supply_source_id,
       publisher_ut_placement_group_id AS ut_placement_group_id,
       response_selected_ad_unit_id AS ad_unit_id,
       {_MEASURES},
       COALESCE(CASE WHEN {S.dbl("string_split(token, '__')[2]")} = 0
                     THEN request_deal_floor_price
                     ELSE {S.dbl("string_split(token, '__')[2]")} END,
                -1.0) AS request_deal_floor_price
  FROM tok)"""

EXPLODE_FUNNEL_DEALS_SQL = f"WITH {_EXPLODED_CTE}\nSELECT * FROM x"

DEAL_DAILY_DELIVERY_SQL = f"""WITH {_EXPLODED_CTE}
SELECT dt, deal_id, COUNT(*) AS offers,
       CAST(COALESCE(SUM(delivery_impressions), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(delivery_clicks), 0) AS BIGINT) AS clicks,
       COALESCE(SUM(creative_cost), 0.0) AS cost
FROM x GROUP BY 1, 2"""

DEAL_FLOOR_SUMMARY_SQL = f"""WITH {_EXPLODED_CTE}
SELECT deal_id, COUNT(*) AS offers,
       COUNT(*) FILTER (WHERE request_deal_floor_price = -1.0) AS unresolved,
       MIN(request_deal_floor_price) FILTER (WHERE request_deal_floor_price <> -1.0) AS min_floor,
       MAX(request_deal_floor_price) FILTER (WHERE request_deal_floor_price <> -1.0) AS max_floor
FROM x GROUP BY 1"""

VIEWABILITY_BY_DEAL_DAILY_SQL = f"""WITH {_EXPLODED_CTE},
g AS (SELECT dt, deal_id,
             CAST(COALESCE(SUM(ias_inview1s_impressions), 0) AS BIGINT) AS inview,
             CAST(COALESCE(SUM(ias_measured_impression), 0) AS BIGINT) AS measured
      FROM x GROUP BY 1, 2)
SELECT *, {S.ratio('inview', 'measured')} AS viewable_rate FROM g"""

PROGRAMMATIC_SHARE_DAILY_SQL = f"""SELECT dt, {S.country_bucket('geo_country')} AS country,
       {S.programmatic('response_programmatic_deal_type')} AS is_programmatic,
       COUNT(*) AS requests,
       CAST(COALESCE(SUM(delivery_impressions), 0) AS BIGINT) AS impressions
FROM request_funnel GROUP BY 1, 2, 3"""

FUNNEL_LATE_LOADS_SQL = """WITH l AS (
  SELECT dt, date_diff('day', CAST(timezone('UTC', request_utc_date) AS DATE),
                       CAST(strptime(dt, '%Y%m%d') AS DATE)) AS lag
  FROM request_funnel)
SELECT dt, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 0) AS late_rows,
       CAST(COALESCE(MAX(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1"""

DROPPED_FUNNEL_REQUESTS_SQL = f"""SELECT dt, reason, COUNT(*) AS rows FROM (
  SELECT dt, {_DROP_REASON} AS reason FROM request_funnel) r
WHERE reason IS NOT NULL GROUP BY 1, 2"""

DIRTY_DATES_SQL = f"""SELECT dt,
       MAX(version) FILTER (WHERE job = 'request_funnel') AS upstream_version,
       MAX(version) FILTER (WHERE job = 'deal_explosion') AS own_version
FROM day_ledger
WHERE dt BETWEEN strftime(strptime('{RUN_DATE}', '%Y%m%d') - INTERVAL {HISTORY_DEPTH} DAY, '%Y%m%d')
             AND '{RUN_DATE}'
GROUP BY dt
HAVING MAX(version) FILTER (WHERE job = 'request_funnel') IS NOT NULL
   AND (MAX(version) FILTER (WHERE job = 'deal_explosion') IS NULL
        OR MAX(version) FILTER (WHERE job = 'deal_explosion')
           < MAX(version) FILTER (WHERE job = 'request_funnel'))"""

DAILY_DEAL_EXPLOSION_SQL = f"""WITH d AS ({DIRTY_DATES_SQL}),
{_EXPLODED_CTE}
SELECT * FROM x WHERE dt IN (SELECT dt FROM d)"""

DEAL_SELECTION_RATE_DAILY_SQL = f"""WITH {_EXPLODED_CTE},
g AS (SELECT dt, deal_id, COUNT(*) AS offers,
             COUNT(*) FILTER (WHERE selected_deal = deal_id) AS selected
      FROM x GROUP BY 1, 2)
SELECT *, {S.ratio('selected', 'offers')} AS selection_rate FROM g"""
