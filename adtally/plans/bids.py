"""Reports over the raw bid log (``bid_log`` table under a data folder).

Each function takes ``(spark, data_dir)``, reads only the columns it needs and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import bids as B
from adtally.plans import sql_snippets as S
from adtally.sources import read_table


def _bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log")


def parse_bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 43-column bid table, one row per raw line."""
    return B.parse_bid_log(_bids(spark, data_dir))


def deal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, requests and responses per deal and banner over the whole log."""
    return B.deal_rollup(_bids(spark, data_dir))


def valid_deal_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a usable deal and banner, with cleaned deal, banner, bid and result."""
    return B.valid_deal_bids(_bids(spark, data_dir))


def deal_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal and banner rollup split by bid day."""
    return B.deal_rollup(_bids(spark, data_dir), by=[B.day_col().alias("dt")])


def deal_rollup_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal and banner rollup per source file."""
    return B.deal_rollup(_bids(spark, data_dir), by=["src_file"])


def dsp_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, responses, response rate and spend per day and buyer platform."""
    return B.dsp_daily_summary(_bids(spark, data_dir))


def top_deals_by_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten deals with the highest spend, ties kept."""
    return B.top_deals_by_spend_daily(_bids(spark, data_dir), k=10)


def deal_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, requests and responses per deal and country bucket."""
    return B.deal_spend_by_country(_bids(spark, data_dir))


def bids_below_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal, responses that bid under the floor price and the total shortfall."""
    return B.bids_below_floor(_bids(spark, data_dir))


def publisher_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, responses and spend per day and publisher."""
    return B.publisher_daily_revenue(_bids(spark, data_dir))


def late_bid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose bid day is before the day their file arrived, with days late."""
    return B.late_bid_rows(_bids(spark, data_dir))


def duplicate_bid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    return B.duplicate_bid_lines(_bids(spark, data_dir))


def bid_hash_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per day and hash bucket, to size and balance partitions."""
    return B.bid_hash_bucket_counts(_bids(spark, data_dir))


def distinct_users_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and line count per deal."""
    return B.distinct_users_per_deal(_bids(spark, data_dir))


def approx_distinct_users_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per deal (HyperLogLog++)."""
    return B.approx_distinct_users_per_deal(_bids(spark, data_dir))


def bid_price_quantiles_by_dsp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of response bids per buyer platform."""
    return B.bid_price_quantiles_by_dsp(_bids(spark, data_dir))


def dsp_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of response time per buyer platform and day."""
    return B.dsp_response_time_quantiles(_bids(spark, data_dir))


def deal_win_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, auctions won and win rate per day and deal."""
    return B.deal_win_rate_daily(_bids(spark, data_dir))


def deal_spend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, requests and responses per UTC hour and deal."""
    return B.deal_spend_hourly(_bids(spark, data_dir))


def referrer_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded referrer-URL query parameters, one row per line and parameter."""
    return B.referrer_url_params(_bids(spark, data_dir))


def bid_request_fanout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bid day: requests, buyer lines, largest fan-out and multi-buyer requests."""
    return B.bid_request_fanout_daily(_bids(spark, data_dir))


def bid_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines, late lines, lines failing validation, span of bid days."""
    return B.bid_file_summary(_bids(spark, data_dir))


# --------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what each report returns; tests compare them with Spark.

_ROLLUP_MEASURES = """SUM(CASE WHEN resp THEN bid ELSE 0.0 END) AS accumulatingPrice,
       banner AS bannerId,
       CAST(COUNT(result) AS INTEGER) AS totalRequests,
       CAST(COUNT(*) FILTER (WHERE resp) AS INTEGER) AS totalResponses"""

DEAL_ROLLUP_SQL = f"""WITH {S.BIDS_CTE}
SELECT deal AS thirdPartyDealId, {_ROLLUP_MEASURES}
FROM b WHERE {S.VALID_DEAL}
GROUP BY deal, banner"""

DEAL_ROLLUP_DAILY_SQL = f"""WITH {S.BIDS_CTE}
SELECT dt, deal AS thirdPartyDealId, {_ROLLUP_MEASURES}
FROM b WHERE {S.VALID_DEAL}
GROUP BY dt, deal, banner"""

DEAL_ROLLUP_BY_FILE_SQL = f"""WITH {S.BIDS_CTE}
SELECT src_file, deal AS thirdPartyDealId, {_ROLLUP_MEASURES}
FROM b WHERE {S.VALID_DEAL}
GROUP BY src_file, deal, banner"""

VALID_DEAL_BIDS_SQL = f"""WITH {S.BIDS_CTE}
SELECT rawid, deal AS deal_id, banner AS banner_id, bid, result
FROM b WHERE {S.VALID_DEAL}"""

_TRAFFIC = """COUNT(result) AS requests,
       COUNT(*) FILTER (WHERE resp) AS responses"""
_SPEND = "COALESCE(SUM(bid) FILTER (WHERE resp), 0.0) AS spend"

DSP_DAILY_SUMMARY_SQL = f"""WITH {S.BIDS_CTE}
SELECT dt, dsp, {_TRAFFIC},
       {S.ratio('COUNT(*) FILTER (WHERE resp)', 'COUNT(result)')} AS response_rate,
       {_SPEND}
FROM b GROUP BY dt, dsp"""

PUBLISHER_DAILY_REVENUE_SQL = f"""WITH {S.BIDS_CTE}
SELECT dt, publisher_id, {_TRAFFIC}, {_SPEND}
FROM b GROUP BY dt, publisher_id"""

DEAL_SPEND_BY_COUNTRY_SQL = f"""WITH {S.BIDS_CTE}
SELECT deal AS deal_id, {S.country_bucket('country')} AS country_bucket, {_TRAFFIC}, {_SPEND}
FROM b WHERE {S.VALID_DEAL}
GROUP BY 1, 2"""

DEAL_SPEND_HOURLY_SQL = f"""WITH {S.BIDS_CTE}
SELECT hour_start, deal AS deal_id, {_TRAFFIC}, {_SPEND}
FROM b WHERE {S.VALID_DEAL}
GROUP BY 1, 2"""

TOP_DEALS_BY_SPEND_DAILY_SQL = f"""WITH {S.BIDS_CTE},
s AS (
  SELECT dt, deal AS deal_id, ROUND(COALESCE(SUM(bid) FILTER (WHERE resp), 0.0), 2) AS spend
  FROM b WHERE {S.VALID_DEAL} AND dt IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT dt, deal_id, spend,
         CAST(RANK() OVER (PARTITION BY dt ORDER BY spend DESC) AS INTEGER) AS rank
  FROM s WHERE spend <> 0)
SELECT * FROM r WHERE rank <= 10"""

BIDS_BELOW_FLOOR_SQL = f"""WITH {S.BIDS_CTE}
SELECT deal AS deal_id, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE floor_price IS NOT NULL AND bid < floor_price) AS below_floor,
       COALESCE(SUM(floor_price - bid)
                FILTER (WHERE floor_price IS NOT NULL AND bid < floor_price), 0.0) AS shortfall
FROM b WHERE {S.VALID_DEAL} AND resp
GROUP BY 1"""

DEAL_WIN_RATE_DAILY_SQL = f"""WITH {S.BIDS_CTE}
SELECT dt, deal AS deal_id,
       COUNT(*) FILTER (WHERE resp) AS responses,
       COUNT(*) FILTER (WHERE resp AND auction_win = 1) AS wins,
       {S.ratio('COUNT(*) FILTER (WHERE resp AND auction_win = 1)',
                'COUNT(*) FILTER (WHERE resp)')} AS win_rate
FROM b WHERE {S.VALID_DEAL}
GROUP BY 1, 2"""

DISTINCT_USERS_PER_DEAL_SQL = f"""WITH {S.BIDS_CTE}
SELECT deal AS deal_id, COUNT(*) AS lines, COUNT(DISTINCT NULLIF(user_id, '')) AS users
FROM b WHERE {S.VALID_DEAL}
GROUP BY 1"""

LATE_BID_ROWS_SQL = f"""WITH {S.BIDS_CTE},
l AS (
  SELECT rawid, src_file, dt, {S.path_day('src_file')} AS file_dt FROM b)
SELECT rawid, src_file, dt, file_dt,
       CAST(date_diff('day', strptime(dt, '%Y%m%d'), try_strptime(file_dt, '%Y%m%d'))
            AS INTEGER) AS days_late
FROM l
WHERE dt IS NOT NULL
  AND date_diff('day', strptime(dt, '%Y%m%d'), try_strptime(file_dt, '%Y%m%d')) >= 1"""

_ALL_BID_COLUMNS = ", ".join(
    ["rawid", "time_stamp", "request_id", "user_id", "publisherid", "domain", "banner_id",
     "variant_id", "client_ip_address", "country", "user_agent_string", "referrer_url",
     "width", "height", "score", "deal_id", "dsp", "original_price", "bid", "advertiser",
     "deal_type", "floor_price", "dsp_user_id", "sever_location", "auction_type",
     "auction_win", "result", "status", "system", "no_bid_message", "dsp_request_id",
     "dsp_response_time", "ttd_id", "request_type", "traffic_type", "device_type", "dma",
     "city", "browser", "open_market_floor_price", "iiq_status_code", "src_file"])

DUPLICATE_BID_LINES_SQL = f"""SELECT rawid, COUNT(*) AS copies
FROM bid_log
GROUP BY {_ALL_BID_COLUMNS}
HAVING COUNT(*) > 1"""

_INT_FIELDS = {"publisherid", "variant_id", "width", "height", "auction_win",
               "device_type", "dma", "iiq_status_code"}
_DOUBLE_FIELDS = {"original_price", "bid", "floor_price", "open_market_floor_price"}


def _typed(name: str) -> str:
    if name == "banner_id":
        return f"{S.digits_int(S.unmark(name))} AS {name}"
    if name in _INT_FIELDS:
        return f"{S.lenient_int(S.clean(name))} AS {name}"
    if name in _DOUBLE_FIELDS:
        return f"{S.dbl(S.clean(name))} AS {name}"
    return f"{S.clean(name)} AS {name}"


# The typed table without hash_partition (DuckDB has no Murmur3 row hash).
PARSE_BID_LOG_SQL = "SELECT " + ",\n       ".join(
    [_typed(n) for n in _ALL_BID_COLUMNS.split(", ") if n != "src_file"]
    + [f"{S.bid_day(S.clean('time_stamp'))} AS dt"]) + "\nFROM bid_log"

BID_FILE_SUMMARY_SQL = f"""WITH {S.BIDS_CTE},
q AS (
  SELECT src_file, {S.path_day('src_file')} AS file_day, dt,
         COALESCE(date_diff('day', try_strptime(dt, '%Y%m%d'),
                            try_strptime({S.path_day('src_file')}, '%Y%m%d')) >= 1,
                  false) AS late,
         (dt IS NULL OR banner IS NULL OR banner = 0 OR deal IS NULL OR deal = ''
          OR (bid_text IS NOT NULL AND bid_text <> '' AND bid IS NULL)
          OR result IS NULL) AS bad
  FROM b)
SELECT src_file, file_day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines,
       COUNT(*) FILTER (WHERE bad) AS quarantined_lines, MIN(dt) AS first_dt, MAX(dt) AS last_dt
FROM q GROUP BY 1, 2"""

BID_LOG_QUARANTINE_SQL = f"""WITH {S.BIDS_CTE},
q AS (
  SELECT rawid, src_file,
         CASE WHEN dt IS NULL THEN 'bad_date'
              WHEN banner IS NULL OR banner = 0 THEN 'bad_banner'
              WHEN deal IS NULL OR deal = '' THEN 'no_deal'
              WHEN bid_text IS NOT NULL AND bid_text <> '' AND bid IS NULL THEN 'bad_bid'
              WHEN result IS NULL THEN 'no_result' END AS reason
  FROM b)
SELECT * FROM q WHERE reason IS NOT NULL"""

BID_REQUEST_FANOUT_DAILY_SQL = f"""WITH r AS (
  SELECT {S.bid_day(S.clean('time_stamp'))} AS dt, {S.clean('request_id')} AS request_id,
         COUNT(DISTINCT rawid) AS buyers
  FROM bid_log
  WHERE {S.clean('request_id')} IS NOT NULL AND {S.clean('request_id')} <> ''
  GROUP BY 1, 2)
SELECT dt, COUNT(*) AS requests, CAST(SUM(buyers) AS BIGINT) AS buyer_lines,
       MAX(buyers) AS max_buyers, COUNT(*) FILTER (WHERE buyers > 1) AS multi_buyer_requests
FROM r GROUP BY 1"""
