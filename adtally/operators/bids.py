"""Bid-log operators: typing raw lines, valid deal rows and spend rollups.

A raw bid log has 41 text columns (see ``adtally.sources.tsv.BID_LOG_COLUMNS``)
and usually a ``src_file`` column naming the file a line came from. Cell rules,
applied before any other logic: an empty cell is NULL, the ``\\N`` marker
becomes ``''``, and text is trimmed of spaces.

A *response* is a row whose bid is above 0 and whose result is exactly
``'success'``. A *request* is a row whose result is not NULL (so a ``\\N``
result counts and an empty one does not).

All operators are narrow projections or hash aggregations with partial
(map-side) aggregation, so a hot deal that holds a large share of the rows is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import (
    DEFAULT_BUCKETS,
    bid_day_key,
    bid_hour_millis,
    clean_text,
    country_bucket,
    day_key_to_date,
    first_digits_int,
    hash_bucket,
    lenient_double,
    lenient_int,
    path_day_key,
    ratio,
    unmark,
)
from adtally.operators.urls import url_params
from adtally.sources.tsv import BID_LOG_COLUMNS

# Columns typed as int (lenient cast) and as double in the typed bid table.
INT_COLUMNS = frozenset({
    "publisherid", "variant_id", "width", "height", "auction_win",
    "device_type", "dma", "iiq_status_code",
})
DOUBLE_COLUMNS = frozenset({"original_price", "bid", "floor_price", "open_market_floor_price"})
RESPONSE_RESULT = "success"
ROLLUP_COLUMNS = ("thirdPartyDealId", "accumulatingPrice", "bannerId",
                  "totalRequests", "totalResponses")


# ---------------------------------------------------------------- expressions

def deal_col() -> Column:
    """The cleaned deal id."""
    return clean_text("deal_id")


def banner_col() -> Column:
    """The banner id: first run of digits of the cell."""
    return first_digits_int(unmark("banner_id"))


def bid_col() -> Column:
    """The cleaned bid as a double, NULL when not numeric."""
    return lenient_double(clean_text("bid"))


def result_col() -> Column:
    """The cleaned result text."""
    return clean_text("result")


def day_col() -> Column:
    """The bid day ``yyyyMMdd`` of the time stamp."""
    return bid_day_key(clean_text("time_stamp"))


def is_response(bid: Column, result: Column) -> Column:
    """True for a response; NULL-safe (a NULL bid or result is not a response)."""
    return F.coalesce((bid > 0) & (result == RESPONSE_RESULT), F.lit(False))


def is_valid_deal(banner: Column, deal: Column) -> Column:
    """A positive banner and a deal that is neither NULL nor empty."""
    return (banner > 0) & deal.isNotNull() & (deal != "")


# ------------------------------------------------------------ row transforms

def blank_null_markers(df: DataFrame) -> DataFrame:
    """In every string column, a cell equal to ``\\N`` becomes ``''`` (not NULL)."""
    cols = [F.when(F.col(f.name) == "\\N", F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def with_day_key(df: DataFrame, col: str = "time_stamp", out: str = "dt") -> DataFrame:
    """Adds the ``yyyyMMdd`` key of the leading ``M/d/yyyy`` date of ``col``."""
    return df.withColumn(out, bid_day_key(clean_text(col)))


def with_hash_bucket(df: DataFrame, col: str = "request_id", n: int = DEFAULT_BUCKETS,
                     out: str = "hash_partition") -> DataFrame:
    """Adds the Murmur3 bucket of the untrimmed ``col`` (after the cell rules)."""
    return df.withColumn(out, hash_bucket(unmark(col), n))


# ------------------------------------------------------------------- typing

def parse_bid_log(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Type raw bid lines into the 43-column bid table; no row is dropped.

    Strings are cleaned and trimmed; ``banner_id`` is its first run of digits;
    the int columns accept a sign and drop a fraction; doubles are NULL when
    not numeric. ``dt`` is the leading ``M/d/yyyy`` date as ``yyyyMMdd`` and
    ``hash_partition`` buckets the *untrimmed* request id.
    """
    cols = []
    for name in BID_LOG_COLUMNS:
        text = clean_text(name)
        if name == "banner_id":
            expr = banner_col()
        elif name in INT_COLUMNS:
            expr = lenient_int(text)
        elif name in DOUBLE_COLUMNS:
            expr = lenient_double(text)
        else:
            expr = text
        cols.append(expr.alias(name))
    cols.append(day_col().alias("dt"))
    cols.append(hash_bucket(unmark("request_id"), buckets).alias("hash_partition"))
    return raw.select(*cols)


def valid_deal_bids(raw: DataFrame) -> DataFrame:
    """Lines with a usable deal and banner: rawid, deal_id, banner_id, bid, result."""
    return (raw.select(F.col("rawid"), deal_col().alias("deal_id"),
                       banner_col().alias("banner_id"), bid_col().alias("bid"),
                       result_col().alias("result"))
            .where(is_valid_deal(F.col("banner_id"), F.col("deal_id"))))


# ------------------------------------------------------------------ rollups

def _measures(bid: str = "bid", result: str = "result") -> list[Column]:
    resp = is_response(F.col(bid), F.col(result))
    return [
        F.sum(F.when(resp, F.col(bid)).otherwise(F.lit(0.0))).alias("accumulatingPrice"),
        F.count(result).cast("int").alias("totalRequests"),
        F.count_if(resp).cast("int").alias("totalResponses"),
    ]


def deal_rollup(raw: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Spend, requests and responses per deal and banner (optionally per ``by`` too).

    ``accumulatingPrice`` sums response bids (0.0 when none); ``totalRequests``
    counts rows with a non-NULL result; ``totalResponses`` counts responses.
    Summing the rollups of any split of the lines gives the rollup of all lines.
    """
    extra = [F.col(b) if isinstance(b, str) else b for b in by]
    valid = (raw.select(*extra, deal_col().alias("thirdPartyDealId"),
                        banner_col().alias("bannerId"), bid_col().alias("bid"),
                        result_col().alias("result"))
             .where(is_valid_deal(F.col("bannerId"), F.col("thirdPartyDealId"))))
    keys = [c for c in valid.columns if c not in ("bid", "result", "thirdPartyDealId", "bannerId")]
    return (valid.groupBy(*keys, "thirdPartyDealId", "bannerId")
            .agg(*_measures())
            .select(*keys, *ROLLUP_COLUMNS))


def sum_rollups(rollups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add up rollup rows per deal and banner (for batches, files or rounds)."""
    return (rollups.groupBy(*by, "thirdPartyDealId", "bannerId")
            .agg(F.sum("accumulatingPrice").alias("accumulatingPrice"),
                 F.sum("totalRequests").cast("int").alias("totalRequests"),
                 F.sum("totalResponses").cast("int").alias("totalResponses"))
            .select(*by, *ROLLUP_COLUMNS))


def _traffic(raw: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Requests, responses and spend per arbitrary keys, over all rows."""
    bid, result = bid_col(), result_col()
    resp = is_response(bid, result)
    return (raw.select(*[c.alias(k) for k, c in keys.items()],
                       result.alias("result"), resp.alias("resp"),
                       F.when(resp, bid).alias("resp_bid"))
            .groupBy(*keys)
            .agg(F.count("result").alias("requests"),
                 F.count_if("resp").alias("responses"),
                 F.coalesce(F.sum("resp_bid"), F.lit(0.0)).alias("spend")))


def dsp_daily_summary(raw: DataFrame) -> DataFrame:
    """Per day and buyer platform: requests, responses, response rate and spend."""
    t = _traffic(raw, {"dt": day_col(), "dsp": clean_text("dsp")})
    return t.select("dt", "dsp", "requests", "responses",
                    ratio("responses", "requests").alias("response_rate"), "spend")


def publisher_daily_revenue(raw: DataFrame) -> DataFrame:
    """Per day and publisher: requests, responses and spend."""
    t = _traffic(raw, {"dt": day_col(), "publisher_id": lenient_int(clean_text("publisherid"))})
    return t.select("dt", "publisher_id", "requests", "responses", "spend")


def _valid_traffic(raw: DataFrame, keys: dict[str, Column]) -> DataFrame:
    deal, banner = deal_col(), banner_col()
    return _traffic(raw.where(is_valid_deal(banner, deal)), keys)


def deal_spend_by_country(raw: DataFrame) -> DataFrame:
    """Spend, requests and responses per deal and country bucket."""
    t = _valid_traffic(raw, {"deal_id": deal_col(),
                             "country_bucket": country_bucket(clean_text("country"))})
    return t.select("deal_id", "country_bucket", "requests", "responses", "spend")


def deal_spend_hourly(raw: DataFrame) -> DataFrame:
    """Spend, requests and responses per UTC hour and deal, for intraday pacing."""
    t = _valid_traffic(raw, {"hour_start": bid_hour_millis(clean_text("time_stamp")),
                             "deal_id": deal_col()})
    return t.select("hour_start", "deal_id", "requests", "responses", "spend")


def top_k_per_group(df: DataFrame, group: str, item: str, score: str, k: int,
                    fanout: int = 64) -> DataFrame:
    """Rows whose ``rank`` (1 + rows of the group with a strictly higher score) is <= k.

    Exact, in two levels, so no task sorts a whole large group: first rank
    inside (group, hash bucket of ``item``) and keep each bucket's top ``k`` with
    ties, then rank those few survivors per group. A row in a group's top ``k``
    has fewer than ``k`` higher rows in the whole group, so also in its bucket.
    """
    bucket = F.pmod(F.xxhash64(item), F.lit(fanout))
    local = Window.partitionBy(group, "_bucket").orderBy(F.col(score).desc())
    overall = Window.partitionBy(group).orderBy(F.col(score).desc())
    return (df.withColumn("_bucket", bucket)
            .withColumn("_local", F.rank().over(local))
            .where(F.col("_local") <= k)
            .withColumn("rank", F.rank().over(overall).cast("int"))
            .where(F.col("rank") <= k)
            .drop("_bucket", "_local"))


def top_deals_by_spend_daily(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` deals with the highest spend (rounded to cents); ties kept."""
    t = _valid_traffic(raw, {"dt": day_col(), "deal_id": deal_col()})
    spend = (t.where(F.col("dt").isNotNull())
             .select("dt", "deal_id", F.round("spend", 2).alias("spend"))
             .where(F.col("spend") != 0))
    return top_k_per_group(spend, "dt", "deal_id", "spend", k).select(
        "dt", "deal_id", "spend", "rank")


def bids_below_floor(raw: DataFrame) -> DataFrame:
    """Per deal with responses: how many responses bid under the floor, and by how much."""
    deal, banner, bid, result = deal_col(), banner_col(), bid_col(), result_col()
    floor = lenient_double(clean_text("floor_price"))
    resp = is_response(bid, result)
    below = resp & floor.isNotNull() & (bid < floor)
    return (raw.where(is_valid_deal(banner, deal) & resp)
            .select(deal.alias("deal_id"), below.alias("below"),
                    F.when(below, floor - bid).alias("gap"))
            .groupBy("deal_id")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if("below").alias("below_floor"),
                 F.coalesce(F.sum("gap"), F.lit(0.0)).alias("shortfall")))


def deal_win_rate_daily(raw: DataFrame) -> DataFrame:
    """Per day and deal: responses, auctions won among them and the win rate."""
    deal, banner, bid, result = deal_col(), banner_col(), bid_col(), result_col()
    resp = is_response(bid, result)
    won = resp & F.coalesce(lenient_int(clean_text("auction_win")) == 1, F.lit(False))
    return (raw.where(is_valid_deal(banner, deal))
            .select(day_col().alias("dt"), deal.alias("deal_id"),
                    resp.alias("resp"), won.alias("won"))
            .groupBy("dt", "deal_id")
            .agg(F.count_if("resp").alias("responses"), F.count_if("won").alias("wins"))
            .withColumn("win_rate", ratio("wins", "responses")))


# ------------------------------------------------------------ distinct users

def _deal_users(raw: DataFrame) -> DataFrame:
    deal, banner = deal_col(), banner_col()
    user = clean_text("user_id")
    return (raw.where(is_valid_deal(banner, deal))
            .select(deal.alias("deal_id"), F.when(user != "", user).alias("user_id")))


def distinct_users_per_deal(raw: DataFrame) -> DataFrame:
    """Exact distinct users and line count per deal.

    Spark plans ``count(DISTINCT)`` as a two-level aggregation keyed by
    (deal, user) first, so a hot deal is spread over many tasks.
    """
    return (_deal_users(raw).groupBy("deal_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("users")))


def approx_distinct_users_per_deal(raw: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per deal; sketches of small deals stay small."""
    return (_deal_users(raw).groupBy("deal_id")
            .agg(F.coalesce(F.hll_sketch_estimate(
                F.hll_sketch_agg("user_id", F.lit(log2_size))), F.lit(0)).alias("approx_users")))


# ---------------------------------------------------------------- quantiles

def bid_price_quantiles_by_dsp(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of response bids per buyer platform.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    partial sketches, so a hot platform does not gather its rows in one task.
    """
    bid, result = bid_col(), result_col()
    q = F.percentile_approx("bid", [0.5, 0.9, 0.99], accuracy)
    return (raw.where(is_response(bid, result))
            .select(clean_text("dsp").alias("dsp"), bid.alias("bid"))
            .groupBy("dsp")
            .agg(F.count(F.lit(1)).alias("responses"), q.alias("q"))
            .select("dsp", "responses", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def dsp_response_time_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of buyer response time (ms) per platform and day."""
    ms = lenient_int(clean_text("dsp_response_time"))
    q = F.percentile_approx("ms", [0.5, 0.95], accuracy)
    return (raw.select(day_col().alias("dt"), clean_text("dsp").alias("dsp"), ms.alias("ms"))
            .where(F.col("ms") >= 0)
            .groupBy("dt", "dsp")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("dt", "dsp", "lines", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


# ------------------------------------------------------------ data quality

def late_bid_rows(raw: DataFrame) -> DataFrame:
    """Lines whose bid day is before the day their file arrived, with days late."""
    dt = day_col()
    file_dt = path_day_key("src_file")
    lag = F.datediff(day_key_to_date(file_dt), day_key_to_date(dt))
    return (raw.select("rawid", "src_file", dt.alias("dt"), file_dt.alias("file_dt"),
                       lag.alias("days_late"))
            .where(F.col("days_late") >= 1))


def duplicate_bid_lines(raw: DataFrame) -> DataFrame:
    """Groups of identical lines (all columns, NULL equal to NULL) seen more than once.

    Lines differing only by a space or by case stay apart. Only lines whose
    ``rawid`` occurs more than once can have copies, so the full-row grouping
    runs on those candidates alone: the first shuffle carries just ``rawid``
    and a count, and whole rows are shuffled only for the few repeated ids.
    """
    cols = list(raw.columns)
    repeated = (raw.groupBy("rawid").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(F.col("rawid").alias("_rawid")))
    candidates = raw.join(repeated, raw["rawid"].eqNullSafe(repeated["_rawid"]), "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("rawid", "copies"))


def bid_hash_bucket_counts(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Line counts per day and hash bucket, for sizing and balancing partitions."""
    return (raw.select(day_col().alias("dt"),
                       hash_bucket(unmark("request_id"), buckets).alias("hash_partition"))
            .groupBy("dt", "hash_partition").agg(F.count(F.lit(1)).alias("lines")))


QUARANTINE_REASONS = ("bad_date", "bad_banner", "no_deal", "bad_bid", "no_result")


def bid_problem() -> Column:
    """The first failing check of a bid line, NULL when the line is clean."""
    banner, deal = banner_col(), deal_col()
    bid_text = clean_text("bid")
    bad_bid = bid_text.isNotNull() & (bid_text != "") & lenient_double(bid_text).isNull()
    return (F.when(day_col().isNull(), F.lit("bad_date"))
            .when(banner.isNull() | (banner == 0), F.lit("bad_banner"))
            .when(deal.isNull() | (deal == ""), F.lit("no_deal"))
            .when(bad_bid, F.lit("bad_bid"))
            .when(result_col().isNull(), F.lit("no_result")))


def with_bid_problem(raw: DataFrame) -> DataFrame:
    """Adds ``reason``, the first failing validation check (NULL when clean)."""
    return raw.withColumn("reason", bid_problem())


def bid_file_summary(raw: DataFrame) -> DataFrame:
    """Per source file: lines, lines arriving after their bid day, lines failing
    validation, and the first and last bid day, to size batches and spot bad files."""
    dt = day_col()
    file_dt = path_day_key("src_file")
    late = F.coalesce(F.datediff(day_key_to_date(file_dt), day_key_to_date(dt)) >= 1,
                      F.lit(False))
    return (raw.select("src_file", file_dt.alias("file_day"), dt.alias("dt"),
                       late.alias("late"), bid_problem().isNotNull().alias("bad"))
            .groupBy("src_file", "file_day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"),
                 F.count_if("bad").alias("quarantined_lines"),
                 F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))


def bid_request_fanout_daily(raw: DataFrame) -> DataFrame:
    """Per bid day: requests, their buyer lines and how widely requests fan out.

    A request is a cleaned, non-empty ``request_id``; its buyer lines are counted
    by distinct ``rawid`` so redelivered copies count once. ``max_buyers`` is the
    largest fan-out of a request that day and ``multi_buyer_requests`` the
    requests sent to more than one buyer. Lines without a request id are left out.
    """
    req = clean_text("request_id")
    per_request = (raw.where(req.isNotNull() & (req != ""))
                   .select(day_col().alias("dt"), req.alias("request_id"), "rawid")
                   .groupBy("dt", "request_id")
                   .agg(F.count_distinct("rawid").alias("buyers")))
    return (per_request.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("buyers").alias("buyer_lines"),
                 F.max("buyers").alias("max_buyers"),
                 F.count_if(F.col("buyers") > 1).alias("multi_buyer_requests")))


# --------------------------------------------------------------- referrers

def referrer_url_params(raw: DataFrame) -> DataFrame:
    """One row per line and decoded referrer-URL parameter: rawid, name, value."""
    return url_params(raw, "rawid", "referrer_url")
