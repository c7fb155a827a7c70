"""Reports stay exact when one deal, file, user or group of copies holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtally.sources import read_table
from tests.test_reference_sql import PAIRS, _check

SKEW_SENSITIVE = [
    "deal_rollup", "deal_rollup_by_file", "distinct_users_per_deal", "duplicate_bid_lines",
    "top_deals_by_spend_daily", "bid_file_summary", "deal_spend_by_country",
    "bid_request_fanout_daily", "privacy_user_bid_rows",
    "hourly_ctr_by_banner", "hourly_counts_all_logs", "request_fill_rate_hourly",
    "unique_users_daily_requests", "explode_funnel_deals", "deal_daily_delivery",
    "deal_floor_summary",
]
LOG_ZONES = {"ad_requests": "zone_id", "ad_clicks": "zone_id", "ad_impressions": "zone_id",
             "ad_events": "zone_id"}


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_small, tmp_path_factory):
    """The sf0.01 tables with a skewed bid log (made up from the real one)."""
    out = tmp_path_factory.mktemp("skewed")
    raw = read_table(spark, sf_small, "bid_log")
    third = F.pmod(F.xxhash64("rawid"), F.lit(3)) == 0
    hot = (raw.withColumn("deal_id", F.when(third, F.lit("D00042")).otherwise(F.col("deal_id")))
           .withColumn("src_file", F.when(third, F.lit(
               "s3://example-ad-landing/ssp/dt=20240305/hour=01/hot.tsv.gz"))
               .otherwise(F.col("src_file")))
           .withColumn("user_id", F.when(third, F.lit("e5b3ee27eece01def76ff64119800f17"))
                       .otherwise(F.col("user_id"))))
    one_line = hot.where(F.col("rawid") == hot.agg(F.min("rawid")).first()[0]).limit(1)
    copies = (one_line.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(hot.count() // 3))))
              .drop("_n"))
    hot.unionByName(copies).write.parquet(str(out / "bid_log.parquet"))
    for t in ("file_ledger", "privacy_requests", "devices"):
        read_table(spark, sf_small, t).write.parquet(str(out / f"{t}.parquet"))
    # One zone and hour take a third of every ad log.
    for t, zone in LOG_ZONES.items():
        log = read_table(spark, sf_small, t)
        key = log.columns[1]
        hot_log = log.withColumn(zone, F.when(F.pmod(F.xxhash64(key), F.lit(3)) == 0, F.lit("7"))
                                 .otherwise(F.col(zone)))
        hot_log = hot_log.withColumn("ts", F.when(F.col(zone) == "7", F.lit("20240305120000"))
                                     .otherwise(F.col("ts")))
        hot_log.write.parquet(str(out / f"{t}.parquet"))
    # One deal is offered in a third of the requests.
    funnel = read_table(spark, sf_small, "request_funnel")
    (funnel.withColumn("request_deals", F.when(
        F.pmod(F.xxhash64("request_id"), F.lit(3)) == 0, F.array(F.lit("D00042__1.5")))
        .otherwise(F.col("request_deals")))
     .write.parquet(str(out / "request_funnel.parquet")))
    return str(out)


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_exact_under_skew(spark, skewed_dir, name):
    assert name in PAIRS
    _check(spark, skewed_dir, name)
