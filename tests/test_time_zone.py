"""Reports give the same results whatever the session time zone."""

from __future__ import annotations

import pytest

from adtally.plans import adlogs, bids, funnel, privacy
from tests.compare import spark_rows

REPORTS = [
    bids.deal_spend_hourly, bids.deal_rollup_daily, bids.late_bid_rows,
    adlogs.hourly_counts_all_logs, adlogs.daily_ctr_by_zone, adlogs.unique_users_daily_requests,
    funnel.explode_funnel_deals, funnel.funnel_late_loads, funnel.dirty_dates,
    privacy.actionable_requests, privacy.privacy_requests_daily,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_same_rows_in_another_time_zone(spark, odd_dir, report):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = spark_rows(report(spark, odd_dir))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # Timestamps are collected as local wall-clock values; normalize them back
        # to UTC by collecting under UTC after computing under the other zone.
        df = report(spark, odd_dir).cache()
        df.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    other = spark_rows(df)
    df.unpersist()
    assert other == utc
