"""Each report equals its DuckDB reference SQL, as a multiset of rows."""

from __future__ import annotations

import pytest

from adtally.plans import adlogs, bids, files, funnel, privacy, runs
from tests.compare import diff, duck_rows, duckdb_connection, spark_rows

PAIRS = {
    "duplicate_batch_detection": (files.duplicate_batch_detection, files.DUPLICATE_BATCH_DETECTION_SQL),
    "bid_day_refresh": (runs.bid_day_refresh_job, runs.BID_DAY_REFRESH_SQL),
    "privacy_erasure": (runs.privacy_erasure_job, runs.PRIVACY_ERASURE_SQL),
    "landing_reconciliation": (files.landing_reconciliation, files.LANDING_RECONCILIATION_SQL),
    "landed_files_rollup": (runs.landed_files_rollup_job, runs.LANDED_FILES_ROLLUP_SQL),
    "deal_rollup": (bids.deal_rollup, bids.DEAL_ROLLUP_SQL),
    "valid_deal_bids": (bids.valid_deal_bids, bids.VALID_DEAL_BIDS_SQL),
    "deal_rollup_daily": (bids.deal_rollup_daily, bids.DEAL_ROLLUP_DAILY_SQL),
    "deal_rollup_by_file": (bids.deal_rollup_by_file, bids.DEAL_ROLLUP_BY_FILE_SQL),
    "dsp_daily_summary": (bids.dsp_daily_summary, bids.DSP_DAILY_SUMMARY_SQL),
    "top_deals_by_spend_daily": (bids.top_deals_by_spend_daily,
                                 bids.TOP_DEALS_BY_SPEND_DAILY_SQL),
    "deal_spend_by_country": (bids.deal_spend_by_country, bids.DEAL_SPEND_BY_COUNTRY_SQL),
    "bids_below_floor": (bids.bids_below_floor, bids.BIDS_BELOW_FLOOR_SQL),
    "publisher_daily_revenue": (bids.publisher_daily_revenue, bids.PUBLISHER_DAILY_REVENUE_SQL),
    "late_bid_rows": (bids.late_bid_rows, bids.LATE_BID_ROWS_SQL),
    "duplicate_bid_lines": (bids.duplicate_bid_lines, bids.DUPLICATE_BID_LINES_SQL),
    "distinct_users_per_deal": (bids.distinct_users_per_deal, bids.DISTINCT_USERS_PER_DEAL_SQL),
    "deal_win_rate_daily": (bids.deal_win_rate_daily, bids.DEAL_WIN_RATE_DAILY_SQL),
    "deal_spend_hourly": (bids.deal_spend_hourly, bids.DEAL_SPEND_HOURLY_SQL),
    "parse_ad_requests": (adlogs.parse_ad_requests, adlogs.PARSE_AD_REQUESTS_SQL),
    "hourly_ctr_by_banner": (adlogs.hourly_ctr_by_banner, adlogs.HOURLY_CTR_BY_BANNER_SQL),
    "daily_ctr_by_zone": (adlogs.daily_ctr_by_zone, adlogs.DAILY_CTR_BY_ZONE_SQL),
    "request_fill_rate_hourly": (adlogs.request_fill_rate_hourly,
                                 adlogs.REQUEST_FILL_RATE_HOURLY_SQL),
    "video_completion_rate_daily": (adlogs.video_completion_rate_daily,
                                    adlogs.VIDEO_COMPLETION_RATE_DAILY_SQL),
    "daily_event_counts": (adlogs.daily_event_counts, adlogs.DAILY_EVENT_COUNTS_SQL),
    "hourly_counts_all_logs": (adlogs.hourly_counts_all_logs, adlogs.HOURLY_COUNTS_ALL_LOGS_SQL),
    "ad_log_quarantine": (adlogs.ad_log_quarantine, adlogs.AD_LOG_QUARANTINE_SQL),
    "unique_users_daily_requests": (adlogs.unique_users_daily_requests,
                                    adlogs.UNIQUE_USERS_DAILY_REQUESTS_SQL),
    "hourly_complete_event_counts": (adlogs.hourly_complete_event_counts,
                                     adlogs.HOURLY_COMPLETE_EVENT_COUNTS_SQL),
    "explode_funnel_deals": (funnel.explode_funnel_deals, funnel.EXPLODE_FUNNEL_DEALS_SQL),
    "dirty_dates": (funnel.dirty_dates, funnel.DIRTY_DATES_SQL),
    "deal_daily_delivery": (funnel.deal_daily_delivery, funnel.DEAL_DAILY_DELIVERY_SQL),
    "deal_floor_summary": (funnel.deal_floor_summary, funnel.DEAL_FLOOR_SUMMARY_SQL),
    "programmatic_share_daily": (funnel.programmatic_share_daily,
                                 funnel.PROGRAMMATIC_SHARE_DAILY_SQL),
    "viewability_by_deal_daily": (funnel.viewability_by_deal_daily,
                                  funnel.VIEWABILITY_BY_DEAL_DAILY_SQL),
    "funnel_late_loads": (funnel.funnel_late_loads, funnel.FUNNEL_LATE_LOADS_SQL),
    "dropped_funnel_requests": (funnel.dropped_funnel_requests,
                                funnel.DROPPED_FUNNEL_REQUESTS_SQL),
    "access_request_ids": (privacy.access_request_ids, privacy.ACCESS_REQUEST_IDS_SQL),
    "privacy_device_match": (privacy.privacy_device_match, privacy.PRIVACY_DEVICE_MATCH_SQL),
    "actionable_requests": (privacy.actionable_requests, privacy.ACTIONABLE_REQUESTS_SQL),
    "privacy_user_bid_rows": (privacy.privacy_user_bid_rows, privacy.PRIVACY_USER_BID_ROWS_SQL),
    "privacy_user_activity": (privacy.privacy_user_activity, privacy.PRIVACY_USER_ACTIVITY_SQL),
    "privacy_requests_daily": (privacy.privacy_requests_daily,
                               privacy.PRIVACY_REQUESTS_DAILY_SQL),
    "unmatched_access_requests": (privacy.unmatched_access_requests,
                                  privacy.UNMATCHED_ACCESS_REQUESTS_SQL),
    "notification_file_manifest": (files.notification_file_manifest,
                                   files.NOTIFICATION_FILE_MANIFEST_SQL),
    "new_files": (files.new_files, files.NEW_FILES_SQL),
    "batch_stats": (files.batch_stats, files.BATCH_STATS_SQL),
    "files_pending_by_day": (files.files_pending_by_day, files.FILES_PENDING_BY_DAY_SQL),
    "stale_ledger_entries": (files.stale_ledger_entries, files.STALE_LEDGER_ENTRIES_SQL),
    # Jobs and streams: what they write, read back, equals the same statement.
    "hourly_request_counts_job": (runs.hourly_request_counts_job,
                                  adlogs.HOURLY_REQUEST_COUNTS_SQL),
    "hourly_click_counts_job": (runs.hourly_click_counts_job, adlogs.HOURLY_CLICK_COUNTS_SQL),
    "hourly_impression_counts_job": (runs.hourly_impression_counts_job,
                                     adlogs.HOURLY_IMPRESSION_COUNTS_SQL),
    "hourly_event_counts_job": (runs.hourly_event_counts_job, adlogs.HOURLY_EVENT_COUNTS_SQL),
    "hourly_complete_event_counts_job": (runs.hourly_complete_event_counts_job,
                                         adlogs.HOURLY_COMPLETE_EVENT_COUNTS_SQL),
    "ad_log_quarantine_job": (runs.ad_log_quarantine_job, adlogs.AD_LOG_QUARANTINE_SQL),
    "daily_deal_explosion_job": (runs.daily_deal_explosion_job, funnel.DAILY_DEAL_EXPLOSION_SQL),
    "privacy_access_job": (runs.privacy_access_job, privacy.ACCESS_REQUEST_IDS_SQL),
    "hourly_request_counts_stream": (runs.hourly_request_counts_stream,
                                     adlogs.HOURLY_REQUEST_COUNTS_SQL),
    "notification_manifest_stream": (runs.notification_manifest_stream,
                                     files.NOTIFICATION_FILE_MANIFEST_SQL),
    "privacy_access_stream": (runs.privacy_access_stream, privacy.ACCESS_REQUEST_IDS_SQL),
    "deal_rollup_stream": (runs.deal_rollup_stream, bids.DEAL_ROLLUP_SQL),
    "recent_file_manifest": (files.recent_file_manifest, files.RECENT_FILE_MANIFEST_SQL),
    "malformed_notifications": (files.malformed_notifications,
                                files.MALFORMED_NOTIFICATIONS_SQL),
    "deal_rollup_job": (runs.deal_rollup_job, runs.PENDING_FILES_ROLLUP_SQL),
    "deal_totals_upsert": (runs.deal_totals_upsert, runs.PENDING_FILES_ROLLUP_SQL),
    "rollup_catchup": (runs.rollup_catchup, runs.ROLLUP_CATCHUP_SQL),
    "bid_file_summary": (bids.bid_file_summary, bids.BID_FILE_SUMMARY_SQL),
    "bid_log_quarantine": (runs.bid_log_quarantine, bids.BID_LOG_QUARANTINE_SQL),
    "bid_request_fanout_daily": (bids.bid_request_fanout_daily,
                                 bids.BID_REQUEST_FANOUT_DAILY_SQL),
    "deal_selection_rate_daily": (funnel.deal_selection_rate_daily,
                                  funnel.DEAL_SELECTION_RATE_DAILY_SQL),
}


def _check(spark, data_dir: str, name: str) -> None:
    fn, sql = PAIRS[name]
    df = fn(spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duckdb_connection(data_dir), sql, df.columns)
    assert got == want, f"{name}\n{diff(got, want)}"


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_parse_bid_log_matches_sql_apart_from_hash(spark, odd_dir):
    df = bids.parse_bid_log(spark, odd_dir).drop("hash_partition")
    got = spark_rows(df)
    want = duck_rows(duckdb_connection(odd_dir), bids.PARSE_BID_LOG_SQL, df.columns)
    assert got == want, diff(got, want)
