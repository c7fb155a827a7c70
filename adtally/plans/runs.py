"""One-call runs of the batch and streaming jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``, runs the job into a new run folder
under the session's shared checkpoint folder (see ``adtally.storage``), and
returns what the job wrote, read back with its declared schema. Ledgers are
read from the folder's ledger table plus the run's own ledger folder, and
appended only to the latter, so input tables are never modified.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs import hourly as H
from adtally.jobs import rollup as R
from adtally.jobs.bid_table import BID_TABLE_SCHEMA, read_bid_table, write_bid_table
from adtally.jobs.day_refresh import read_daily_totals, refresh_bid_days
from adtally.jobs.erasure import USER_TABLES, current_tables, erase_users, remaining_rows
from adtally.jobs.explosion import daily_deal_explosion_job as _explosion_job
from adtally.jobs.explosion import rebuilt_rows
from adtally.jobs.landed_bids import add_landed_bids, table_lines
from adtally.jobs.privacy import privacy_access_job as _privacy_job
from adtally.jobs.quarantine import ad_log_quarantine_job as _ad_quarantine_job
from adtally.jobs.quarantine import bid_log_quarantine_job as _bid_quarantine_job
from adtally.jobs.quarantine import read_quarantine
from adtally.operators import adlogs as A
from adtally.operators.funnel import explode_funnel_deals
from adtally.plans.adlogs import LOG_TABLES
from adtally.plans import sql_snippets as SQL
from adtally.plans.funnel import HISTORY_DEPTH, RUN_DATE
from adtally.plans.files import BID_FILE_PREFIX, BID_FILE_SUFFIX
from adtally.sources import name_request_cells, read_table, table_path
from adtally.sources.files import recent_files
from adtally.storage import run_database, run_dir
from adtally.streaming import jobs as S
from adtally.streaming.sources import parquet_stream, table_schema


#: Bytes in GiB up to which a landed batch gets the least number of hash buckets.
LANDED_BATCH_GB = 0.002


def _ledger_sources(data_dir: str, run: str, table: str) -> tuple[list[str], str]:
    own = f"{run}/{table}"
    return [table_path(data_dir, table), own], own


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table stored as one file or as a folder of part files.

    A file stream takes a single file only through a pattern, hence ``parque[t]``.
    """
    path = table_path(data_dir, table)
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", table_schema(spark, path))


# ------------------------------------------------------------------ rollups

def deal_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up unprocessed bid files, append the batch, mark the files; return the batch."""
    run = run_dir(spark, "deal_rollup_job")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    result = R.deal_rollup_job(spark, read_table(spark, data_dir, "bid_log"), ledgers, own,
                               f"{run}/out")
    if not result.outputs:
        return spark.createDataFrame([], R.ROLLUP_SCHEMA)
    return R.read_rollup_json(spark, result.outputs[0])


def landed_files_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the recent files of the landing listing that no run has processed; return the batch."""
    run = run_dir(spark, "landed_files_rollup_job")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    landed = recent_files(read_table(spark, data_dir, "landing_files"), RUN_DATE, HISTORY_DEPTH,
                          BID_FILE_PREFIX, BID_FILE_SUFFIX)
    result = R.deal_rollup_job(spark, read_table(spark, data_dir, "bid_log"), ledgers, own,
                               f"{run}/out", manifest=landed)
    if not result.outputs:
        return spark.createDataFrame([], R.ROLLUP_SCHEMA)
    return R.read_rollup_json(spark, result.outputs[0])


def rollup_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the pending backlog in rounds of twenty files; return every round."""
    run = run_dir(spark, "rollup_catchup")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    result = R.rollup_catchup(spark, read_table(spark, data_dir, "bid_log"), ledgers, own,
                              f"{run}/rounds", round_size=20)
    if not result.outputs:
        return spark.createDataFrame([], R.ROUND_SCHEMA)
    return R.read_rounds(spark, result.folder)


def deal_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending files into the running totals until none is pending; return the totals."""
    run = run_dir(spark, "deal_totals_upsert")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    bids = read_table(spark, data_dir, "bid_log")
    while R.deal_totals_upsert(spark, bids, ledgers, own, f"{run}/totals").files:
        pass
    return R.current_totals(spark, f"{run}/totals")


def bid_day_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily totals of every bid day that unprocessed files touch; return these days' totals."""
    run = run_dir(spark, "bid_day_refresh")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    refresh_bid_days(spark, read_table(spark, data_dir, "bid_log"), ledgers, own, f"{run}/daily_totals")
    return read_daily_totals(spark, f"{run}/daily_totals")


# ----------------------------------------------------------- daily rebuild

def daily_deal_explosion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dirty days of the exploded-deal table; return their rows."""
    run = run_dir(spark, "daily_deal_explosion")
    ledgers, own = _ledger_sources(data_dir, run, "day_ledger")
    funnel = read_table(spark, data_dir, "request_funnel")
    table = f"{run_database(spark)}.deal_explosion_{uuid.uuid4().hex[:12]}"
    result = _explosion_job(spark, funnel, ledgers, own, table, f"{run}/deal_explosion",
                            RUN_DATE, HISTORY_DEPTH)
    columns = explode_funnel_deals(funnel).columns
    return rebuilt_rows(spark, table, result.days, columns)


# ------------------------------------------------------------ hourly counts

def _hourly(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    run = run_dir(spark, f"hourly_{log}_counts")
    H.hourly_counts_job(read_table(spark, data_dir, LOG_TABLES[log]), A.LAYOUTS[log],
                        f"{run}/counts")
    return H.read_counts(spark, f"{run}/counts")


def hourly_request_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly request counts as range-split gzip JSON; return them read back."""
    return _hourly(spark, data_dir, "requests")


def hourly_click_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly click counts as range-split gzip JSON; return them read back."""
    return _hourly(spark, data_dir, "clicks")


def hourly_impression_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly impression counts as range-split gzip JSON; return them read back."""
    return _hourly(spark, data_dir, "impressions")


def hourly_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly event counts (all types) as range-split gzip JSON; return them."""
    return _hourly(spark, data_dir, "events")


def hourly_complete_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly completed-view counts as range-split gzip JSON; return them."""
    run = run_dir(spark, "hourly_complete_event_counts")
    H.hourly_event_counts_job(read_table(spark, data_dir, "ad_events"), f"{run}/counts")
    return H.read_counts(spark, f"{run}/counts", with_event_type=True)


# ------------------------------------------------------- bid table and QA

def bid_log_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed bid table as Parquet by day; return it read back."""
    run = run_dir(spark, "bid_log_to_parquet")
    write_bid_table(read_table(spark, data_dir, "bid_log"), f"{run}/bid_table")
    return read_bid_table(spark, f"{run}/bid_table")


def landed_bids_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recently landed files that no run has taken to the typed bid table; return the lines added."""
    run = run_dir(spark, "landed_bids_to_parquet")
    ledgers, own = _ledger_sources(data_dir, run, "file_ledger")
    landed = recent_files(read_table(spark, data_dir, "landing_files"), RUN_DATE, HISTORY_DEPTH,
                          BID_FILE_PREFIX, BID_FILE_SUFFIX)
    bids = spark.read.option("ignoreCorruptFiles", "true").parquet(table_path(data_dir, "bid_log"))
    added = add_landed_bids(spark, landed, table_lines(bids), ledgers, own, f"{run}/bid_table", LANDED_BATCH_GB)
    if not added.batches:
        return spark.createDataFrame([], BID_TABLE_SCHEMA)
    return read_bid_table(spark, f"{run}/bid_table")


def bid_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing bid lines and store clean ones typed; return the quarantine."""
    run = run_dir(spark, "bid_log_quarantine")
    _bid_quarantine_job(read_table(spark, data_dir, "bid_log"), f"{run}/quarantine",
                        f"{run}/bid_table")
    return read_quarantine(spark, f"{run}/quarantine", ["rawid", "src_file", "reason"])


def ad_log_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dropped ad-log lines by log; return the quarantine."""
    run = run_dir(spark, "ad_log_quarantine")
    logs = {log: read_table(spark, data_dir, t) for log, t in LOG_TABLES.items()}
    _ad_quarantine_job(logs, f"{run}/quarantine")
    return read_quarantine(spark, f"{run}/quarantine", ["log", "line_id", "reason"])


# ------------------------------------------------------------------ privacy

def privacy_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the request file as a new managed table; return the ids asking for access."""
    stamp = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"
    table = f"{run_database(spark)}.privacy_requests_{stamp}"
    requests = name_request_cells(read_table(spark, data_dir, "privacy_requests"))
    return _privacy_job(spark, requests, table)


def privacy_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the logs and devices without the users who asked for deletion; return all remaining rows."""
    root = run_dir(spark, "privacy_erasure")
    requests = name_request_cells(read_table(spark, data_dir, "privacy_requests"))
    erase_users(spark, requests, {name: read_table(spark, data_dir, name) for name in USER_TABLES}, root)
    return remaining_rows(current_tables(spark, root))


# ---------------------------------------------------------------- streaming

def deal_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bid log's files through the rollup; return the batch outputs summed."""
    run = run_dir(spark, "deal_rollup_stream")
    q = S.deal_rollup_stream(_stream_of(spark, data_dir, "bid_log"), f"{run}/out",
                             f"{run}/checkpoint")
    S.run_until_done(q)
    return S.read_stream_rollup(spark, f"{run}/out")


def hourly_request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request lines into hourly counts kept current; return the counts."""
    run = run_dir(spark, "hourly_request_counts_stream")
    q = S.hourly_counts_stream(_stream_of(spark, data_dir, "ad_requests"), f"{run}/out",
                               f"{run}/checkpoint")
    S.run_until_done(q)
    return S.read_current_counts(spark, f"{run}/out")


def notification_manifest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications into manifest rows; return the rows written."""
    run = run_dir(spark, "notification_manifest_stream")
    q = S.notification_manifest_stream(_stream_of(spark, data_dir, "storage_notifications"),
                                       f"{run}/out", f"{run}/checkpoint")
    S.run_until_done(q)
    return S.read_manifest(spark, f"{run}/out")


def privacy_access_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request lines into the request table; return the access ids emitted."""
    run = run_dir(spark, "privacy_access_stream")
    q = S.privacy_access_stream(_stream_of(spark, data_dir, "privacy_requests"),
                                f"{run}/requests", f"{run}/ids", f"{run}/checkpoint")
    S.run_until_done(q)
    return S.read_access_ids(spark, f"{run}/ids")



# --------------------------------------------------------- reference SQL
# What the rollup jobs return, stated over the raw tables (DuckDB).

_PENDING_CTE = """pending AS (
  SELECT DISTINCT src_file AS path FROM bid_log
  WHERE src_file NOT IN (SELECT path FROM file_ledger WHERE job = 'deal_rollup'))"""

PENDING_FILES_ROLLUP_SQL = f"""WITH {_PENDING_CTE}, {SQL.BIDS_CTE}
SELECT deal AS thirdPartyDealId,
       SUM(CASE WHEN resp THEN bid ELSE 0.0 END) AS accumulatingPrice,
       banner AS bannerId,
       CAST(COUNT(result) AS INTEGER) AS totalRequests,
       CAST(COUNT(*) FILTER (WHERE resp) AS INTEGER) AS totalResponses
FROM b WHERE {SQL.VALID_DEAL} AND src_file IN (SELECT path FROM pending)
GROUP BY deal, banner"""

LANDED_FILES_ROLLUP_SQL = PENDING_FILES_ROLLUP_SQL.replace(_PENDING_CTE, f"""pending AS (
  SELECT path FROM landing_files
  WHERE path LIKE '{BID_FILE_PREFIX}%' AND path LIKE '%{BID_FILE_SUFFIX}'
    AND TRY_STRPTIME(regexp_extract(path, '/dt=([0-9]{{8}})/', 1), '%Y%m%d')
        BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'
    AND path NOT IN (SELECT path FROM file_ledger WHERE job = 'deal_rollup'))""")

ROLLUP_CATCHUP_SQL = f"""WITH {_PENDING_CTE},
rounds AS (
  SELECT path, CAST((ROW_NUMBER() OVER (ORDER BY path) - 1) // 20 + 1 AS INTEGER) AS round
  FROM pending),
{SQL.BIDS_CTE}
SELECT r.round, deal AS thirdPartyDealId,
       SUM(CASE WHEN resp THEN bid ELSE 0.0 END) AS accumulatingPrice,
       banner AS bannerId,
       CAST(COUNT(result) AS INTEGER) AS totalRequests,
       CAST(COUNT(*) FILTER (WHERE resp) AS INTEGER) AS totalResponses
FROM b JOIN rounds r ON b.src_file = r.path
WHERE {SQL.VALID_DEAL}
GROUP BY r.round, deal, banner"""

BID_DAY_REFRESH_SQL = f"""WITH {_PENDING_CTE}, {SQL.BIDS_CTE},
touched AS (SELECT DISTINCT dt FROM b WHERE src_file IN (SELECT path FROM pending))
SELECT b.dt, deal AS thirdPartyDealId,
       SUM(CASE WHEN resp THEN bid ELSE 0.0 END) AS accumulatingPrice,
       banner AS bannerId,
       CAST(COUNT(result) AS INTEGER) AS totalRequests,
       CAST(COUNT(*) FILTER (WHERE resp) AS INTEGER) AS totalResponses
FROM b JOIN touched ON b.dt IS NOT DISTINCT FROM touched.dt
WHERE {SQL.VALID_DEAL}
GROUP BY b.dt, deal, banner"""

PRIVACY_ERASURE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS log, {line} AS line_id, {user} AS user_id FROM {name}
WHERE COALESCE(trim({user}), '') IN ('', '\\N') OR trim({user}) NOT IN (
  SELECT id FROM privacy_requests WHERE action = 'delete' AND id IS NOT NULL AND id NOT IN ('', 'N/A'))"""
    for name, (line, user) in USER_TABLES.items())
