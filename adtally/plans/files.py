"""Reports over storage notifications, the file ledger and the files seen in the bid log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import ledger as L
from adtally.plans import sql_snippets as S
from adtally.sources import (
    malformed_notifications as _malformed,
    notifications_to_manifest,
    read_table,
    recent_files,
)

# Batch size above which the hash-bucket count grows with the batch, in GiB.
NORMAL_BATCH_GB = 0.1
# Parameters of the recent-file manifest report.
RECENT_RUN_DATE = "20240314"
RECENT_HISTORY_DEPTH = 3
BID_FILE_PREFIX = "s3://example-ad-landing/ssp/"
BID_FILE_SUFFIX = ".tsv.gz"


def notification_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, size)`` of every created file announced by a notification."""
    return notifications_to_manifest(read_table(spark, data_dir, "storage_notifications"))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files the rollup job has not processed yet."""
    return L.new_files(notification_file_manifest(spark, data_dir),
                       read_table(spark, data_dir, "file_ledger"))


def batch_stats(spark: SparkSession, data_dir: str,
                normal_gb: float = NORMAL_BATCH_GB) -> DataFrame:
    """Size of the next batch of new files and the hash-bucket count it calls for."""
    return L.batch_stats(new_files(spark, data_dir), normal_gb)


def recent_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced bid-log files of recent day partitions, by prefix and suffix."""
    return recent_files(notification_file_manifest(spark, data_dir), RECENT_RUN_DATE,
                        RECENT_HISTORY_DEPTH, BID_FILE_PREFIX, BID_FILE_SUFFIX)


def files_pending_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: files in the log, files the rollup has done, files pending."""
    return L.files_pending_by_day(read_table(spark, data_dir, "bid_log"),
                                  read_table(spark, data_dir, "file_ledger"))


def stale_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries for files that no longer appear in the bid log."""
    return L.stale_ledger_entries(read_table(spark, data_dir, "file_ledger"),
                                  read_table(spark, data_dir, "bid_log"))


def malformed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications that announce no created file, with the reason."""
    return _malformed(read_table(spark, data_dir, "storage_notifications"))


def duplicate_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup outputs appended twice: by a run that repeated one which stopped before it marked its files."""
    return L.duplicate_batches(read_table(spark, data_dir, "rollup_batches"),
                               read_table(spark, data_dir, "bid_log"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-log files on which notifications and the bucket listing disagree, with their loaded lines."""
    return L.landing_differences(notification_file_manifest(spark, data_dir),
                                 read_table(spark, data_dir, "landing_files"),
                                 read_table(spark, data_dir, "bid_log"), BID_FILE_PREFIX, BID_FILE_SUFFIX)


# --------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what each report returns.

# Created-object records of each notification (json_extract_string unwraps the
# Message string; malformed JSON yields NULL through try-style casts).
_RECORDS_CTE = """m AS (
  SELECT message_id,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Message') END AS msg
  FROM storage_notifications),
r AS (
  SELECT message_id, unnest(CAST(json_extract(msg, '$.Records') AS JSON[])) AS rec
  FROM m WHERE json_valid(msg)),
p AS (
  SELECT 's3://' || json_extract_string(rec, '$.s3.bucket.name') || '/'
         || CASE WHEN NOT regexp_matches(json_extract_string(rec, '$.s3.object.key'),
                                         '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)')
                 THEN url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' '))
            END AS path,
         TRY_CAST(json_extract(rec, '$.s3.object.size') AS BIGINT) AS size
  FROM r WHERE json_extract_string(rec, '$.eventName') = 'ObjectCreated:Put')"""

NOTIFICATION_FILE_MANIFEST_SQL = (f"WITH {_RECORDS_CTE}\n"
                                  "SELECT path, size FROM p WHERE path IS NOT NULL")

NEW_FILES_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, MAX(size) AS size FROM p
WHERE path IS NOT NULL
  AND path NOT IN (SELECT path FROM file_ledger WHERE job = 'deal_rollup')
GROUP BY path"""

BATCH_STATS_SQL = f"""WITH n AS ({NEW_FILES_SQL}),
s AS (SELECT COUNT(*) AS file_count, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS total_bytes
      FROM n)
SELECT file_count, total_bytes, total_bytes / 1073741824.0 AS gib,
       CAST(CASE WHEN total_bytes / 1073741824.0 <= {NORMAL_BATCH_GB} THEN 200
                 ELSE floor(total_bytes / 1073741824.0 / ({NORMAL_BATCH_GB} / 200)) END
            AS INTEGER) AS buckets
FROM s"""

FILES_PENDING_BY_DAY_SQL = f"""WITH f AS (SELECT DISTINCT src_file AS path FROM bid_log),
d AS (SELECT DISTINCT path FROM file_ledger WHERE job = 'deal_rollup')
SELECT {S.path_day('f.path')} AS file_day, COUNT(*) AS files,
       COUNT(d.path) AS done, COUNT(*) - COUNT(d.path) AS pending
FROM f LEFT JOIN d ON f.path = d.path
GROUP BY 1"""

STALE_LEDGER_ENTRIES_SQL = """SELECT path, job, COUNT(*) AS marks, MAX(version) AS last_version
FROM file_ledger
WHERE path NOT IN (SELECT src_file FROM bid_log WHERE src_file IS NOT NULL)
GROUP BY path, job"""

RECENT_FILE_MANIFEST_SQL = f"""WITH {_RECORDS_CTE}
SELECT path, MAX(size) AS size FROM p
WHERE starts_with(path, '{BID_FILE_PREFIX}') AND ends_with(path, '{BID_FILE_SUFFIX}')
  AND regexp_extract(path, '(^|/)dt=([0-9]{{8}})(/|$)', 2)
      BETWEEN strftime(strptime('{RECENT_RUN_DATE}', '%Y%m%d')
                       - INTERVAL {RECENT_HISTORY_DEPTH} DAY, '%Y%m%d')
          AND '{RECENT_RUN_DATE}'
GROUP BY path"""

MALFORMED_NOTIFICATIONS_SQL = """WITH m AS (
  SELECT message_id, body,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Message') END AS msg
  FROM storage_notifications),
r AS (
  SELECT message_id, body, msg,
         CASE WHEN json_valid(msg) THEN json_extract(msg, '$.Records') END AS recs
  FROM m)
SELECT message_id,
       CASE WHEN NOT json_valid(body) OR msg IS NULL OR NOT json_valid(msg) THEN 'bad_json'
            WHEN recs IS NULL OR json_type(recs) <> 'ARRAY' OR json_array_length(recs) = 0
              THEN 'no_records'
            WHEN NOT list_bool_or(list_transform(CAST(recs AS JSON[]),
                   lambda x: COALESCE(json_extract_string(x, '$.eventName') = 'ObjectCreated:Put',
                                      false)))
              THEN 'no_put' END AS reason
FROM r
WHERE NOT json_valid(body) OR msg IS NULL OR NOT json_valid(msg)
   OR recs IS NULL OR json_type(recs) <> 'ARRAY' OR json_array_length(recs) = 0
   OR NOT list_bool_or(list_transform(CAST(recs AS JSON[]),
          lambda x: COALESCE(json_extract_string(x, '$.eventName') = 'ObjectCreated:Put',
                             false)))"""

LANDING_RECONCILIATION_SQL = f"""WITH {_RECORDS_CTE},
a AS (SELECT path, MAX(size) AS announced_size FROM p
      WHERE starts_with(path, '{BID_FILE_PREFIX}') AND ends_with(path, '{BID_FILE_SUFFIX}') GROUP BY path),
l AS (SELECT path, size AS listed_size FROM landing_files
      WHERE starts_with(path, '{BID_FILE_PREFIX}') AND ends_with(path, '{BID_FILE_SUFFIX}')),
f AS (SELECT path, 'not_announced' AS finding, NULL AS announced_size, listed_size FROM l
      WHERE path NOT IN (SELECT path FROM a)
      UNION ALL SELECT path, 'not_listed', announced_size, NULL FROM a WHERE path NOT IN (SELECT path FROM l)
      UNION ALL SELECT path, 'size_differs', announced_size, listed_size FROM a JOIN l USING (path)
      WHERE announced_size <> listed_size)
SELECT f.*, (SELECT COUNT(*) FROM bid_log WHERE src_file = f.path) AS lines FROM f"""

DUPLICATE_BATCH_DETECTION_SQL = """WITH held AS (
  SELECT DISTINCT output_path, version, unnest(files) AS path FROM rollup_batches),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY version, output_path) > 1 AS repeated,
         MIN(version) OVER (PARTITION BY path) AS first_version
  FROM held WHERE path IS NOT NULL),
lines AS (SELECT src_file AS path, COUNT(*) AS lines FROM bid_log GROUP BY src_file)
SELECT output_path, version, COUNT(*) AS files, COUNT(*) FILTER (WHERE repeated) AS repeated_files,
       MIN(first_version) FILTER (WHERE repeated) AS first_version,
       CAST(COALESCE(SUM(lines) FILTER (WHERE repeated), 0) AS BIGINT) AS lines_counted_twice
FROM ranked LEFT JOIN lines USING (path)
GROUP BY output_path, version HAVING COUNT(*) FILTER (WHERE repeated) > 0"""
