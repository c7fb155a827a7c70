"""Readers for raw logs, request files, notifications and file listings."""

from adtally.sources.files import day_window, list_files, list_recent_files, recent_files
from adtally.sources.notifications import (
    malformed_notifications,
    notification_problem,
    notifications_to_manifest,
)
from adtally.sources.privacy import name_request_cells, read_privacy_requests
from adtally.sources.tables import read_table, scan_dates, table_path
from adtally.sources.tsv import BID_LOG_COLUMNS, read_bid_tsv, read_tsv

__all__ = [
    "BID_LOG_COLUMNS",
    "day_window",
    "list_files",
    "list_recent_files",
    "malformed_notifications",
    "name_request_cells",
    "notification_problem",
    "notifications_to_manifest",
    "read_bid_tsv",
    "read_privacy_requests",
    "read_table",
    "read_tsv",
    "recent_files",
    "scan_dates",
    "table_path",
]
