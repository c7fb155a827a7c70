"""Command line for the batch jobs, for ``spark-submit`` or ``python -m adtally``.

Every job takes explicit input and output locations; nothing is read from
the environment. Examples::

    spark-submit --py-files adtally.zip adtally/__main__.py deal-rollup \\
        --bids s3a://logs/bid_log --ledger s3a://state/file_ledger --out s3a://out/rollups
    python -m adtally daily-explosion --funnel-table warehouse.request_funnel \\
        --day-ledger s3a://state/day_ledger --table warehouse.deal_explosion \\
        --location s3a://out/deal_explosion --run-date 20240314 --history-depth 7
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.functions import DEFAULT_BUCKETS
from adtally.jobs import hourly as H
from adtally.jobs import rollup as R
from adtally.jobs.bid_table import write_bid_table
from adtally.jobs.explosion import daily_deal_explosion_job
from adtally.jobs.landed_bids import add_landed_bids, landed_lines
from adtally.jobs.ledgers import FILE_LEDGER_SCHEMA, read_ledger
from adtally.jobs.privacy import privacy_access_job
from adtally.jobs.quarantine import bid_log_quarantine_job
from adtally.operators.adlogs import COMPLETE_EVENT, LAYOUTS
from adtally.sources import read_bid_tsv, read_privacy_requests
from adtally.sources.files import list_files, list_recent_files
from adtally.sources.tsv import positional_schema
from adtally.streaming.jobs import (
    compact_counts,
    hourly_counts_stream,
    incremental_deal_rollup,
    read_current_counts,
    run_until_done,
)
from adtally.streaming.sources import tsv_stream


def _bids(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    """Raw bid lines from a Parquet table or a folder of TSV files."""
    return spark.read.parquet(source) if fmt == "parquet" else read_bid_tsv(spark, source)


def _new_bids(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame | None, DataFrame | None]:
    """Bid lines and file listing for a rollup; of TSV files only those that no run has processed are opened."""
    if args.format != "tsv":
        return _bids(spark, args.bids, args.format), None
    manifest = list_files(spark, args.bids)
    new = R.new_file_list(manifest, read_ledger(spark, [args.ledger], FILE_LEDGER_SCHEMA))
    return (read_bid_tsv(spark, new) if new else None), manifest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adtally", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def bid_job(name: str, help_text: str) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--bids", required=True, help="bid log: Parquet table or TSV folder")
        s.add_argument("--format", choices=("parquet", "tsv"), default="parquet")
        return s

    s = bid_job("deal-rollup", "roll up unprocessed bid files, append one JSON batch, mark files")
    s.add_argument("--ledger", required=True, help="file ledger folder (read and appended)")
    s.add_argument("--out", required=True)

    s = bid_job("rollup-catchup", "roll up the backlog in rounds, marking each round")
    s.add_argument("--ledger", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--round-size", type=int, default=20)

    s = bid_job("totals-upsert", "merge unprocessed files into the running totals table")
    s.add_argument("--ledger", required=True)
    s.add_argument("--totals", required=True)

    s = bid_job("bid-table", "store the typed bid table as Parquet partitioned by day")
    s.add_argument("--out", required=True)
    s.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS,
                   help="hash buckets of request ids (see batch_stats for large batches)")

    s = sub.add_parser("landed-bids", help="add newly landed TSV files to the typed bid table")
    s.add_argument("--landing", required=True, help="folder with day partitions dt=yyyyMMdd")
    s.add_argument("--run-date", required=True, help="yyyyMMdd")
    s.add_argument("--history-depth", type=int, required=True, help="days before the run date to list")
    s.add_argument("--ledger", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--normal-gb", type=float, required=True,
                   help="batch size up to which the least number of hash buckets is used")

    s = bid_job("bid-quarantine", "set aside failing bid lines, store clean ones typed")
    s.add_argument("--quarantine", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS)

    s = sub.add_parser("hourly-counts", help="count a positional ad log per hour, zone, banner")
    s.add_argument("--log", choices=sorted(LAYOUTS), required=True)
    s.add_argument("--input", nargs="+", required=True, help="TSV files or folders")
    s.add_argument("--out", required=True)
    s.add_argument("--complete-only", action="store_true",
                   help=f"events only: count type '{COMPLETE_EVENT}' with the type as a key")

    s = sub.add_parser("daily-explosion", help="rebuild dirty days of the exploded-deal table")
    s.add_argument("--funnel-table", required=True)
    s.add_argument("--day-ledger", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--location", required=True)
    s.add_argument("--run-date", required=True)
    s.add_argument("--history-depth", type=int, required=True)

    s = sub.add_parser("rollup-stream",
                       help="roll up bid files landed since the last run, then stop")
    s.add_argument("--landing", required=True, help="folder of landed TSV files")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    s.add_argument("--max-files-per-batch", type=int, default=1000)

    s = sub.add_parser("hourly-stream",
                       help="update hourly counts from log files landed since the last run")
    s.add_argument("--log", choices=sorted(LAYOUTS), required=True)
    s.add_argument("--landing", required=True, help="folder of landed TSV files")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    s.add_argument("--max-files-per-batch", type=int, default=1000)

    s = sub.add_parser("privacy-access", help="save a request file as a table, print access ids")
    s.add_argument("--input", nargs="+", required=True)
    s.add_argument("--table", required=True)
    return p


def main(argv: Sequence[str] | None = None) -> dict:
    """Run one job and return a short summary (also printed as JSON)."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"adtally-{args.job}").getOrCreate()
    summary: dict = {"job": args.job}
    if args.job == "deal-rollup":
        bids, manifest = _new_bids(spark, args)
        r = R.deal_rollup_job(spark, bids, [args.ledger], args.ledger, args.out, manifest=manifest)
        summary.update(files=len(r.paths), outputs=r.outputs, version=r.version)
    elif args.job == "rollup-catchup":
        bids, manifest = _new_bids(spark, args)
        r = R.rollup_catchup(spark, bids, [args.ledger], args.ledger, args.out, args.round_size, manifest=manifest)
        summary.update(files=r.files, rounds=len(r.outputs))
    elif args.job == "totals-upsert":
        bids, manifest = _new_bids(spark, args)
        r = R.deal_totals_upsert(spark, bids, [args.ledger], args.ledger, args.totals, manifest=manifest)
        summary.update(files=r.files, outputs=r.outputs)
    elif args.job == "bid-table":
        write_bid_table(_bids(spark, args.bids, args.format), args.out, args.buckets)
    elif args.job == "landed-bids":
        landed = list_recent_files(spark, args.landing, args.run_date, args.history_depth)
        added = add_landed_bids(spark, landed, landed_lines(spark), [args.ledger], args.ledger, args.out, args.normal_gb)
        summary.update(batches=[vars(batch) for batch in added.batches])
    elif args.job == "bid-quarantine":
        bid_log_quarantine_job(_bids(spark, args.bids, args.format), args.quarantine, args.out,
                               args.buckets)
    elif args.job == "hourly-counts":
        H.hourly_counts_from_files(spark, args.input, LAYOUTS[args.log], args.out,
                                   event_type=COMPLETE_EVENT if args.complete_only else None)
    elif args.job == "daily-explosion":
        r = daily_deal_explosion_job(spark, spark.table(args.funnel_table), [args.day_ledger],
                                     args.day_ledger, args.table, args.location,
                                     args.run_date, args.history_depth)
        summary.update(days=r.days, empty_days=r.empty_days, version=r.version)
    elif args.job == "rollup-stream":
        totals = incremental_deal_rollup(spark, args.landing, args.out, args.checkpoint,
                                         max_files_per_trigger=args.max_files_per_batch)
        summary.update(deal_banner_rows=totals.count())
    elif args.job == "hourly-stream":
        layout = LAYOUTS[args.log]
        lines = tsv_stream(spark, args.landing, positional_schema(H.layout_width(layout)),
                           max_files_per_trigger=args.max_files_per_batch)
        run_until_done(hourly_counts_stream(lines, args.out, args.checkpoint, layout))
        compact_counts(spark, args.out)
        summary.update(groups=read_current_counts(spark, args.out).count())
    elif args.job == "privacy-access":
        ids = privacy_access_job(spark, read_privacy_requests(spark, args.input), args.table)
        summary.update(access_requests=ids.count())
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
