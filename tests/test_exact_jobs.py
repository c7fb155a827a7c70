"""Jobs that count every file once and change tables as a whole, also when a run stops halfway."""

from __future__ import annotations

import datetime as dt
import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from adtally import sinks
from adtally.jobs import day_refresh, landed_bids
from adtally.jobs.bid_table import read_bid_table
from adtally.jobs.day_refresh import read_daily_totals, refresh_bid_days
from adtally.jobs.erasure import USER_TABLES, current_tables, current_version, erase_users, read_erasures, remaining_rows
from adtally.jobs.landed_bids import add_landed_bids, landed_lines, table_lines
from adtally.jobs.ledgers import FILE_LEDGER_SCHEMA, read_ledger
from adtally.operators.bids import day_col, deal_rollup, parse_bid_log
from adtally.plans import runs
from adtally.sources import list_files, read_table
from tests.compare import spark_rows

RUN = dt.datetime(2024, 3, 15, 12, tzinfo=dt.timezone.utc)


def stop(*args, **options):
    raise RuntimeError("stopped")


def test_landed_bids_are_those_of_new_listed_files(spark, sf_small):
    days = {f"202403{d:02}" for d in range(7, 15)}
    done = {r.path for r in read_table(spark, sf_small, "file_ledger").collect() if r.job == "bid_to_parquet"}
    new = {r.path: r.size for r in read_table(spark, sf_small, "landing_files").collect()
           if r.path.startswith("s3://example-ad-landing/ssp/") and r.path.endswith(".tsv.gz")
           and any(p[:3] == "dt=" and p[3:] in days for p in r.path.split("/")) and r.path not in done}
    gib = sum(new.values()) / 2 ** 30
    buckets = 200 if gib <= 0.002 else int(gib / (0.002 / 200))
    bids = read_table(spark, sf_small, "bid_log").where(F.col("src_file").isin(*new))
    got = spark_rows(runs.landed_bids_to_parquet_job(spark, sf_small))
    assert got and got == spark_rows(parse_bid_log(bids, buckets))


def test_a_stopped_addition_to_the_bid_table_is_completed(spark, sf_small, tmp_path, monkeypatch):
    bids = read_table(spark, sf_small, "bid_log")
    manifest = bids.groupBy(F.col("src_file").alias("path")).agg(F.lit(1 << 20).alias("size"))
    paths = sorted(r.path for r in manifest.collect())
    ledger, table = str(tmp_path / "ledger"), str(tmp_path / "table")

    def add(upto, minutes):
        return add_landed_bids(spark, manifest.where(F.col("path") <= paths[upto]), table_lines(bids), [ledger], ledger,
                               table, 0.1, RUN + dt.timedelta(minutes=minutes)).batches

    third = len(paths) // 3
    assert [b.files for b in add(third, 0)] == [third + 1]
    mark = landed_bids.mark_batch
    monkeypatch.setattr(landed_bids, "mark_batch", lambda files, out, job, version: (
        mark if job.endswith(":started") else stop)(files, out, job, version))
    with pytest.raises(RuntimeError):
        add(2 * third, 1)  # written, but not marked
    monkeypatch.undo()
    assert [b.files for b in add(len(paths) - 1, 1)] == [third, len(paths) - 1 - 2 * third]
    assert add(len(paths) - 1, 2) == []
    assert spark_rows(read_bid_table(spark, table)) == spark_rows(parse_bid_log(bids))
    marks = read_ledger(spark, [ledger], FILE_LEDGER_SCHEMA).where("job = 'bid_to_parquet'")
    assert sorted(r.path for r in marks.collect()) == paths


def test_only_new_landed_files_are_opened(spark, tmp_path):
    def land(name, text):
        cells = [name, "03/05/2024 10:00:00", text, *[""] * 38]
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(gzip.compress("\t".join(cells).encode() + b"\n"))

    def add():
        return add_landed_bids(spark, list_files(spark, str(tmp_path / "landing")), landed_lines(spark), [ledger],
                               ledger, table, 0.1).batches

    ledger, table = str(tmp_path / "ledger"), str(tmp_path / "table")
    land("a.tsv.gz", "first")
    assert len(add()) == 1
    land("a.tsv.gz", "changed after it was processed")
    land("b.tsv.gz", "second")
    (tmp_path / "landing" / "c.tsv.gz").write_bytes(gzip.compress(bytes(range(256)) * 4000)[:3000])  # cut off
    assert [b.files for b in add()] == [2]
    assert {"first", "second"} <= {r.request_id for r in read_bid_table(spark, table).collect()}
    assert "changed after it was processed" not in {r.request_id for r in read_bid_table(spark, table).collect()}


def test_days_are_rebuilt_whole_and_others_kept(spark, sf_tiny, tmp_path, monkeypatch):
    bids = read_table(spark, sf_tiny, "bid_log")
    ledger, table = str(tmp_path / "ledger"), str(tmp_path / "totals")
    whole = spark_rows(deal_rollup(bids, by=[day_col().alias("dt")]))
    first = refresh_bid_days(spark, bids, [ledger], ledger, table, RUN)
    assert spark_rows(read_daily_totals(spark, table)) == whole and None in first.days
    assert refresh_bid_days(spark, bids, [ledger], ledger, table, RUN).days == []

    # A late file for two days: one day's earlier lines are gone meanwhile, and the new ones have no deal.
    gone, kept = [d for d in first.days if d][:2]
    late = bids.limit(1).withColumn("src_file", F.lit("late")).drop("time_stamp", "deal_id")
    late = late.crossJoin(spark.createDataFrame([(d,) for d in (gone, kept)], "d string")).select(
        *(F.concat_ws("/", F.substring("d", 5, 2), F.substring("d", 7, 2), F.substring("d", 1, 4)).alias(c)
          if c == "time_stamp" else F.lit(None).cast("string").alias(c) if c == "deal_id" else F.col(c)
          for c in bids.columns))
    now = bids.where(~day_col().eqNullSafe(F.lit(gone))).unionByName(late)
    monkeypatch.setattr(day_refresh, "mark_batch", lambda files, out, job, version: (
        mark if job.endswith(":started") else stop)(files, out, job, version))
    mark = landed_bids.mark_batch
    with pytest.raises(RuntimeError):
        refresh_bid_days(spark, now, [ledger], ledger, table, RUN)
    monkeypatch.undo()
    want = [row for row in whole if row[0] != gone]
    assert spark_rows(read_daily_totals(spark, table)) == want
    again = refresh_bid_days(spark, now, [ledger], ledger, table, RUN)
    assert set(again.days) == {gone, kept} and again.empty_days == [gone]
    assert spark_rows(read_daily_totals(spark, table)) == want


def test_erasure_changes_all_tables_or_none(spark, sf_tiny, tmp_path, monkeypatch):
    root = str(tmp_path / "users")
    tables = {name: read_table(spark, sf_tiny, name) for name in USER_TABLES}
    device = tables["devices"].first().device_id
    busy = (tables["ad_requests"].where("length(trim(user_id)) = 32").groupBy(F.trim("user_id").alias("u")).count()
            .orderBy(F.desc("count")).first().u)
    # Made-up requests: an exact one, repeated, one with a blank, and ids that name nobody.
    asked = [(None, i, None, a, None) for i, a in [
        (device, "delete"), (device, "delete"), (busy, "delete"), (f" {busy}", "delete"), ("N/A", "delete"),
        ("", "delete"), ("\\N", "delete"), (None, "delete"), (tables["devices"].tail(1)[0].device_id, "Delete")]]
    requests = spark.createDataFrame(asked, "Date string, Id string, Flag string, Action string, User_Email string")
    before = remaining_rows(tables).collect()
    first = erase_users(spark, requests.limit(1), tables, root)
    old = spark_rows(remaining_rows(current_tables(spark, root)))

    write, done = DataFrameWriter.parquet, Counter()
    for last in range(9):
        def some(self, *args, **options):
            done[last] += 1
            return stop() if done[last] > last else write(self, *args, **options)
        monkeypatch.setattr(DataFrameWriter, "parquet", some)
        if last < 8:
            with pytest.raises(RuntimeError):
                erase_users(spark, requests, current_tables(spark, root), root)
            assert current_version(spark, root) == first
            assert spark_rows(remaining_rows(current_tables(spark, root))) == old
        else:
            second = erase_users(spark, requests, current_tables(spark, root), root)
    monkeypatch.undo()
    assert current_version(spark, root) == second
    now = Counter(remaining_rows(current_tables(spark, root)).collect())
    assert now == Counter(r for r in before if (r.user_id or "").strip(" ") not in (device, busy))
    assert all(current_tables(spark, root)[n].columns == tables[n].columns for n in USER_TABLES)
    erased = {(r.erased_id, r.log): r.rows for r in read_erasures(spark, second).collect()}
    assert len(erased) == 3 * len(USER_TABLES)
    assert erased[busy, "ad_requests"] == sum(r.log == "ad_requests" and (r.user_id or "").strip(" ") == busy for r in before)
    assert erased[device, "devices"] == 0 and erased[f" {busy}", "ad_requests"] == 0


def test_output_path_from_a_template():
    run = dt.datetime(2024, 3, 5, 7, 9, tzinfo=dt.timezone.utc)
    assert sinks.run_time_path("s3://b/x/", run, "p") == "s3://b/x/p/2024/03/05/07/09"
    assert sinks.run_time_path("/x", run, "p", "/day=$Year$Month$Day/$Hour-$Minute.$Prefix/") == "/x/day=20240305/07-09.p"
    with pytest.raises(KeyError):
        sinks.run_time_path("/x", run, "p", "$Second")
