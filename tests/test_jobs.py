"""Jobs that write: outputs read back, ledgers committed after writes, reruns."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from adtally.jobs import hourly as H
from adtally.jobs import rollup as R
from adtally.jobs.bid_table import read_bid_table, write_bid_table
from adtally.jobs.explosion import daily_deal_explosion_job, rebuilt_rows
from adtally.jobs.ledgers import DAY_LEDGER_SCHEMA, FILE_LEDGER_SCHEMA, read_ledger
from adtally.jobs.privacy import privacy_access_job
from adtally.operators import adlogs as A
from adtally.operators.bids import deal_rollup, parse_bid_log
from adtally.operators.funnel import explode_funnel_deals
from adtally.operators.ledger import number_rounds
from adtally.sources import BID_LOG_COLUMNS, read_bid_tsv, read_table, table_path
from adtally.sources.privacy import name_request_cells
from tests.compare import rows_of
from tests.test_edge_cases import _funnel

RUN = dt.datetime(2024, 3, 15, 7, 5, tzinfo=dt.timezone.utc)


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def _pending_lines(spark, data_dir):
    bids = read_table(spark, data_dir, "bid_log")
    done = (read_table(spark, data_dir, "file_ledger").where(F.col("job") == "deal_rollup")
            .select(F.col("path").alias("src_file")))
    return bids.join(done, "src_file", "left_anti")


def test_deal_rollup_job_runs_once_per_file(spark, sf_tiny, tmp_path):
    bids = read_table(spark, sf_tiny, "bid_log")
    ledgers = [table_path(sf_tiny, "file_ledger"), str(tmp_path / "ledger")]
    first = R.deal_rollup_job(spark, bids, ledgers, str(tmp_path / "ledger"),
                              str(tmp_path / "out"), run_time=RUN)
    assert first.paths and first.outputs == [f"{tmp_path}/out/deal_rollup/2024/03/15/07/05"]
    files = [f for f in os.listdir(first.outputs[0]) if f.endswith(".json.gz")]
    assert len(files) == 1
    got = R.read_rollup_json(spark, first.outputs[0])
    assert _rows(got) == _rows(deal_rollup(_pending_lines(spark, sf_tiny)))
    marks = spark.read.parquet(str(tmp_path / "ledger"))
    assert sorted((r.job, r.path) for r in marks.collect()) == [("deal_rollup", path) for path in first.paths]
    noted = R.written_batches(spark, str(tmp_path / "out")).collect()
    assert [(r.output_path, r.files) for r in noted] == [(first.outputs[0], first.paths)]
    second = R.deal_rollup_job(spark, bids, ledgers, str(tmp_path / "ledger"),
                               str(tmp_path / "out2"), run_time=RUN + dt.timedelta(hours=1))
    assert second.paths == [] and second.outputs == []
    assert not os.path.exists(tmp_path / "out2")


def test_rollup_catchup_rounds(spark, sf_small, tmp_path):
    bids = read_table(spark, sf_small, "bid_log")
    ledgers = [table_path(sf_small, "file_ledger"), str(tmp_path / "ledger")]
    result = R.rollup_catchup(spark, bids, ledgers, str(tmp_path / "ledger"),
                              str(tmp_path / "rounds"), round_size=5, run_time=RUN)
    n_rounds = len(result.outputs)
    assert n_rounds == -(-result.files // 5) and n_rounds >= 2
    rounds = R.read_rounds(spark, result.folder)
    assert sorted(r[0] for r in rounds.select("round").distinct().collect()) == \
        list(range(1, n_rounds + 1))
    summed = R.sum_rollups(rounds.drop("round"))
    assert _rows(summed) == _rows(deal_rollup(_pending_lines(spark, sf_small)))
    marks = read_ledger(spark, ledgers, FILE_LEDGER_SCHEMA)
    per_version = marks.where(F.col("version") >= int(RUN.timestamp())).groupBy("version").count()
    assert max(r["count"] for r in per_version.collect()) <= 5
    assert R.pending_file_list(bids, marks) == []


def test_deal_totals_upsert_applies_each_batch_once(spark, sf_small, tmp_path):
    bids = read_table(spark, sf_small, "bid_log")
    base = table_path(sf_small, "file_ledger")
    totals = str(tmp_path / "totals")
    # First batch: the first half of the pending files only.
    pending = R.pending_file_list(bids, read_table(spark, sf_small, "file_ledger"))
    first_files = bids.where(F.col("src_file").isin(pending[: len(pending) // 2]))
    r1 = R.deal_totals_upsert(spark, first_files, [base, str(tmp_path / "l1")],
                              str(tmp_path / "l1"), totals, run_time=RUN)
    assert r1.outputs
    # A retry whose ledger marks were lost must not add the first batch again.
    retry = R.deal_totals_upsert(spark, bids, [base, str(tmp_path / "l2")],
                                 str(tmp_path / "l2"), totals,
                                 run_time=RUN + dt.timedelta(minutes=1))
    assert retry.outputs
    again = R.deal_totals_upsert(spark, bids, [base, str(tmp_path / "l2")],
                                 str(tmp_path / "l2"), totals,
                                 run_time=RUN + dt.timedelta(minutes=2))
    assert again.files == 0
    got = R.current_totals(spark, totals)
    assert _rows(got) == _rows(deal_rollup(_pending_lines(spark, sf_small)))


def test_daily_explosion_rebuilds_only_dirty_days(spark, tmp_path):
    cases_new = [(["A__1", "B__0"], 0.5)]
    funnel = (_funnel(spark, cases_new).withColumn("dt", F.lit("20240110"))
              .unionByName(_funnel(spark, [(["N/A"], 0.5)]).withColumn("dt", F.lit("20240109")))
              .unionByName(_funnel(spark, [(["C__2"], 0.5)]).withColumn("dt", F.lit("20240108"))))
    location = str(tmp_path / "table")
    # An earlier build of every day, so that stale rows exist on disk.
    old = explode_funnel_deals(_funnel(spark, [(["OLD__9"], 1.0)]))
    for day in ("20240108", "20240109", "20240110"):
        (old.withColumn("dt", F.lit(day)).write.mode("append").partitionBy("dt")
         .parquet(location))
    day_ledger = spark.createDataFrame(
        [("20240110", "request_funnel", 5), ("20240109", "request_funnel", 6),
         ("20240109", "deal_explosion", 5), ("20240108", "request_funnel", 5),
         ("20240108", "deal_explosion", 5)], DAY_LEDGER_SCHEMA)
    day_ledger.write.parquet(str(tmp_path / "day_ledger"))
    ledgers = [str(tmp_path / "day_ledger"), str(tmp_path / "own")]
    res = daily_deal_explosion_job(spark, funnel, ledgers, str(tmp_path / "own"),
                                   "explosion_test", location, "20240110", 3, run_time=RUN)
    assert res.days == ["20240109", "20240110"] and res.empty_days == ["20240109"]
    table = spark.table("explosion_test")
    by_day = {d: sorted(r["deal_id"] for r in table.where(F.col("dt") == d).collect())
              for d in ("20240108", "20240109", "20240110")}
    assert by_day == {"20240108": ["OLD"], "20240109": [], "20240110": ["A", "B"]}
    cols = explode_funnel_deals(funnel).columns
    assert rebuilt_rows(spark, "explosion_test", res.days, cols).columns == cols
    marks = spark.read.parquet(str(tmp_path / "own")).collect()
    assert sorted((r["dt"], r["job"]) for r in marks) == [
        ("20240109", "deal_explosion"), ("20240110", "deal_explosion")]
    again = daily_deal_explosion_job(spark, funnel, ledgers, str(tmp_path / "own"),
                                     "explosion_test", location, "20240110", 3,
                                     run_time=RUN + dt.timedelta(hours=1))
    assert again.days == []


def test_hourly_counts_job_writes_disjoint_hour_ranges(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    H.hourly_counts_job(read_table(spark, sf_small, "ad_requests"), A.REQUESTS, out, files=4)
    ranges, saw_missing_hour = [], False
    for name in sorted(os.listdir(out)):
        if not name.endswith(".json.gz"):
            continue
        with gzip.open(os.path.join(out, name), "rt") as fh:
            recs = [json.loads(line) for line in fh]
        hours = [r["intervalStart"] for r in recs if "intervalStart" in r]
        saw_missing_hour |= any("intervalStart" not in r for r in recs)
        if hours:
            ranges.append((min(hours), max(hours)))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert saw_missing_hour
    back = H.read_counts(spark, out)
    direct = A.hourly_counts(A.parse_ad_log(read_table(spark, sf_small, "ad_requests"),
                                            A.REQUESTS))
    assert _rows(back) == _rows(direct)


def test_bid_table_round_trip(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "bid_log")
    write_bid_table(raw, str(tmp_path / "bids"))
    assert any(n.startswith("dt=") for n in os.listdir(tmp_path / "bids"))
    back = read_bid_table(spark, str(tmp_path / "bids"))
    assert back.schema["dt"].dataType.simpleString() == "string"
    assert _rows(back) == _rows(parse_bid_log(raw))


def test_privacy_access_job_refuses_to_overwrite(spark, sf_tiny):
    req = name_request_cells(read_table(spark, sf_tiny, "privacy_requests"))
    ids = privacy_access_job(spark, req, "privacy_requests_once")
    assert ids.count() == req.where(F.col("Action") == "access").count()
    assert spark.table("privacy_requests_once").columns == [
        "Date", "Id", "Flag", "Action", "User_Email"]
    with pytest.raises(Exception):
        privacy_access_job(spark, req, "privacy_requests_once")


def test_bid_tsv_reader(spark, tmp_path):
    # Made-up bid lines written as the upstream writers land them.
    lines = []
    for i, (banner, deal, bid, result) in enumerate(
            [("5", "D1", "1.5", "success"), ("b5", "D1", "2.25", "\\N"), ("0", "D1", "9", "")]):
        cells = {c: "x" for c in BID_LOG_COLUMNS}
        cells.update(rawid=str(i), banner_id=banner, deal_id=deal, bid=bid, result=result)
        lines.append("\t".join(cells[c] for c in BID_LOG_COLUMNS))
    folder = tmp_path / "dt=20240102"
    folder.mkdir()
    (folder / "f1.tsv").write_text("\n".join(lines) + "\n")
    raw = read_bid_tsv(spark, str(tmp_path))
    assert raw.count() == 3
    assert {r["src_file"].rsplit("/", 1)[-1] for r in raw.collect()} == {"f1.tsv"}
    got = _rows(deal_rollup(raw))
    assert got == rows_of([("D1", 1.5, 5, 2, 1)])


def test_hourly_counts_from_positional_files(spark, tmp_path):
    # Made-up impression lines: 20 tab-separated fields, zone at 15 and banner at 16.
    def line(ts, zone, banner):
        cells = ["x"] * 20
        cells[0], cells[15], cells[16] = ts, zone, banner
        return "\t".join(cells)
    (tmp_path / "imp.tsv").write_text("\n".join([
        line("20240102101500", "12", "7"), line("20240102105959", " 12 ", "7"),
        line("20240102110000", "z12", "7"), line("junk", "12", "7")]) + "\n")
    out = str(tmp_path / "counts")
    H.hourly_counts_from_files(spark, str(tmp_path / "imp.tsv"), A.IMPRESSIONS, out)
    assert _rows(H.read_counts(spark, out)) == rows_of(
        [(1704189600000, 12, 7, 2), (None, 12, 7, 1)])


def test_rollup_catchup_reruns_keep_earlier_rounds(spark, sf_small, tmp_path):
    bids = read_table(spark, sf_small, "bid_log")
    ledgers = [table_path(sf_small, "file_ledger"), str(tmp_path / "ledger")]
    pending = R.pending_file_list(bids, read_table(spark, sf_small, "file_ledger"))
    # The first run only sees half of the backlog, as if the rest landed later.
    first = R.rollup_catchup(spark, bids.where(F.col("src_file").isin(pending[:7])), ledgers,
                             str(tmp_path / "ledger"), str(tmp_path / "rounds"), 5, RUN)
    second = R.rollup_catchup(spark, bids, ledgers, str(tmp_path / "ledger"),
                              str(tmp_path / "rounds"), 5, RUN + dt.timedelta(hours=1))
    assert first.files == 7 and second.files == len(pending) - 7
    both = R.read_rounds(spark, first.folder).unionByName(
        R.read_rounds(spark, second.folder))
    assert _rows(R.sum_rollups(both.drop("round"))) == \
        _rows(deal_rollup(_pending_lines(spark, sf_small)))


def test_rounds_follow_the_order_of_paths(spark, tmp_path):
    paths = [f"s3://logs/dt=202403{i % 28 + 1:02}/part-{i:05}" for i in range(1003)] + ["é", "~"]
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(7)
    got = {r.path: r.round for r in number_rounds(files, 20, str(tmp_path / "many")).collect()}
    assert got == {p: i // 20 + 1 for i, p in enumerate(sorted(paths, key=str.encode))}
    assert number_rounds(files.limit(0), 20, str(tmp_path / "none")).count() == 0


def test_catchup_runs_no_more_spark_jobs_for_more_rounds(spark, sf_small, tmp_path):
    """A long backlog has thousands of rounds, so a round must not need Spark jobs of its own."""
    bids = read_table(spark, sf_small, "bid_log")
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for size in (10, 1):
        spark.sparkContext.setJobGroup(f"catchup-{size}", "rounds")
        ledger = str(tmp_path / f"ledger-{size}")
        result = R.rollup_catchup(spark, bids, [ledger], ledger, str(tmp_path / f"rounds-{size}"), size, RUN)
        jobs.append(len(tracker.getJobIdsForGroup(f"catchup-{size}")))
        assert len(result.outputs) == -(-result.files // size) > 2
        assert R.pending_file_list(bids, read_ledger(spark, [ledger], FILE_LEDGER_SCHEMA)) == []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2


def test_catchup_rounds_without_usable_lines_are_written_and_marked(spark, sf_tiny, tmp_path):
    bids = read_table(spark, sf_tiny, "bid_log").withColumn("banner_id", F.lit("0"))
    ledger = str(tmp_path / "ledger")
    result = R.rollup_catchup(spark, bids, [ledger], ledger, str(tmp_path / "rounds"), 2, RUN)
    assert result.outputs and R.read_rounds(spark, result.folder).count() == 0
    assert all(spark.read.parquet(out).count() == 0 for out in result.outputs)
    assert R.pending_file_list(bids, read_ledger(spark, [ledger], FILE_LEDGER_SCHEMA)) == []
