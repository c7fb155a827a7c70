"""The command line runs the jobs end to end on files in a temporary folder."""

from __future__ import annotations

import pytest

from adtally.__main__ import main
from adtally.jobs import hourly as H
from adtally.jobs.bid_table import read_bid_table
from adtally.sources import read_table, table_path
from adtally.streaming.jobs import read_current_counts


def test_deal_rollup_command_runs_once_per_file(spark, sf_tiny, tmp_path):
    ledger = str(tmp_path / "ledger")
    read_table(spark, sf_tiny, "file_ledger").write.parquet(ledger)
    bids = table_path(sf_tiny, "bid_log")
    first = main(["deal-rollup", "--bids", bids, "--ledger", ledger,
                  "--out", str(tmp_path / "out")])
    assert first["files"] > 0 and len(first["outputs"]) == 1
    second = main(["deal-rollup", "--bids", bids, "--ledger", ledger,
                   "--out", str(tmp_path / "out")])
    assert second["files"] == 0 and second["outputs"] == []


def test_bid_table_and_hourly_commands(spark, sf_tiny, tmp_path):
    main(["bid-table", "--bids", table_path(sf_tiny, "bid_log"), "--out", str(tmp_path / "t")])
    assert read_bid_table(spark, str(tmp_path / "t")).count() == \
        read_table(spark, sf_tiny, "bid_log").count()
    # Made-up request lines: time, id, user, site, zone, banner.
    (tmp_path / "req.tsv").write_text("2024010210\tr1\tu\ts\t12\t7\n2024010210\tr2\tu\ts\tz1\t7\n")
    main(["hourly-counts", "--log", "requests", "--input", str(tmp_path / "req.tsv"),
          "--out", str(tmp_path / "counts")])
    assert [tuple(r) for r in H.read_counts(spark, str(tmp_path / "counts")).collect()] == [
        (1704189600000, 12, 7, 1)]


def test_rollup_stream_command(spark, tmp_path):
    from tests.test_streaming import FILE_ROWS, _write_bid_file
    landing = tmp_path / "landing" / "dt=20240302"
    _write_bid_file(landing, "a.tsv", FILE_ROWS[0])
    args = ["rollup-stream", "--landing", str(tmp_path / "landing"), "--out",
            str(tmp_path / "out"), "--checkpoint", str(tmp_path / "cp")]
    first = main(args)
    _write_bid_file(landing, "b.tsv", FILE_ROWS[2])
    second = main(args)
    assert first["deal_banner_rows"] == 2 and second["deal_banner_rows"] == 3


def test_daily_explosion_and_privacy_commands(spark, tmp_path):
    from pyspark.sql import functions as F

    from adtally.jobs.ledgers import DAY_LEDGER_SCHEMA
    from tests.test_edge_cases import _funnel
    (_funnel(spark, [(["A__1", "B__0"], 0.5)]).withColumn("dt", F.lit("20240110"))
     .write.partitionBy("dt").saveAsTable("cli_funnel"))
    ledger = str(tmp_path / "day_ledger")
    spark.createDataFrame([("20240110", "request_funnel", 5)], DAY_LEDGER_SCHEMA) \
        .write.parquet(ledger)
    args = ["daily-explosion", "--funnel-table", "cli_funnel", "--day-ledger", ledger,
            "--table", "cli_explosion", "--location", str(tmp_path / "explosion"),
            "--run-date", "20240110", "--history-depth", "3"]
    assert main(args)["days"] == ["20240110"]
    assert sorted(r["deal_id"] for r in spark.table("cli_explosion").collect()) == ["A", "B"]
    assert main(args)["days"] == []
    # Made-up request file: six tab-separated cells per line.
    (tmp_path / "req.txt").write_text(
        "2024-01-02 09:00:00.125\taa\t\tfalse\taccess\ta@example.com\n"
        "2024-01-02 10:00:00.000\tbb\t\tfalse\tdelete\t\n")
    out = main(["privacy-access", "--input", str(tmp_path / "req.txt"), "--table", "cli_req"])
    assert out["access_requests"] == 1


def test_hourly_stream_command(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up click lines: time, click id, impression id, user, zone, banner.
    (landing / "a.tsv").write_text("2024010210\tc1\ti\tu\t12\t7\n2024010210\tc2\ti\tu\t12\t7\n")
    args = ["hourly-stream", "--log", "clicks", "--landing", str(landing), "--out",
            str(tmp_path / "out"), "--checkpoint", str(tmp_path / "cp")]
    assert main(args)["groups"] == 1
    (landing / "b.tsv").write_text("2024010211\tc3\ti\tu\t12\t7\n2024010210\tc4\ti\tu\t12\t7\n")
    assert main(args)["groups"] == 2
    got = sorted(tuple(r) for r in read_current_counts(spark, str(tmp_path / "out")).collect())
    assert got == [(1704189600000, 12, 7, 3), (1704193200000, 12, 7, 1)]


def test_deal_rollup_of_landed_files_opens_only_new_ones(spark, tmp_path):
    from adtally.jobs.rollup import read_rollup_json
    from adtally.operators.bids import deal_rollup
    from adtally.sources import read_bid_tsv
    from tests.test_streaming import FILE_ROWS, _write_bid_file
    landing = tmp_path / "landing" / "dt=20240302"
    args = ["deal-rollup", "--format", "tsv", "--bids", str(tmp_path / "landing"),
            "--ledger", str(tmp_path / "ledger")]
    _write_bid_file(landing, "a.tsv", FILE_ROWS[0])
    assert main([*args, "--out", str(tmp_path / "first")])["files"] == 1
    _write_bid_file(landing, "a.tsv", FILE_ROWS[1])  # would show if the file were read again
    _write_bid_file(landing, "b.tsv", FILE_ROWS[2])
    second = main([*args, "--out", str(tmp_path / "second")])
    assert second["files"] == 1
    assert sorted(read_rollup_json(spark, second["outputs"][0]).collect()) == sorted(
        deal_rollup(read_bid_tsv(spark, str(landing / "b.tsv"))).collect())
    assert main([*args, "--out", str(tmp_path / "third")])["files"] == 0


@pytest.mark.parametrize("job, out", [("rollup-catchup", "--out"), ("totals-upsert", "--totals")])
def test_catchup_and_totals_leave_processed_files_closed(spark, tmp_path, monkeypatch, job, out):
    from adtally import __main__ as command
    from tests.test_streaming import FILE_ROWS, _write_bid_file
    opened, read = [], command.read_bid_tsv
    monkeypatch.setattr(command, "read_bid_tsv", lambda spark, paths: opened.append(paths) or read(spark, paths))
    landing = tmp_path / "landing" / "dt=20240302"
    args = [job, "--format", "tsv", "--bids", str(tmp_path / "landing"), "--ledger", str(tmp_path / "ledger"),
            out, str(tmp_path / "out")]
    for name, rows in [("a.tsv", FILE_ROWS[0]), ("b.tsv", FILE_ROWS[2])]:
        _write_bid_file(landing, name, rows)
        assert main(args)["files"] == 1
    assert [[p.rsplit("/", 1)[1] for p in paths] for paths in opened] == [["a.tsv"], ["b.tsv"]]
    assert main(args)["files"] == 0 and len(opened) == 2
