"""Folder tables, clean, empty and corrupt input, and runs that stop halfway."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from adtally.functions import lenient_double
from adtally.jobs import rollup as R
from adtally.jobs.bid_table import write_bid_table
from adtally.jobs.ledgers import FILE_LEDGER_SCHEMA, read_ledger
from adtally.operators.ledger import duplicate_batches
from adtally.plans import adlogs, bids, files, privacy, runs
from adtally.sources.notifications import malformed_notifications, notifications_to_manifest
from adtally.streaming.jobs import incremental_deal_rollup
from tests.compare import spark_rows

RUN = dt.datetime(2024, 3, 15, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder_tables(spark, sf_tiny, tmp_path_factory):
    """The tables that streams read, each as a folder of several part files."""
    root = tmp_path_factory.mktemp("folders")
    for table in ("bid_log", "ad_requests", "storage_notifications", "privacy_requests"):
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("stream, batch", [
    (runs.deal_rollup_stream, bids.deal_rollup),
    (runs.hourly_request_counts_stream, runs.hourly_request_counts_job),
    (runs.notification_manifest_stream, files.notification_file_manifest),
    (runs.privacy_access_stream, runs.privacy_access_job),
])
def test_streams_read_tables_in_one_file_and_in_many(spark, sf_tiny, folder_tables, stream, batch):
    want = spark_rows(batch(spark, sf_tiny))
    assert want and spark_rows(stream(spark, sf_tiny)) == want
    assert spark_rows(stream(spark, folder_tables)) == want


def test_numbers_are_decimal_text(spark):
    cases = {"NaN": None, "inf": None, "1.5d": None, "0x1p3": None, "1e3": 1000.0, "-2.5": -2.5, ".5": 0.5, " 7 ": 7.0,
             "1e999": None, "": None, ".": None, "5.": 5.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", lenient_double("s").alias("d"))
    assert {r.s: r.d for r in df.collect()} == cases


def test_a_notification_is_listed_or_reported_never_both(spark):
    """Made-up messages: valid, and broken in ways that some JSON parsers forgive."""
    message = json.dumps({"Records": [{"eventName": "ObjectCreated:Put", "s3": {
        "bucket": {"name": "b"}, "object": {"key": "k", "size": 1}}}]})
    good = json.dumps({"Message": message})
    bad = {"tail": good + " x", "two": good + "," + good, "quotes": "{'Message': '" + message + "'}",
           "object": '{"Message": ' + message + "}", "twice": good[:-1] + ', "Message": "{}"}',
           "inner": json.dumps({"Message": message + "]"}), "null": None}
    for name, body in {"good": good, **bad}.items():
        df = spark.createDataFrame([(name, body)], "message_id string, body string")
        listed, reported = notifications_to_manifest(df).count(), malformed_notifications(df).collect()
        assert (listed, len(reported)) == ((1, 0) if name == "good" else (0, 1)), name
        assert all(r.reason == "bad_json" for r in reported)


def test_clean_logs_have_an_empty_quarantine(spark, sf_tiny, tmp_path):
    for table in adlogs.LOG_TABLES.values():
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert runs.ad_log_quarantine_job(spark, str(tmp_path)).count() == 0


def test_stream_over_an_empty_and_a_corrupt_landing_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    args = (str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert incremental_deal_rollup(spark, *args).count() == 0
    cells = [""] * 41
    cells[6], cells[15], cells[18], cells[26] = "5", "D1", "2", "success"
    whole = gzip.compress(("\t".join(cells) + "\n").encode() * 50)
    (landing / "a.tsv.gz").write_bytes(whole)
    (landing / "b.tsv.gz").write_bytes(gzip.compress(bytes(range(256)) * 4000)[:3000])
    assert sum(r.totalRequests for r in incremental_deal_rollup(spark, *args).collect()) == 50


def test_a_stopped_catchup_retried_with_its_run_time_counts_everything_once(spark, sf_tiny, tmp_path, monkeypatch):
    log = spark.read.parquet(f"{sf_tiny}/bid_log.parquet")
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "rounds")
    mark, calls = R.mark_batch, []

    def mark_once(*args):
        if calls:
            raise RuntimeError("stopped")
        calls.append(mark(*args))

    monkeypatch.setattr(R, "mark_batch", mark_once)
    with pytest.raises(RuntimeError):
        R.rollup_catchup(spark, log, [ledger], ledger, out, 2, RUN)
    monkeypatch.undo()
    first = next(p for p in (tmp_path / "rounds").iterdir())
    second = R.rollup_catchup(spark, log, [ledger], ledger, out, 2, RUN)
    done = R.read_rounds(spark, str(first)).where("round = 1").unionByName(R.read_rounds(spark, second.folder))
    assert spark_rows(R.sum_rollups(done.drop("round"))) == spark_rows(R.deal_rollup(log))
    marks = read_ledger(spark, [ledger], FILE_LEDGER_SCHEMA)
    assert marks.groupBy("path").count().where("count > 1").count() == 0


@pytest.mark.parametrize("later", [dt.timedelta(0), dt.timedelta(hours=1)])
@pytest.mark.parametrize("step, repeated", [("append_json_batch", True), ("mark_files", False)])
def test_a_stopped_rollup_is_written_once(spark, sf_tiny, tmp_path, monkeypatch, step, repeated, later):
    """A run that stops before its write is repeated; one that stops after it is only marked, also in the same minute."""
    log = spark.read.parquet(f"{sf_tiny}/bid_log.parquet")
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "out")

    def stop(*args, **options):
        raise RuntimeError("stopped")

    monkeypatch.setattr(R, step, stop)
    with pytest.raises(RuntimeError):
        R.deal_rollup_job(spark, log, [ledger], ledger, out, RUN)
    monkeypatch.undo()
    again = R.deal_rollup_job(spark, log, [ledger], ledger, out, RUN + later)
    assert bool(again.outputs) == repeated
    assert R.deal_rollup_job(spark, log, [ledger], ledger, out, RUN + later).paths == []
    outputs = R.written_batches(spark, out)
    assert duplicate_batches(outputs, log).count() == 0
    stored = spark.read.schema(R.ROLLUP_SCHEMA).option("recursiveFileLookup", "true").json(f"{out}/deal_rollup")
    assert spark_rows(stored) == spark_rows(R.deal_rollup(log))
    marks = read_ledger(spark, [ledger], FILE_LEDGER_SCHEMA)
    assert marks.count() == log.select("src_file").distinct().count()


def test_an_output_that_was_appended_twice_is_found(spark, sf_tiny, tmp_path):
    log = spark.read.parquet(f"{sf_tiny}/bid_log.parquet")
    for ledger in ("one", "two"):  # the second run has lost the first one's ledger and notes
        path = str(tmp_path / ledger)
        R.deal_rollup_job(spark, log, [path], path, str(tmp_path / f"out-{ledger}"), RUN)
    outputs = R.written_batches(spark, str(tmp_path / "out-one")).union(R.written_batches(spark, str(tmp_path / "out-two")))
    assert [r.lines_counted_twice for r in duplicate_batches(outputs, log).collect()] == [log.count()]


def test_a_large_day_is_written_as_several_files(spark, sf_small, tmp_path):
    log = spark.read.parquet(f"{sf_small}/bid_log.parquet")
    day = log.withColumn("time_stamp", F.lit("03/05/2024 10:00:00")).repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    try:
        write_bid_table(day, str(tmp_path / "one"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "one" / "dt=20240305").glob("*.parquet"))) > 1
    write_bid_table(log, str(tmp_path / "all"))
    days = list((tmp_path / "all").glob("dt=*"))
    assert len(list((tmp_path / "all").glob("dt=*/*.parquet"))) <= 2 * len(days)
