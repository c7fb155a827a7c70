"""Readers and writers on real files in a temporary folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from adtally import sinks
from adtally.operators.bids import blank_null_markers, with_day_key, with_hash_bucket
from adtally.operators.funnel import explode_days, explode_funnel_deals
from adtally.operators.urls import with_url_params
from adtally.sources import list_files, read_privacy_requests, read_tsv, recent_files, scan_dates
from tests.compare import rows_of
from tests.test_edge_cases import _funnel


def test_list_files_reads_listing_only(spark, tmp_path):
    for day, name, body in [("20240312", "a.tsv.gz", b"x" * 10), ("20240313", "b.tsv.gz", b"y"),
                            ("20240301", "c.tsv.gz", b"z" * 3), ("20240313", "d.txt", b"w")]:
        folder = tmp_path / "ssp" / f"dt={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body)
    manifest = list_files(spark, str(tmp_path / "ssp"), "*.tsv.gz")
    assert "content" not in manifest.columns
    sizes = {os.path.basename(r["path"]): r["size"] for r in manifest.collect()}
    assert sizes == {"a.tsv.gz": 10, "b.tsv.gz": 1, "c.tsv.gz": 3}
    prefix = manifest.first()["path"].split("/dt=")[0] + "/"
    recent = recent_files(manifest, "20240314", 3, prefix, ".tsv.gz")
    assert sorted(os.path.basename(r["path"]) for r in recent.collect()) == ["a.tsv.gz", "b.tsv.gz"]


def test_read_tsv_and_privacy_file(spark, tmp_path):
    # Made-up request lines: six tab-separated cells; the third is unnamed.
    (tmp_path / "req.txt").write_text(
        "2024-01-02 09:00:00.125\taa\t\tfalse\taccess\ta@example.com\n"
        "2024-01-02 10:00:00.000\tN/A\t\tfalse\tdelete\t\n")
    req = read_privacy_requests(spark, str(tmp_path / "req.txt"))
    assert req.columns == ["Date", "Id", "Flag", "Action", "User_Email"]
    assert [tuple(r) for r in req.collect()] == [
        ("2024-01-02 09:00:00.125", "aa", "false", "access", "a@example.com"),
        ("2024-01-02 10:00:00.000", "N/A", "false", "delete", None)]
    raw = read_tsv(spark, str(tmp_path / "req.txt"), 6)
    assert raw.columns == [f"_c{i}" for i in range(6)]


def test_blank_markers_day_key_and_bucket(spark):
    df = spark.createDataFrame([("\\N", "01/02/2024 1:00:00", "r1", 5),
                                ("x", "\\N", None, 6)], "a string, time_stamp string, "
                                                       "request_id string, n int")
    out = with_hash_bucket(with_day_key(blank_null_markers(df)))
    assert [tuple(r) for r in out.collect()] == [
        ("", "01/02/2024 1:00:00", "r1", 5, "20240102", 47),
        ("x", "", None, 6, None, 42)]


def test_scan_dates_and_explode_days(spark, tmp_path):
    funnel = (_funnel(spark, [(["A__1"], 0.5)]).withColumn("dt", F.lit("20240110"))
              .unionByName(_funnel(spark, [(["B__2"], 0.5)]).withColumn("dt", F.lit("20240111"))))
    funnel.write.partitionBy("dt").saveAsTable("funnel_scan_test")
    assert scan_dates(spark, "funnel_scan_test", []).count() == 0
    assert scan_dates(spark, "funnel_scan_test", ["20240111"]).count() == 1
    rows = explode_days(spark, "funnel_scan_test", ["20240110"]).collect()
    assert [(r["dt"], r["deal_id"], r["request_deal_floor_price"]) for r in rows] == [
        ("20240110", "A", 1.0)]
    assert explode_days(spark, "funnel_scan_test", ["20240110"]).columns == \
        explode_funnel_deals(funnel).columns


def test_sinks(spark, tmp_path):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(20)] + [(None, "n")],
                               "k bigint, v string")
    sinks.write_json_ranged(df, str(tmp_path / "ranged"), "k", files=3)
    parts = [f for f in os.listdir(tmp_path / "ranged") if f.endswith(".json.gz")]
    assert len(parts) >= 2
    text = "".join(gzip.open(tmp_path / "ranged" / f, "rt").read() for f in parts)
    assert '{"v":"n"}' in text
    run = dt.datetime(2024, 3, 5, 4, 3, tzinfo=dt.timezone.utc)
    out = sinks.append_json_batch(df, str(tmp_path / "batches"), "rollup", run)
    assert out.endswith("/rollup/2024/03/05/04/03")
    sinks.append_json_batch(df, str(tmp_path / "batches"), "rollup", run)
    assert len([f for f in os.listdir(out) if f.endswith(".json.gz")]) == 2
    days = spark.createDataFrame([("a", "20240101"), ("b", "20240102")], "x string, dt string")
    sinks.overwrite_partitions(days, str(tmp_path / "parts"))
    sinks.overwrite_partitions(days.where("dt = '20240102'").withColumn("x", F.lit("c")),
                               str(tmp_path / "parts"))
    back = spark.read.parquet(str(tmp_path / "parts"))
    assert rows_of([(r["x"], str(r["dt"])) for r in back.collect()]) == \
        rows_of([("a", "20240101"), ("c", "20240102")])
    sinks.save_table(days, "sinks_saved_once")
    with pytest.raises(Exception):
        sinks.save_table(days, "sinks_saved_once")


def test_with_url_params_column(spark):
    df = spark.createDataFrame([("/x?a=1&a=2",)], "u string")
    row = with_url_params(df, "u").first()
    assert [(e["name"], e["value"]) for e in row["params"]] == [("a", "2")]


def test_list_recent_files_lists_only_the_window(spark, tmp_path):
    from adtally.sources import list_recent_files
    for day, name in [("20240312", "a.tsv.gz"), ("20240314", "b.tsv.gz"), ("20240301", "c.tsv.gz"),
                      ("20240313", "d.txt")]:
        folder = tmp_path / "ssp" / f"dt={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"12345")
    got = list_recent_files(spark, str(tmp_path / "ssp"), "20240314", 3, suffix=".tsv.gz")
    assert sorted(os.path.basename(r["path"]) for r in got.collect()) == ["a.tsv.gz", "b.tsv.gz"]
    assert list_recent_files(spark, str(tmp_path / "ssp"), "20230101", 1).count() == 0
    everything = list_recent_files(spark, str(tmp_path / "ssp"), "20240314", 3, partitioned=False)
    assert everything.count() == 4


def test_read_tsv_skips_corrupt_files(spark, tmp_path):
    import gzip as _gzip
    with _gzip.open(tmp_path / "good.tsv.gz", "wt") as fh:
        fh.write("a\tb\nc\td\n")
    # A deliberately truncated gzip object, as left by an interrupted upload.
    data = (tmp_path / "good.tsv.gz").read_bytes()
    (tmp_path / "bad.tsv.gz").write_bytes(data[: len(data) // 2])
    rows = read_tsv(spark, str(tmp_path), 2, skip_corrupt=True).collect()
    assert sorted(tuple(r) for r in rows) == [("a", "b"), ("c", "d")]
    with pytest.raises(Exception):
        read_tsv(spark, str(tmp_path), 2).collect()
