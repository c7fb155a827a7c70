"""File streams: every file consumed once across a stop and a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtally.operators import adlogs as A
from adtally.operators.bids import deal_rollup
from adtally.operators.privacy import request_ids
from adtally.sources import BID_LOG_COLUMNS, notifications_to_manifest, read_bid_tsv, read_table
from adtally.sources.privacy import name_request_cells
from adtally.streaming import jobs as S
from adtally.streaming.sources import bid_tsv_stream, parquet_stream
from tests.compare import rows_of


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def _write_bid_file(folder, name, rows):
    # Made-up bid lines: (deal, banner, bid, result); '' cells are empty.
    lines = []
    for i, (deal, banner, bid, result) in enumerate(rows):
        cells = {c: "x" for c in BID_LOG_COLUMNS}
        cells.update(rawid=f"{name}-{i}", deal_id=deal, banner_id=banner, bid=bid,
                     result=result, time_stamp="03/02/2024 10:00:00")
        lines.append("\t".join(cells[c] for c in BID_LOG_COLUMNS))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


FILE_ROWS = [
    [("D1", "5", "1.5", "success"), ("D1", "5", "2", "nobid"), ("D2", "b7", "0.25", "success")],
    [("D1", "5", "0.5", "success"), (" D1 ", "-5", "\\N", "success"), ("", "5", "1", "success")],
    [("D3", "9", "abc", "success"), ("D3", "9", "4", "\\N")],
    [("D1", "5", "3", "success"), ("D2", "7", "1", "")],
    [("D00042", "1", "2.5", "success")] * 4,
]


def test_deal_rollup_stream_resumes_without_skipping_or_repeating(spark, tmp_path):
    landing = tmp_path / "landing" / "dt=20240302"
    for i in range(3):
        _write_bid_file(landing, f"f{i}.tsv", FILE_ROWS[i])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    S.run_until_done(S.deal_rollup_stream(
        bid_tsv_stream(spark, str(tmp_path / "landing"), "*.tsv", 1), out, cp))
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 3
    for i in range(3, 5):
        _write_bid_file(landing, f"f{i}.tsv", FILE_ROWS[i])
    S.run_until_done(S.deal_rollup_stream(
        bid_tsv_stream(spark, str(tmp_path / "landing"), "*.tsv", 1), out, cp))
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 5
    whole = deal_rollup(read_bid_tsv(spark, str(tmp_path / "landing")))
    assert _rows(S.read_stream_rollup(spark, out)) == _rows(whole)


def _split_table(spark, data_dir, table, folder, parts):
    df = read_table(spark, data_dir, table)
    chunks = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        (chunks.where(F.col("_part") == p).drop("_part")
         .coalesce(1).write.parquet(str(folder / f"part{p}")))
    return df.schema


def _land(src, dst, names):
    dst.mkdir(parents=True, exist_ok=True)
    for n in names:
        for f in os.listdir(src / n):
            if f.endswith(".parquet"):
                os.link(src / n / f, dst / f"{n}-{f}")


def test_hourly_counts_stream_restart(spark, sf_tiny, tmp_path):
    schema = _split_table(spark, sf_tiny, "ad_requests", tmp_path / "parts", 3)
    landing = tmp_path / "landing"
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _land(tmp_path / "parts", landing, ["part0", "part1"])
    S.run_until_done(S.hourly_counts_stream(parquet_stream(spark, str(landing), schema,
                                                           1), out, cp))
    _land(tmp_path / "parts", landing, ["part2"])
    S.run_until_done(S.hourly_counts_stream(parquet_stream(spark, str(landing), schema,
                                                           1), out, cp))
    want = A.hourly_counts(A.parse_ad_log(read_table(spark, sf_tiny, "ad_requests"), A.REQUESTS))
    assert _rows(S.read_current_counts(spark, out)) == _rows(want)


def test_current_counts_read_only_what_follows_the_snapshot(spark, tmp_path):
    out = str(tmp_path / "out")
    schema = "intervalStart long, zoneId int, bannerId int, count long"

    def update(batch, *rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/batch_id={batch}")

    assert S.compact_counts(spark, out) == -1 and S.read_current_counts(spark, out).count() == 0
    update(8, (1, 1, 1, 5), (None, 1, 1, 2))
    update(9, (1, 1, 1, 6))
    assert S.compact_counts(spark, out) == 9
    update(10, (1, 1, 1, 7), (2, 1, 1, 1))
    want = _rows(spark.createDataFrame([(1, 1, 1, 7), (2, 1, 1, 1), (None, 1, 1, 2)], schema))
    assert _rows(S.read_current_counts(spark, out)) == want
    read = S.read_current_counts(spark, out).inputFiles()
    assert len(read) > 0 and not any("/out/batch_id=8/" in f or "/out/batch_id=9/" in f for f in read)
    assert S.compact_counts(spark, out) == 10 and _rows(S.read_current_counts(spark, out)) == want
    assert not any("/out/batch_id" in f for f in S.read_current_counts(spark, out).inputFiles())


def test_notification_stream_restart(spark, sf_small, tmp_path):
    schema = _split_table(spark, sf_small, "storage_notifications", tmp_path / "parts", 2)
    landing = tmp_path / "landing"
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _land(tmp_path / "parts", landing, ["part0"])
    S.run_until_done(S.notification_manifest_stream(
        parquet_stream(spark, str(landing), schema, 1), out, cp))
    _land(tmp_path / "parts", landing, ["part1"])
    S.run_until_done(S.notification_manifest_stream(
        parquet_stream(spark, str(landing), schema, 1), out, cp))
    want = notifications_to_manifest(read_table(spark, sf_small, "storage_notifications"))
    assert _rows(S.read_manifest(spark, out)) == _rows(want)


def test_privacy_stream_restart(spark, sf_small, tmp_path):
    schema = _split_table(spark, sf_small, "privacy_requests", tmp_path / "parts", 2)
    landing = tmp_path / "landing"
    table, ids, cp = str(tmp_path / "table"), str(tmp_path / "ids"), str(tmp_path / "cp")
    _land(tmp_path / "parts", landing, ["part0"])
    S.run_until_done(S.privacy_access_stream(
        parquet_stream(spark, str(landing), schema, 1), table, ids, cp))
    _land(tmp_path / "parts", landing, ["part1"])
    S.run_until_done(S.privacy_access_stream(
        parquet_stream(spark, str(landing), schema, 1), table, ids, cp))
    raw = read_table(spark, sf_small, "privacy_requests")
    assert S.read_request_table(spark, table).count() == raw.count()
    want = request_ids(name_request_cells(raw))
    assert _rows(S.read_access_ids(spark, ids)) == _rows(want)



def test_incremental_deal_rollup_over_gzip_landing(spark, tmp_path):
    import gzip as _gzip
    landing = tmp_path / "landing" / "dt=20240302"
    _write_bid_file(landing, "a.tsv", FILE_ROWS[0])
    with open(landing / "a.tsv", "rb") as src, _gzip.open(landing / "b.tsv.gz", "wb") as dst:
        dst.write(src.read().replace(b"a.tsv-", b"b.tsv-"))
    got = S.incremental_deal_rollup(spark, str(tmp_path / "landing"), str(tmp_path / "out"),
                                    str(tmp_path / "cp"))
    whole = deal_rollup(read_bid_tsv(spark, str(tmp_path / "landing")))
    assert _rows(got) == _rows(whole)
    assert read_bid_tsv(spark, str(tmp_path / "landing")).count() == 2 * len(FILE_ROWS[0])


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    landing = tmp_path / "landing" / "dt=20240302"
    for i in range(3):
        _write_bid_file(landing, f"f{i}.tsv", FILE_ROWS[i])
    out, cp = str(tmp_path / "out"), tmp_path / "cp"
    S.run_until_done(S.deal_rollup_stream(
        bid_tsv_stream(spark, str(tmp_path / "landing"), "*.tsv", 1), out, str(cp)))
    before = _rows(S.read_stream_rollup(spark, out))
    # Forget that the last batch finished, as after a crash between its write and its commit.
    (cp / "commits" / "2").unlink()
    (cp / "commits" / ".2.crc").unlink(missing_ok=True)
    S.run_until_done(S.deal_rollup_stream(
        bid_tsv_stream(spark, str(tmp_path / "landing"), "*.tsv", 1), out, str(cp)))
    assert (cp / "commits" / "2").exists()
    assert _rows(S.read_stream_rollup(spark, out)) == before
