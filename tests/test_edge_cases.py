"""Small hand-built inputs for the cell rules and every operator's corner cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import (
    bid_day_key,
    bid_hour_millis,
    compact_hour_millis,
    first_digits_int,
    hash_bucket,
    lenient_int,
    query_params,
)
from adtally.operators import adlogs as A
from adtally.operators import bids as B
from adtally.operators import funnel as Fn
from adtally.operators import ledger as L
from adtally.operators import privacy as P
from adtally.sources import BID_LOG_COLUMNS, malformed_notifications, notifications_to_manifest
from adtally.sources.privacy import name_request_cells
from tests.compare import rows_of


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_lenient_int(spark):
    vals = [" 12 ", "12.9", "+7", "-7", "z12", "", None, "12.", "99999999999", "1 2", "0"]
    got = [r[0] for r in _one_col(spark, vals).select(lenient_int("s")).collect()]
    assert got == [12, 12, 7, -7, None, None, None, 12, None, None, 0]


def test_first_digits(spark):
    vals = ["b5", "-5", "5", " 5 ", "x", None, "12.9"]
    got = [r[0] for r in _one_col(spark, vals).select(first_digits_int("s")).collect()]
    assert got == [5, 5, 5, 5, None, None, 12]


def test_bid_day_key(spark):
    vals = ["01/02/2024", "02/30/2024", "", "1/2/2024 10:11:12", "13/01/2024", "x 01/02/2024"]
    got = [r[0] for r in _one_col(spark, vals).select(bid_day_key("s")).collect()]
    assert got == ["20240102", None, None, "20240102", None, None]


def test_bid_hour_is_start_of_hour(spark):
    vals = ["3/2/2024 1:59:59", "03/02/2024 23:00:00 extra", "3/2/2024 24:00:00"]
    got = [r[0] for r in _one_col(spark, vals).select(bid_hour_millis("s")).collect()]
    assert got == [1709341200000, 1709420400000, None]


def test_compact_hour(spark):
    vals = ["20240102101500", "2024010210", "20240102", "garbage", None, "2024013125"]
    got = [r[0] for r in _one_col(spark, vals).select(compact_hour_millis("s")).collect()]
    assert got == [1704189600000, 1704189600000, None, None, None, None]


def test_hour_does_not_depend_on_session_time_zone(spark):
    df = _one_col(spark, ["2024031002", "03/10/2024 02:30:00"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(compact_hour_millis("s"), bid_hour_millis("s"), bid_day_key("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0][0] == 1710036000000
    assert got[1][1] == 1710036000000 and got[1][2] == "20240310"


def test_hash_bucket_values(spark):
    got = [r[0] for r in _one_col(spark, ["r1", "r2", " r1", "", None])
           .select(hash_bucket("s", 200)).collect()]
    assert got == [47, 86, 173, 172, 42]


def _raw_bids(spark, rows):
    """Made-up raw bid lines: (banner_id, deal_id, bid, result) plus fixed other cells."""
    full = []
    for i, (banner, deal, bid, result) in enumerate(rows):
        cells = {c: "x" for c in BID_LOG_COLUMNS}
        cells.update(rawid=str(i), time_stamp="01/02/2024 10:00:00", request_id=f"r{i}",
                     banner_id=banner, deal_id=deal, bid=bid, result=result)
        full.append(tuple(cells[c] for c in BID_LOG_COLUMNS) + ("s3://b/dt=20240102/f.tsv",))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in BID_LOG_COLUMNS]
                          + [T.StructField("src_file", T.StringType())])
    return spark.createDataFrame(full, schema)


# '' is an empty cell (NULL after reading) and '\\N' the null marker.
BID_CASES = [
    ("5", "D1", "1.5", "success"),
    ("b5", " D1 ", "2.25", " success "),
    ("-5", "D1", "0", "success"),
    ("5", "D1", "9", "nobid"),
    ("5", "D1", "9", "\\N"),
    ("5", "D1", "9", None),
    ("6", "D2", "\\N", "success"),
    ("0", "D1", "9", "success"),
    ("5", "\\N", "9", "success"),
    ("5", None, "9", "success"),
    ("5", "", "9", "success"),
]


def test_deal_rollup_cases(spark):
    got = rows_of([tuple(r) for r in B.deal_rollup(_raw_bids(spark, BID_CASES)).collect()])
    assert got == rows_of([("D1", 3.75, 5, 5, 2), ("D2", 0.0, 6, 1, 0)])


def test_rollup_of_parts_sums_to_rollup_of_whole(spark):
    raw = _raw_bids(spark, BID_CASES * 3)
    parts = raw.withColumn("part", F.col("rawid").cast("int") % 4)
    by_part = B.deal_rollup(parts, by=["part"]).drop("part")
    assert rows_of([tuple(r) for r in B.sum_rollups(by_part).collect()]) == \
        rows_of([tuple(r) for r in B.deal_rollup(raw).collect()])


def test_bid_quarantine_reasons(spark):
    rows = [("5", "D1", "1", "success"), ("0", "D1", "1", "success"),
            ("5", "", "1", "success"), ("5", "D1", "abc", "success"),
            ("5", "D1", "", "success"), ("5", "D1", "1", None)]
    df = _raw_bids(spark, rows).withColumn(
        "time_stamp", F.when(F.col("rawid") == "0", F.lit("13/45/2024")).otherwise(F.col("time_stamp")))
    got = [r["reason"] for r in B.with_bid_problem(df).orderBy(F.col("rawid").cast("int")).collect()]
    assert got == ["bad_date", "bad_banner", "no_deal", "bad_bid", None, "no_result"]


def _ad_rows(spark):
    # Made-up event lines: ts, event_id, impression_id, zone, banner, event type.
    rows = [
        ("20240102101500", "e1", "i", "12", "7", "complete"),
        ("20240102105959", "e2", "i", " 12 ", "7", " complete "),
        ("20240102103000", "e3", "i", "12.9", "+7", "start"),
        ("20240102110000", "e4", "i", "12", "7", "Complete"),
        ("20240102110000", "e5", "i", "z12", "7", "complete"),
        ("20240102110000", "e6", "i", "0", "7", "complete"),
        ("20240102110000", "e7", "i", "12", "-7", "complete"),
        ("garbage", "e8", "i", "12", "7", "complete"),
    ]
    return spark.createDataFrame(rows, "ts string, event_id string, impression_id string, "
                                       "zone_id string, banner_id string, event_type string")


def test_hourly_counts_cases(spark):
    counts = A.hourly_counts(A.parse_ad_log(_ad_rows(spark), A.EVENTS))
    assert rows_of([tuple(r) for r in counts.collect()]) == rows_of(
        [(1704189600000, 12, 7, 3), (1704193200000, 12, 7, 1), (None, 12, 7, 1)])
    complete = A.hourly_event_counts(_ad_rows(spark))
    assert rows_of([tuple(r) for r in complete.collect()]) == rows_of(
        [(1704189600000, 12, 7, "complete", 2), (None, 12, 7, "complete", 1)])


def test_ad_quarantine_reasons(spark):
    q = A.quarantine_ad_log(_ad_rows(spark), A.EVENTS, "events")
    assert rows_of([tuple(r) for r in q.collect()]) == rows_of(
        [("events", "e5", "bad_zone"), ("events", "e6", "bad_zone"),
         ("events", "e7", "bad_banner")])


def _funnel(spark, deals_and_floor):
    # Made-up funnel rows: one request per entry, with the given deals and floor.
    base = {
        "request_id": "r", "dt": "20240102",
        "request_po_date": dt.datetime(2024, 1, 2, 5, 6, 7),
        "request_utc_date": dt.datetime(2024, 1, 2, 10, 6, 7),
        "geo_country": "us", "publisher_id": 1, "selected_deal": "A", "device_type": "phone",
        "response_programmatic_deal_type": "Direct", "media_supply_source_id": 1,
        "publisher_ut_placement_group_id": 2, "response_selected_ad_unit_id": 3,
    }
    fields = [T.StructField(k, T.StringType()) for k in ("request_id", "dt")] + [
        T.StructField("request_po_date", T.TimestampType()),
        T.StructField("request_utc_date", T.TimestampType()),
        T.StructField("geo_country", T.StringType()),
        T.StructField("publisher_id", T.IntegerType()),
        T.StructField("request_deals", T.ArrayType(T.StringType())),
        T.StructField("selected_deal", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("response_programmatic_deal_type", T.StringType()),
        T.StructField("media_supply_source_id", T.IntegerType()),
        T.StructField("publisher_ut_placement_group_id", T.IntegerType()),
        T.StructField("response_selected_ad_unit_id", T.IntegerType()),
    ] + [T.StructField(m, T.DoubleType() if m in ("creative_cost", "hb_win_cost")
                       else T.LongType()) for m in Fn.MEASURES] + [
        T.StructField("request_deal_floor_price", T.DoubleType())]
    rows = []
    for deals, floor in deals_and_floor:
        vals = dict(base, request_deals=deals, request_deal_floor_price=floor)
        for m in Fn.MEASURES:
            vals[m] = None if m == Fn.ZERO_FILLED else (1.5 if m in ("creative_cost", "hb_win_cost") else 1)
        rows.append(tuple(vals.get(f.name) for f in fields))
    return spark.createDataFrame(rows, T.StructType(fields))


def test_deal_explosion_floor_cases(spark):
    cases = [(["A__1.5", "B__0"], 0.75), (["C"], 0.75), (["D__0"], None),
             (["E__x", "F__2__9"], 0.75), (["N/A__3"], 0.75), (["G__1", "N/A"], 0.75),
             (["H__1", None], 0.75), ([], 0.75), (None, 0.75), (["A__1.5", "A__1.5"], 0.5)]
    out = Fn.explode_funnel_deals(_funnel(spark, cases))
    got = rows_of([(r["deal_id"], r["request_deal_floor_price"]) for r in out.collect()])
    assert got == rows_of([("A", 1.5), ("B", 0.75), ("C", -1.0), ("D", -1.0), ("E", -1.0),
                           ("F", 2.0), ("N/A", 3.0), ("A", 1.5), ("A", 1.5)])
    first = out.first()
    assert first["request_po_date"] == dt.datetime(2024, 1, 2)
    assert first["is_programmatic"] == 0 and first["ias_inview1s_impressions"] == 0
    assert len(out.columns) == 33


def test_dropped_funnel_reasons(spark):
    cases = [(None, 1.0), ([], 1.0), (["A", None], 1.0), (["A", "N/A"], 1.0), (["N/A__3"], 1.0)]
    got = rows_of([tuple(r) for r in Fn.dropped_funnel_requests(_funnel(spark, cases)).collect()])
    assert got == rows_of([("20240102", "null_deals", 1), ("20240102", "no_deals", 1),
                           ("20240102", "null_deal", 1), ("20240102", "na_deal", 1)])


def test_country_and_programmatic(spark):
    df = spark.createDataFrame([("us", "Direct"), ("US", "direct"), ("de", None), (None, "PMP")],
                               "c string, t string")
    from adtally.functions import country_bucket, programmatic_flag
    got = [tuple(r) for r in df.select(country_bucket("c"), programmatic_flag("t")).collect()]
    assert got == [("us", 0), ("N/A", 1), ("N/A", 1), ("N/A", 1)]


def _requests(spark):
    # Made-up request lines with invented ids and addresses.
    rows = [
        ("2024-01-02 09:00:00.125", "aa", None, "false", "access", "a@example.com"),
        ("2024-01-02 09:05:00.000", "aa", None, "false", "access", None),
        ("2024-01-02 10:00:00.000", "N/A", None, "false", "access", "b@example.com"),
        ("2024-01-04 10:00:00.000", "bb", None, "false", "delete", "N/A"),
        ("2024-01-02 11:00:00.000", "CC", None, "false", "access", None),
        ("2024-01-02 11:00:00.000", "", None, "false", "access", None),
        ("2024-01-02 11:00:00.000", "dd", None, "false", " access", None),
    ]
    raw = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    return name_request_cells(raw)


def test_privacy_cases(spark):
    req = _requests(spark)
    assert sorted((r[0] or "") for r in P.request_ids(req).collect()) == ["", "CC", "N/A", "aa", "aa"]
    assert [r[0] for r in P.actionable_requests(req, ["20240102"]).collect()] == ["aa", "aa", "CC"]
    devices = spark.createDataFrame([("aa",), ("bb",), ("cc",)], "device_id string")
    assert [r[0] for r in P.match_devices(devices, req).collect()] == ["aa"]
    assert sorted(r[0] for r in P.unmatched_requests(devices, req).collect()) == ["CC"]


def test_url_params_example(spark):
    # Made-up URLs, some with deliberately broken escapes.
    df = _one_col(spark, ["/x?a=1&b=p+q%2Fr&a=2&flag&e=&s=ab==&l=1|2#f", "/x", None,
                          "/y?%zz=1&v=%zz&;&k=1;k=", "/z#frag?a=1", "/s?a=%+0&%-1=2"], "u")
    got = [r[0] for r in df.select(query_params("u")).collect()]
    as_dicts = [None if g is None else [(e["name"], e["value"]) for e in g] for g in got]
    assert sorted(as_dicts[0]) == sorted([("a", "2"), ("b", "p q/r"), ("flag", None), ("e", ""),
                                          ("s", "ab=="), ("l", "1|2")])
    assert not as_dicts[1] and not as_dicts[2]
    assert sorted(as_dicts[3]) == [("k", ""), ("v", None)]
    assert not as_dicts[4]
    assert as_dicts[5] == [("a", None)]


def _notifications(spark):
    # Made-up queue messages; m4 and m6 are deliberately malformed JSON.
    def body(msg):
        import json
        return json.dumps({"Type": "Notification", "Message": json.dumps(msg)})

    def rec(event, bucket, key, size):
        return {"eventName": event, "s3": {"bucket": {"name": bucket},
                                           "object": {"key": key, "size": size}}}
    rows = [
        ("m1", body({"Records": [rec("ObjectCreated:Put", "b", "dt%3D1/a+b", 5)]})),
        ("m1", body({"Records": [rec("ObjectCreated:Put", "b", "dt%3D1/a+b", 5)]})),
        ("m2", body({"Records": [rec("ObjectCreated:CompleteMultipartUpload", "b", "k", 1)]})),
        ("m3", body({"NoRecords": 1})),
        ("m4", "not json"),
        ("m5", body({"Records": []})),
        ("m6", '{"Message": "{broken"}'),
        ("m7", body({"Records": [rec("ObjectCreated:Put", "b", "bad%zzkey", 1),
                                 rec("ObjectCreated:Put", "b", "ok", 2)]})),
    ]
    return spark.createDataFrame(rows, "message_id string, body string")


def test_notification_manifest(spark):
    got = rows_of([tuple(r) for r in notifications_to_manifest(_notifications(spark)).collect()])
    assert got == rows_of([("s3://b/dt=1/a b", 5), ("s3://b/dt=1/a b", 5), ("s3://b/ok", 2)])


def test_malformed_notifications(spark):
    got = rows_of([tuple(r) for r in malformed_notifications(_notifications(spark)).collect()])
    assert got == rows_of([("m2", "no_put"), ("m3", "no_records"), ("m4", "bad_json"),
                           ("m5", "no_records"), ("m6", "bad_json")])


@pytest.mark.parametrize("gib,buckets", [(5, 200), (10, 200), (10.5, 210), (25, 500)])
def test_batch_stats_buckets(spark, gib, buckets):
    files = spark.createDataFrame([("p", int(gib * (1 << 30)))], "path string, size bigint")
    row = L.batch_stats(files, normal_gb=10).first()
    assert row["buckets"] == buckets and row["file_count"] == 1


def test_batch_stats_empty(spark):
    row = L.batch_stats(spark.createDataFrame([], "path string, size bigint"), 10).first()
    assert (row["file_count"], row["total_bytes"], row["buckets"]) == (0, 0, 200)


def test_dirty_dates_cases(spark):
    # Made-up day ledger rows.
    rows = [("20240110", "request_funnel", 5), ("20240109", "request_funnel", 5),
            ("20240109", "deal_explosion", 5), ("20240108", "deal_explosion", 5),
            ("20240107", "request_funnel", 6), ("20240107", "deal_explosion", 5),
            ("20240106", "request_funnel", 6), ("20240106", "deal_explosion", 5),
            ("20240110", "other", 9)]
    ledger = spark.createDataFrame(rows, "dt string, job string, version bigint")
    got = rows_of([tuple(r) for r in L.dirty_dates(ledger, "20240110", 3).collect()])
    assert got == rows_of([("20240110", 5, None), ("20240107", 6, 5)])


def test_new_files_and_pending(spark):
    # Made-up manifest and ledger rows.
    manifest = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2), ("c", 1)],
                                     "path string, size bigint")
    ledger = spark.createDataFrame([("a", "deal_rollup", 1), ("b", "bid_to_parquet", 1)],
                                   "path string, job string, version bigint")
    got = rows_of([tuple(r) for r in L.new_files(manifest, ledger).collect()])
    assert got == rows_of([("b", 2), ("c", 1)])


def test_top_k_per_group_matches_a_single_ranking(spark):
    from pyspark.sql import Window
    rows = [("d1", f"x{i}", float(i % 7)) for i in range(200)] + \
        [("d2", f"y{i}", 5.0) for i in range(30)] + [("d3", "z", 1.0)]
    df = spark.createDataFrame(rows, "g string, item string, s double")
    got = B.top_k_per_group(df, "g", "item", "s", 10, fanout=8)
    w = Window.partitionBy("g").orderBy(F.col("s").desc())
    want = df.withColumn("rank", F.rank().over(w).cast("int")).where("rank <= 10")
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in want.collect()])
