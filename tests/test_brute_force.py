"""Queries without reference SQL, checked against plain-Python versions or error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from adtally.functions import hash_bucket
from adtally.plans import adlogs, bids
from adtally.sources import read_table


def _decode(text: str) -> str | None:
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return None
    return unquote_to_bytes(text.replace("+", " ")).decode("utf-8", errors="replace")


def python_params(url: str | None) -> list[tuple[str, str | None]]:
    """Query parameters by the documented rules, written out in Python."""
    if not url:
        return []
    m = re.match(r"^[^?#]*\?([^#]*)", url, re.S)
    if not m:
        return []
    out: dict[str, str | None] = {}
    for piece in re.split("[&;]", m.group(1)):
        if not piece:
            continue
        if "=" in piece:
            name, value = piece.split("=", 1)
            value = _decode(value)
        else:
            name, value = piece, None
        name = _decode(name)
        if name is None:
            continue
        out.pop(name, None)
        out[name] = value
    return list(out.items())


def _check_params(spark, data_dir, table, id_col, url_col, report):
    raw = read_table(spark, data_dir, table).select(id_col, url_col).collect()
    want = Counter((r[id_col], n, v) for r in raw for n, v in python_params(r[url_col]))
    got = Counter(tuple(r) for r in report(spark, data_dir).collect())
    assert got == want


def test_tracking_url_params(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        _check_params(spark, d, "ad_clicks", "click_id", "click_url", adlogs.tracking_url_params)


def test_referrer_url_params(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        _check_params(spark, d, "bid_log", "rawid", "referrer_url", bids.referrer_url_params)


def test_approx_users_per_deal_within_bounds(spark, sf_small):
    exact = {r["deal_id"]: r["users"] for r in bids.distinct_users_per_deal(spark, sf_small)
             .collect()}
    approx = {r["deal_id"]: r["approx_users"]
              for r in bids.approx_distinct_users_per_deal(spark, sf_small).collect()}
    assert set(exact) == set(approx)
    for deal, n in exact.items():
        tol = 0.05 * n if n >= 1000 else 50
        assert abs(approx[deal] - n) <= tol, deal


def test_approx_users_per_zone_day_within_bounds(spark, sf_small):
    parsed = (adlogs.A.with_day(adlogs.A.parse_ad_log(
        read_table(spark, sf_small, "ad_impressions"), adlogs.A.IMPRESSIONS,
        {"user_id": adlogs.A.IMPRESSIONS.user})))
    exact = {(r["day"], r["zoneId"]): r["n"] for r in parsed.groupBy("day", "zoneId")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r["day"], r["zoneId"]): r["approx_users"]
              for r in adlogs.approx_unique_users_per_zone_daily(spark, sf_small).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 3), k


def _rank_ok(values: list, value, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_bid_quantiles_within_rank_tolerance(spark, sf_small):
    from adtally.operators.bids import bid_col, is_response, result_col
    from adtally.functions import clean_text
    raw = read_table(spark, sf_small, "bid_log")
    resp = (raw.where(is_response(bid_col(), result_col()))
            .select(clean_text("dsp").alias("dsp"), bid_col().alias("bid")).collect())
    by_dsp: dict = {}
    for r in resp:
        by_dsp.setdefault(r["dsp"], []).append(r["bid"])
    out = bids.bid_price_quantiles_by_dsp(spark, sf_small).collect()
    assert {r["dsp"] for r in out} == set(by_dsp)
    for r in out:
        vals = sorted(by_dsp[r["dsp"]])
        assert r["responses"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q), (r["dsp"], col)


def test_response_time_quantiles_within_rank_tolerance(spark, sf_small):
    from adtally.functions import clean_text, lenient_int
    from adtally.operators.bids import day_col
    raw = read_table(spark, sf_small, "bid_log")
    rows = (raw.select(day_col().alias("dt"), clean_text("dsp").alias("dsp"),
                       lenient_int(clean_text("dsp_response_time")).alias("ms"))
            .where(F.col("ms") >= 0).collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["dt"], r["dsp"]), []).append(r["ms"])
    out = bids.dsp_response_time_quantiles(spark, sf_small).collect()
    assert {(r["dt"], r["dsp"]) for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[(r["dt"], r["dsp"])])
        assert r["lines"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p95"], 0.95)


def test_hash_buckets_match_their_definition(spark, sf_small):
    counts = bids.bid_hash_bucket_counts(spark, sf_small)
    raw = read_table(spark, sf_small, "bid_log")
    assert counts.agg(F.sum("lines")).first()[0] == raw.count()
    assert counts.where((F.col("hash_partition") < 0) | (F.col("hash_partition") >= 200)).count() == 0
    typed = bids.parse_bid_log(spark, sf_small)
    direct = typed.groupBy("dt", "hash_partition").count()
    assert sorted(map(tuple, direct.collect()), key=str) == \
        sorted(map(tuple, counts.collect()), key=str)
    nulls = spark.createDataFrame([(None,)], "r string").select(hash_bucket("r")).first()[0]
    assert nulls == 42


def test_duplicate_batches_against_python(spark, sf_small):
    from adtally.operators.ledger import duplicate_batches
    bids_df = read_table(spark, sf_small, "bid_log")
    files = [r[0] for r in bids_df.select("src_file").distinct().orderBy("src_file").collect()]
    # Made-up outputs: b repeats two files of a, c (a retry with b's version) one of b's and one of a's; d is new.
    outputs = [("out/a", 10, files[:4]), ("out/b", 20, [*files[2:6], files[2], None]), ("out/c", 20, [files[0], files[5]]),
               ("out/d", 30, ["s3://gone/x.tsv.gz", *files[6:8]]), ("out/e", 40, ["s3://gone/x.tsv.gz"])]
    lines = Counter(r[0] for r in bids_df.select("src_file").collect())
    first: dict = {}
    want = {}
    for path, version, held in outputs:
        batch = {p for p in held if p}
        repeated = [p for p in batch if p in first]
        if repeated:
            want[path] = (version, len(batch), len(repeated), min(first[p] for p in repeated),
                          sum(lines.get(p, 0) for p in repeated))
        for p in batch:
            first.setdefault(p, version)
    batches = spark.createDataFrame(outputs, "output_path string, version bigint, files array<string>")
    got = {r[0]: tuple(r)[1:] for r in duplicate_batches(batches, bids_df).collect()}
    assert got == want and set(want) == {"out/b", "out/c", "out/e"}


def test_rollup_laws(spark, sf_small, odd_dir):
    from adtally.operators.bids import banner_col, deal_col, is_valid_deal, result_col
    from adtally.operators.bids import deal_rollup, sum_rollups
    for d in (sf_small, odd_dir):
        raw = read_table(spark, d, "bid_log")
        rollup = deal_rollup(raw)
        totals = rollup.agg(F.sum("totalRequests"), F.sum("totalResponses")).first()
        with_result = raw.where(is_valid_deal(banner_col(), deal_col())
                                & result_col().isNotNull()).count()
        assert totals[0] == with_result
        assert rollup.where(F.col("totalResponses") > F.col("totalRequests")).count() == 0
        by_file = deal_rollup(raw, by=["src_file"]).drop("src_file")
        a = sorted((r[0], r[2], round(r[1], 6), r[3], r[4]) for r in sum_rollups(by_file).collect())
        b = sorted((r[0], r[2], round(r[1], 6), r[3], r[4]) for r in rollup.collect())
        assert a == b


def test_long_urls_with_many_repeated_names(spark):
    from adtally.operators.urls import url_params
    # Made-up tracking URLs with thousands of parameters and repeated names.
    urls = [(str(i), "/t?" + "&".join(f"k{j % (300 + i)}=v{j}" for j in range(3000)))
            for i in range(8)]
    df = spark.createDataFrame(urls, "id string, u string")
    got = Counter(tuple(r) for r in url_params(df, "id", "u").collect())
    assert got == Counter((i, n, v) for i, u in urls for n, v in python_params(u))
