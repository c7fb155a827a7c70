"""Generated inputs: Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtally.functions import (
    bid_day_key,
    compact_hour_millis,
    first_digits_int,
    lenient_int,
    query_params,
)
from tests.test_brute_force import python_params

INT_MAX = 2**31 - 1
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


def py_lenient_int(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", s.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -INT_MAX - 1 <= v <= INT_MAX else None


def py_first_digits(s):
    m = re.search(r"[0-9]+", s) if s is not None else None
    if not m:
        return None
    v = int(m.group(0))
    return v if v <= INT_MAX else None


def py_bid_day(s):
    m = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s) if s is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2))).strftime("%Y%m%d")
    except ValueError:
        return None


def py_compact_hour(s):
    head = s[:10] if s is not None else None
    if head is None or not re.fullmatch(r"[0-9]{10}", head):
        return None
    try:
        t = dt.datetime(int(head[:4]), int(head[4:6]), int(head[6:8]), int(head[8:10]),
                        tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp() * 1000)


numberish = st.text(alphabet="0123456789+-. bz", max_size=12)
digits = st.integers(min_value=0, max_value=99).map(str)
dates = st.builds(lambda m, d, y, tail: f"{m}/{d}/{y}{tail}", digits, digits,
                  st.sampled_from(["2024", "2023", "1999", "2100", "202"]),
                  st.sampled_from(["", " 10:11:12", "x", "/1"]))
hours = st.builds(lambda y, mo, d, h, tail: f"{y}{mo:02d}{d:02d}{h:02d}{tail}",
                  st.sampled_from(["2024", "2023", "1999"]), st.integers(0, 13),
                  st.integers(0, 32), st.integers(0, 25), st.sampled_from(["", "1530", "x"]))
url_piece = st.text(alphabet="ab=%2F+|;&?#CDE0", max_size=6)
urls = st.builds(lambda pre, parts: pre + "".join(parts),
                 st.sampled_from(["/x?", "http://h/p?", "/x", "?", "/a#b?"]),
                 st.lists(url_piece, max_size=6))


@SETTINGS
@given(st.lists(st.one_of(numberish, st.none()), min_size=1, max_size=60))
def test_lenient_int_property(spark, values):
    assert _spark_values(spark, values, lenient_int("s")) == [py_lenient_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(numberish, st.text(max_size=14), st.none()), min_size=1, max_size=60))
def test_first_digits_property(spark, values):
    assert _spark_values(spark, values, first_digits_int("s")) == \
        [py_first_digits(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(dates, st.none()), min_size=1, max_size=60))
def test_bid_day_property(spark, values):
    assert _spark_values(spark, values, bid_day_key("s")) == [py_bid_day(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(hours, st.none()), min_size=1, max_size=60))
def test_compact_hour_property(spark, values):
    assert _spark_values(spark, values, compact_hour_millis("s")) == \
        [py_compact_hour(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(urls, st.none()), min_size=1, max_size=40))
def test_query_params_property(spark, values):
    got = _spark_values(spark, values, query_params("s"))
    got = [sorted((e["name"], e["value"]) for e in g) if g else [] for g in got]
    want = [sorted(python_params(v)) for v in values]
    assert got == want


def py_bid_hour(s):
    m = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", s) \
        if s is not None else None
    if not m:
        return None
    mo, d, y, h, mi, se = (int(g) for g in m.groups())
    try:
        t = dt.datetime(y, mo, d, h, mi, se, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.replace(minute=0, second=0).timestamp() * 1000)


def py_iso_day(s):
    head = s[:10] if s is not None else None
    if head is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10])).strftime("%Y%m%d")
    except ValueError:
        return None


def py_compact_day(s):
    head = s[:8] if s is not None else None
    if head is None or not re.fullmatch(r"[0-9]{8}", head):
        return None
    try:
        dt.date(int(head[:4]), int(head[4:6]), int(head[6:8]))
    except ValueError:
        return None
    return head


bid_times = st.builds(lambda m, d, h, mi, se, tail: f"{m}/{d}/2024 {h}:{mi}:{se}{tail}",
                      st.integers(0, 13).map(str), st.integers(0, 32).map(str),
                      st.integers(0, 25).map(str), st.sampled_from(["00", "59", "60", "5"]),
                      st.sampled_from(["00", "59", "61"]), st.sampled_from(["", " x"]))
iso = st.builds(lambda y, mo, d, tail: f"{y}-{mo:02d}-{d:02d}{tail}",
                st.sampled_from(["2024", "2023"]), st.integers(0, 13), st.integers(0, 32),
                st.sampled_from(["", " 10:00:00.000", "T1"]))


@SETTINGS
@given(st.lists(st.one_of(bid_times, st.none()), min_size=1, max_size=60))
def test_bid_hour_property(spark, values):
    from adtally.functions import bid_hour_millis
    assert _spark_values(spark, values, bid_hour_millis("s")) == [py_bid_hour(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(iso, hours, st.none()), min_size=1, max_size=60))
def test_iso_and_compact_day_property(spark, values):
    from adtally.functions import compact_day_key, iso_day_key
    assert _spark_values(spark, values, iso_day_key("s")) == [py_iso_day(v) for v in values]
    assert _spark_values(spark, values, compact_day_key("s")) == \
        [py_compact_day(v) for v in values]


def py_manifest(body):
    """Created-object paths and sizes of one notification, by the documented rules."""
    import json
    from tests.test_brute_force import _decode
    try:
        outer = json.loads(body)
        inner = json.loads(outer["Message"])
        records = inner["Records"]
    except (ValueError, TypeError, KeyError):
        return []
    out = []
    for r in records if isinstance(records, list) else []:
        if r.get("eventName") != "ObjectCreated:Put":
            continue
        obj = r["s3"]["object"]
        key = _decode(obj["key"])
        if key is not None:
            out.append(("s3://" + r["s3"]["bucket"]["name"] + "/" + key, obj["size"]))
    return out


def _body(draw_records, wrap):
    import json
    message = json.dumps({"Records": draw_records}) if wrap != "no_records" else json.dumps({})
    if wrap == "broken_message":
        message = message[:-1]
    body = json.dumps({"Type": "Notification", "Message": message})
    return body if wrap != "broken_body" else body[:-2]


records = st.lists(st.fixed_dictionaries({
    "eventName": st.sampled_from(["ObjectCreated:Put", "ObjectCreated:Copy", "ObjectRemoved"]),
    "s3": st.fixed_dictionaries({
        "bucket": st.fixed_dictionaries({"name": st.sampled_from(["b", "landing"])}),
        "object": st.fixed_dictionaries({
            "key": st.text(alphabet="ab/=%3D+2F.", max_size=10),
            "size": st.integers(0, 10**12)}),
    }),
}), max_size=3)
bodies = st.builds(_body, records,
                   st.sampled_from(["ok", "ok", "ok", "no_records", "broken_message",
                                    "broken_body"]))


@SETTINGS
@given(st.lists(bodies, min_size=1, max_size=30))
def test_notification_manifest_property(spark, values):
    from adtally.sources import notifications_to_manifest
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, body string")
    got = sorted(tuple(r) for r in notifications_to_manifest(df).collect())
    want = sorted(row for v in values for row in py_manifest(v))
    assert got == want
