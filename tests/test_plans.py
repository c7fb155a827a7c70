"""Physical-plan properties: JVM-only expressions, pruned scans, pushed filters."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from adtally.operators.funnel import explode_funnel_deals
from adtally.plans import adlogs, bids, files, funnel, privacy
from adtally.sources import read_table

REPORTS = [
    (f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn)
    for mod in (bids, adlogs, funnel, privacy, files)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and len([p for p in inspect.signature(fn).parameters.values()
             if p.default is inspect.Parameter.empty]) == 2
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_python_evaluation(spark, sf_tiny, name, fn):
    plan = _plan(fn(spark, sf_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan, name


def test_rollup_reads_four_columns(spark, sf_tiny):
    plan = _plan(bids.deal_rollup(spark, sf_tiny))
    assert "ReadSchema: struct<banner_id:string,deal_id:string,bid:string,result:string>" in plan
    assert plan.count("Exchange") == 1


def test_day_filter_reaches_the_scan(spark, sf_tiny):
    df = explode_funnel_deals(read_table(spark, sf_tiny, "request_funnel")
                              .where(F.col("dt").isin("20240305", "20240306")))
    plan = _plan(df)
    assert "PushedFilters: [In(dt, [20240305,20240306])" in plan


def test_cross_log_counts_use_one_shuffle(spark, sf_tiny):
    plan = _plan(adlogs.hourly_ctr_by_banner(spark, sf_tiny))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_duplicate_lines_first_pass_reads_only_rawid(spark, sf_tiny):
    plan = _plan(bids.duplicate_bid_lines(spark, sf_tiny))
    assert "ReadSchema: struct<rawid:string>" in plan


def test_typed_table_parse_has_no_shuffle(spark, sf_tiny):
    from adtally.operators.bids import parse_bid_log
    plan = _plan(parse_bid_log(read_table(spark, sf_tiny, "bid_log")))
    assert "Exchange" not in plan
