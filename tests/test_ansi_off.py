"""The same results with ANSI mode off: every parse goes through try-style expressions."""

from __future__ import annotations

import pytest

from tests.test_reference_sql import PAIRS, _check

# Reports only; the jobs and streams write the same frames.
REPORTS = sorted(n for n, (fn, _) in PAIRS.items() if ".runs" not in fn.__module__)


@pytest.fixture()
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql_with_ansi_off(ansi_off, odd_dir, name):
    _check(ansi_off, odd_dir, name)
