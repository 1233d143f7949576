"""Plan checks: no cartesian products or nested-loop joins, no row-at-a-time
Python in jobs built from Spark's own operators, and column pruning at scans."""

from __future__ import annotations

import pytest

from rivulet.plans import  text
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoded_purchases_keep_scan_filters_and_parse_once(spark):
    from rivulet.sources.logs import read_log
    from rivulet.sources.purchases import accepted, decode_purchases

    log = read_log(spark, scale_dir("sf0.001"), "purchase_log")
    plan = _plan(accepted(decode_purchases(log)).where("seq < 100"))
    assert "PushedFilters: [IsNotNull(seq), LessThan(seq,100)]" in plan
    # the filter on the decode's outcome stays above it: the payload is parsed in one place
    assert plan.count("parseJson") == 1
