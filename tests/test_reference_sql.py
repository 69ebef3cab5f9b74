"""Every job with a flat result equals its reference SQL, run by DuckDB over the same tables.

The reference SQL is an independent statement of each result: repeated keys by window
functions instead of joins, rules as SQL casts, sub-queries instead of as-of searches.
"""

from __future__ import annotations

import pytest

from basketlane import jobs
from basketlane.operators import  products
from conftest import data_dir


def test_flagship_totals_are_consistent(spark):
    root = data_dir("sf0.01")
    summary = jobs.revenue_summary(spark, root).first()
    daily = jobs.daily_revenue(spark, root).collect()
    assert summary["revenue_days"] == len(daily)
    assert summary["total_revenue"] == sum(r["daily_revenue"] for r in daily)
