"""Physical plans: built-in expressions only, shared scans, pushed filters."""

from __future__ import annotations

import pytest

from basketlane import jobs
from conftest import data_dir

READ_ONLY_JOBS = [
    "daily_revenue", "daily_revenue_range", "revenue_summary", "monthly_revenue", "rolling_7day_revenue",
    "product_revenue", "top_products", "top_products_recent", "category_revenue", "top_products_by_category",
    "product_price_drift", "user_order_history", "orders_with_items", "order_history_json", "revenue_reconciliation",
    "user_lifetime_value", "top_users_by_revenue", "first_purchase_latency", "repeat_purchase_rate",
    "new_vs_returning_buyers", "signup_cohort_revenue", "conversion_funnel", "funnel_by_day", "retention_d7",
    "retention_curve", "ordered_user_funnel", "product_event_conversion", "cart_abandonment", "user_activity_daily",
    "late_event_report", "approx_daily_active_users", "approx_product_viewers", "approx_order_value_quantiles",
    "validate_users", "validate_events", "unique_violations", "foreign_key_violations", "check_violations",
    "dq_report", "event_batch_bodies", "validate_event_payloads", "feed_totals", "feed_transactions",
    "feed_site_summary", "feed_duplicate_transactions", "feed_stopped_runs", "feed_file_status",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_funnel_counts_come_from_one_pass(spark):
    plan = _plan(jobs.conversion_funnel(spark, data_dir("sf0.01")))
    # the events file is read for its rows and for the first holders of event ids, nothing more
    assert plan.count("FileScan parquet") == 2
    assert "Generate inline" in plan


def test_value_rules_reach_the_scan(spark):
    plan = _plan(jobs.daily_revenue(spark, data_dir("sf0.01")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert any("DataFilters: [isnotnull(status" in line for line in scans)
    assert all("src_file" not in line.split("ReadSchema:")[1] for line in scans)
