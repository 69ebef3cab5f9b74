"""Order-level revenue analytics over accepted orders.

"Paid" means status exactly 'paid'. Revenue here is the order header's ``total_amount``; line
revenue (quantity x unit price) lives in ``products`` and is never mixed with it. All
aggregates are map-side combined, so a hot day or user costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S


def paid(orders: DataFrame) -> DataFrame:
    """Accepted orders whose status is exactly 'paid'."""
    return orders.where(F.col("status") == "paid")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue and paid order count per calendar day; days without paid orders are absent."""
    return (
        paid(orders)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.sum("total_amount").alias("daily_revenue"), F.count(F.lit(1)).alias("total_orders"))
    )


def daily_revenue_range(orders: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Daily paid revenue between two inclusive dates; a reversed range gives no rows.

    The day bounds become a timestamp range on ``order_date`` so that the filter reaches the scan
    of stored, typed orders; stored orders partitioned by ``order_month`` also get the month
    bounds, so only the months in range are read.
    """
    lo = dt.date.fromisoformat(str(from_date))
    hi = dt.date.fromisoformat(str(to_date))
    start = dt.datetime.combine(lo, dt.time())
    end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    in_range = (F.col("order_date") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("order_date") < F.lit(end).cast("timestamp_ntz")
    )
    if "order_month" in orders.columns:
        in_range = in_range & F.col("order_month").between(F.lit(lo.replace(day=1)), F.lit(hi.replace(day=1)))
    return daily_revenue(orders.where(in_range))


def revenue_summary(daily: DataFrame) -> DataFrame:
    """One row: the number of revenue days and the grand total (0 and 0.00 when there is none)."""
    return daily.agg(
        F.count(F.lit(1)).alias("revenue_days"),
        F.coalesce(F.sum("daily_revenue"), F.lit(0).cast("decimal(30,2)")).alias("total_revenue"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Paid revenue, paid orders and distinct non-null buyers per calendar month."""
    return (
        paid(orders)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("user_id").alias("buyers"),
        )
    )


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Each revenue day with its trailing seven-day revenue and order sums.

    Every day's totals are sent to the seven days they count towards (a generator, not a
    window over all days), summed per target day and kept for days that have revenue.
    """
    spread = daily.select(
        "order_day", "daily_revenue", "total_orders", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k")
    ).select(F.date_add("order_day", F.col("k")).alias("order_day"), "daily_revenue", "total_orders")
    sums = spread.groupBy("order_day").agg(
        F.sum("daily_revenue").cast("decimal(20,2)").alias("revenue_7d"),
        F.sum("total_orders").alias("orders_7d"),
    )
    return daily.join(sums, "order_day", "inner").select(
        "order_day", "daily_revenue", "revenue_7d", "orders_7d"
    )


def average_order_value_daily(orders: DataFrame) -> DataFrame:
    """Per day: paid orders, mean paid total (double) and the largest paid total."""
    return (
        paid(orders)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_order_value"),
            F.max("total_amount").alias("max_order_value"),
        )
    )


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders and summed amount per calendar day and status."""
    return orders.groupBy(F.to_date("order_date").alias("order_day"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
DAILY_REVENUE_SQL = S.with_clean("clean_orders", "daily") + "SELECT * FROM daily"
DAILY_REVENUE_RANGE_SQL = (
    S.with_clean("clean_orders", "daily") + "SELECT * FROM daily WHERE order_day BETWEEN '2024-01-01' AND '2024-06-30'"
)
REVENUE_SUMMARY_SQL = S.with_clean("clean_orders", "daily") + (
    "SELECT count(*) AS revenue_days, CAST(coalesce(sum(daily_revenue), 0) AS DECIMAL(30,2)) AS total_revenue FROM daily"
)
MONTHLY_REVENUE_SQL = S.with_clean("clean_orders") + (
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, "
    "count(*) AS orders, count(DISTINCT user_id) AS buyers FROM clean_orders WHERE status = 'paid' GROUP BY 1"
)
ROLLING_7DAY_REVENUE_SQL = S.with_clean("clean_orders", "daily") + (
    "SELECT a.order_day, a.daily_revenue, CAST(sum(b.daily_revenue) AS DECIMAL(20,2)) AS revenue_7d, "
    "CAST(sum(b.total_orders) AS BIGINT) AS orders_7d FROM daily a JOIN daily b "
    "ON b.order_day BETWEEN a.order_day - 6 AND a.order_day GROUP BY a.order_day, a.daily_revenue"
)
AVERAGE_ORDER_VALUE_DAILY_SQL = S.with_clean("clean_orders") + (
    "SELECT CAST(order_date AS DATE) AS order_day, count(*) AS paid_orders, CAST(avg(total_amount) AS DOUBLE) "
    "AS avg_order_value, max(total_amount) AS max_order_value FROM clean_orders WHERE status = 'paid' GROUP BY 1"
)
ORDER_STATUS_DAILY_SQL = S.with_clean("clean_orders") + (
    "SELECT CAST(order_date AS DATE) AS order_day, status, count(*) AS orders, "
    "CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount FROM clean_orders GROUP BY 1, 2"
)
