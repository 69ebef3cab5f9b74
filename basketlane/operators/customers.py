"""Customer analytics over accepted users and accepted paid orders.

Orders are first reduced per user (or per user and month/day) with map-side combining, then
joined to users, so a shared account with a large share of all orders costs a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S
from basketlane.functions.rules import percent
from basketlane.operators.revenue import paid


def _paid_with_user(orders: DataFrame) -> DataFrame:
    return paid(orders).where(F.col("user_id").isNotNull())


def user_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per non-null user id: paid orders, paid revenue, first and last order time."""
    return _paid_with_user(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )


def top_users_by_revenue(lifetime: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest paid revenue (ties by user_id), ranked from 1."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = [F.desc("revenue"), F.asc("user_id")]
    top = lifetime.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "revenue", "paid_orders"
    )


def first_purchase_latency(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per accepted user with a paid order: first paid order time and calendar days from sign-up."""
    first = _paid_with_user(orders).groupBy("user_id").agg(F.min("order_date").alias("first_paid_at"))
    return users.join(first, "user_id", "inner").select(
        "user_id",
        "signup_date",
        "first_paid_at",
        F.datediff(F.to_date("first_paid_at"), F.to_date("signup_date")).cast("int").alias("days_to_first_purchase"),
    )


def repeat_purchase_rate(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sign-up month: accepted users, buyers (>= 1 paid order), repeat buyers (>= 2), rate."""
    per_user = _paid_with_user(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = users.select("user_id", "signup_date").join(per_user, "user_id", "left")
    out = joined.groupBy(F.trunc("signup_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("n") >= 1).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
    )
    return out.withColumn("repeat_rate", percent(F.col("repeat_buyers"), F.col("buyers"), 2, 5))


def new_vs_returning_buyers(orders: DataFrame) -> DataFrame:
    """Per day: buyers whose first paid day it is, and other buyers with a paid order that day."""
    user_days = _paid_with_user(orders).select("user_id", F.to_date("order_date").alias("order_day")).distinct()
    first_day = user_days.groupBy("user_id").agg(F.min("order_day").alias("first_day"))
    tagged = user_days.join(first_day, "user_id", "inner")
    return tagged.groupBy("order_day").agg(
        F.count_if(F.col("order_day") == F.col("first_day")).alias("new_buyers"),
        F.count_if(F.col("order_day") != F.col("first_day")).alias("returning_buyers"),
    )


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def signup_cohort_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid orders, buyers and revenue per monthly sign-up cohort and months since sign-up."""
    per_user_month = _paid_with_user(orders).groupBy("user_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    joined = per_user_month.join(users.select("user_id", "signup_date"), "user_id", "inner")
    cohort = F.trunc("signup_date", "month")
    return joined.groupBy(
        cohort.alias("cohort_month"),
        (_month_index(F.col("order_month")) - _month_index(cohort)).cast("int").alias("months_since"),
    ).agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
_PAID = "(SELECT * FROM clean_orders WHERE status = 'paid' AND user_id IS NOT NULL)"
_ULV = (
    f"SELECT user_id, count(*) AS paid_orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, "
    f"min(order_date) AS first_order_at, max(order_date) AS last_order_at FROM {_PAID} GROUP BY user_id"
)
USER_LIFETIME_VALUE_SQL = S.with_clean("clean_orders") + _ULV
TOP_USERS_BY_REVENUE_SQL = S.with_clean("clean_orders") + (
    f"SELECT CAST(rank AS INT) AS rank, user_id, revenue, paid_orders FROM (SELECT *, row_number() OVER "
    f"(ORDER BY revenue DESC, user_id) AS rank FROM ({_ULV})) WHERE rank <= 10"
)
FIRST_PURCHASE_LATENCY_SQL = S.with_clean("clean_orders", "clean_users") + (
    f"SELECT user_id, signup_date, first_paid_at, CAST(date_diff('day', CAST(signup_date AS DATE), "
    f"CAST(first_paid_at AS DATE)) AS INT) AS days_to_first_purchase FROM clean_users "
    f"JOIN (SELECT user_id, min(order_date) AS first_paid_at FROM {_PAID} GROUP BY user_id) USING (user_id)"
)
REPEAT_PURCHASE_RATE_SQL = S.with_clean("clean_orders", "clean_users") + (
    "SELECT month, users, buyers, repeat_buyers, " + S.pct("repeat_buyers", "buyers", 5) + " AS repeat_rate FROM ("
    "SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS users, "
    "count(*) FILTER (WHERE n >= 1) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers "
    f"FROM clean_users LEFT JOIN (SELECT user_id, count(*) AS n FROM {_PAID} GROUP BY user_id) USING (user_id) "
    "GROUP BY 1)"
)
NEW_VS_RETURNING_BUYERS_SQL = S.with_clean("clean_orders") + (
    f"SELECT order_day, count(DISTINCT user_id) FILTER (WHERE order_day = first_day) AS new_buyers, "
    f"count(DISTINCT user_id) FILTER (WHERE order_day <> first_day) AS returning_buyers FROM ("
    f"SELECT user_id, CAST(order_date AS DATE) AS order_day, min(CAST(order_date AS DATE)) OVER "
    f"(PARTITION BY user_id) AS first_day FROM {_PAID}) GROUP BY order_day"
)
SIGNUP_COHORT_REVENUE_SQL = S.with_clean("clean_orders", "clean_users") + (
    "SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month, "
    "CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(u.signup_date) * 12 + month(u.signup_date)) AS INT) "
    "AS months_since, count(*) AS orders, count(DISTINCT user_id) AS buyers, "
    f"CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue FROM {_PAID} o JOIN clean_users u USING (user_id) "
    "GROUP BY 1, 2"
)
