"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): small groups are kept
as exact coupon lists and large ones as HLL registers, so every group, small or large, stays
within a few tenths of a percent. Quantiles use Spark's mergeable quantile summaries. Both are
combined map-side and merged after the shuffle, so memory per group is fixed however many rows
or distinct values a group holds, and sketches can be stored and unioned for rollups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.operators.revenue import paid

# log2 of the HLL sketch size: relative standard error about 0.8%, so 5% is six errors away.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(c: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_active_users(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per event day: estimated distinct users with an event (null user ids are not users)."""
    return events.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        _distinct_estimate("user_id", lg_k).alias("active_users_est")
    )


def approx_product_viewers(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per viewed product: estimated distinct users with a page_view of it."""
    views = events.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    return views.groupBy("product_id").agg(_distinct_estimate("user_id", lg_k).alias("viewers_est"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of paid orders: exact count and approximate median, 90th and 99th percentile
    of total_amount; each estimate is one of the month's actual amounts."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per = paid(orders).groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return per.select(
        "month",
        "n",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )
