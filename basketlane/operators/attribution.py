"""Which channel led to an order: the web shop or the app, whichever the buyer used last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S
from basketlane.operators import validation as V

_WINDOW_START, _EVENT, _ORDER = 0, 1, 2  # order of marks with the same time


def order_attribution(orders: DataFrame, web_events: DataFrame, app_events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per paid order: the buyer's events of each channel within ``window_days`` before it (both ends
    included), the channel and time of the last one, and the order's revenue.

    An order's count is the number of its user's events up to the order, less those before its window. Events
    are counted within each user's day and days are then added up, so orders never meet events in a join and
    one busy user's events spread over their days. At equal times the app wins. Orders without events, or
    without a user, have channel ``none``.
    """
    start = F.col("order_date") - F.make_dt_interval(F.lit(window_days))
    mark = lambda at, side: F.struct(at.alias("at"), F.lit(side).alias("side"))
    marks = orders.where("status = 'paid'").select(
        "user_id", "order_id", "total_amount", F.inline(F.array(mark(start, _WINDOW_START), mark(F.col("order_date"), _ORDER)))
    )
    touch = lambda events, app: events.where("user_id IS NOT NULL").select(
        "user_id", F.col("event_timestamp").alias("at"), F.lit(_EVENT).alias("side"), F.lit(app).alias("app")
    )
    events = touch(web_events, False).unionByName(touch(app_events, True))
    points = marks.unionByName(events, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    counts = {
        "web": F.count_if(~F.col("app")),
        "apps": F.count_if("app"),
        "last": F.max(F.when(F.col("side") == _EVENT, F.struct("at", "app"))),
    }
    so_far = Window.partitionBy("user_id", "day").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    in_day = points.select("*", *(c.over(so_far).alias(n) for n, c in counts.items())).where(F.col("side") != _EVENT)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("user_id", "day").agg(*(c.alias(n) for n, c in counts.items()))
    before = days.select(
        F.col("user_id").alias("buyer"),
        F.col("day").alias("buyer_day"),
        F.sum("web").over(earlier).alias("web_before"),
        F.sum("apps").over(earlier).alias("apps_before"),
        F.max("last").over(earlier).alias("last_before"),
    )
    marked = in_day.join(before, (F.col("user_id") == F.col("buyer")) & (F.col("day") == F.col("buyer_day")), "left")

    at_order = F.col("side") == _ORDER
    sign = F.when(at_order, 1).otherwise(-1)
    total = lambda name: F.sum(sign * (F.col(name) + F.coalesce(f"{name}_before", F.lit(0)))).alias(name)
    per_order = marked.groupBy("order_id").agg(
        total("web"),
        total("apps"),
        F.max(F.when(at_order, F.coalesce("last", "last_before"))).alias("last"),
        F.max("total_amount").alias("revenue"),
    )
    touched = F.col("web") + F.col("apps") > 0
    return per_order.select(
        "order_id",
        F.col("web").alias("web_touches"),
        F.col("apps").alias("app_touches"),
        F.when(~touched, "none").when(F.col("last.app"), "app").otherwise("web").alias("channel"),
        F.when(touched, F.col("last.at")).alias("last_touch_at"),
        "revenue",
    )


# Reference SQL (DuckDB dialect): every order joined to all its events.
_APP_EVENTS = V.accepted_sql("user_events").replace("FROM user_events", "FROM app_events")
ORDER_ATTRIBUTION_SQL = (
    f"{S.with_clean('clean_orders', 'clean_events').rstrip()}, touches AS ("
    "SELECT user_id, event_timestamp AS seen_at, 0 AS app FROM clean_events UNION ALL "
    f"SELECT user_id, event_timestamp, 1 FROM ({_APP_EVENTS})) "
    "SELECT order_id, count(*) FILTER (app = 0) AS web_touches, count(*) FILTER (app = 1) AS app_touches, "
    "coalesce(CASE arg_max(app, 2 * epoch_us(seen_at) + app) WHEN 1 THEN 'app' WHEN 0 THEN 'web' END, 'none') AS channel, "
    "max(seen_at) AS last_touch_at, any_value(total_amount) AS revenue "
    "FROM clean_orders o LEFT JOIN touches t ON o.user_id = t.user_id AND seen_at BETWEEN order_date - INTERVAL 7 DAY AND order_date "
    "WHERE status = 'paid' GROUP BY order_id"
)
