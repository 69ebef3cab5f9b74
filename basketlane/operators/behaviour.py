"""Behaviour analytics over accepted events: funnels, retention, abandonment, activity.

Events are the largest table and one shared account may hold a large share of them, so every
operator reduces events first (per user-day, per product, per user) with map-side combining
before joining anything, and nothing groups raw events by user alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S
from basketlane.functions.rules import percent

STAGES = ["page_view", "add_to_cart", "purchase"]


def _count_type(t: str) -> F.Column:
    return F.count_if(F.col("event_type") == t)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Three rows (page_view, add_to_cart, purchase) with event counts and conversion rates.

    Counts are events, not users, in any time order, so a rate may exceed 100. One aggregate
    pass produces all three counts; ``inline`` turns them into rows without rescanning.
    """
    counts = events.agg(*[_count_type(t).alias(t) for t in STAGES])
    v, c, p = (F.col(t) for t in STAGES)
    hundred = F.lit(100).cast("decimal(10,2)")
    rows = F.array(
        F.struct(F.lit("page_view").alias("stage"), v.alias("count"), hundred.alias("prev"), percent(v, v).alias("start")),
        F.struct(F.lit("add_to_cart").alias("stage"), c.alias("count"), percent(c, v).alias("prev"), percent(c, v).alias("start")),
        F.struct(F.lit("purchase").alias("stage"), p.alias("count"), percent(p, c).alias("prev"), percent(p, v).alias("start")),
    )
    return counts.select(F.inline(rows)).select(
        "stage",
        F.col("count").cast("bigint").alias("count"),
        F.col("prev").alias("conversion_rate_from_previous"),
        F.col("start").alias("conversion_rate_from_start"),
    )


def funnel_by_day(events: DataFrame) -> DataFrame:
    """Per event day: page views, cart additions and purchases (events, not users)."""
    return events.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        _count_type("page_view").alias("page_views"),
        _count_type("add_to_cart").alias("add_to_carts"),
        _count_type("purchase").alias("purchases"),
    )


def active_user_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_day) pairs; a user holds at most one row per calendar day."""
    return events.select("user_id", F.to_date("event_timestamp").alias("event_day")).distinct()


def retention_d7(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per sign-up day: users, users active exactly 7 calendar days later, and the share."""
    return _retention(users, events, [7]).drop("day_offset")


def retention_curve(users: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Per sign-up day and day offset 1..``days``: users active on signup_day + offset, and share."""
    return _retention(users, events, list(range(1, days + 1)))


def _retention(users: DataFrame, events: DataFrame, offsets: list[int]) -> DataFrame:
    cohort = users.select("user_id", F.to_date("signup_date").alias("signup_day"))
    sizes = cohort.groupBy("signup_day").agg(F.count(F.lit(1)).alias("total_signups"))
    lo, hi = min(offsets), max(offsets)
    active = active_user_days(events).where(F.col("user_id").isNotNull())
    returned = (
        cohort.join(active, "user_id", "inner")
        .select("signup_day", F.datediff("event_day", "signup_day").alias("day_offset"))
        .where(F.col("day_offset").between(lo, hi) & F.col("day_offset").isin(offsets))
        .groupBy("signup_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("returned_users"))
    )
    grid = sizes.select(
        "signup_day", "total_signups", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("day_offset")
    )
    out = grid.join(returned, ["signup_day", "day_offset"], "left").select(
        "signup_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        "total_signups",
        F.coalesce("returned_users", F.lit(0)).alias("returned_users"),
    )
    return out.withColumn(
        "retention_percentage", percent(F.col("returned_users"), F.col("total_signups"), 2, 5)
    )


def ordered_user_funnel(events: DataFrame) -> DataFrame:
    """Users who viewed, then added to cart at or after their first view, then purchased at or
    after that first qualifying cart. Three rows with users per stage and the stage rate.

    The first view, last cart and last purchase of a user decide most of it. Carts are then reduced
    to users and days; single carts count only on the day of the first view. So a user's events
    never have to meet in one task.
    """
    ev = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_type", "event_timestamp", F.to_date("event_timestamp").alias("day")
    )
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("event_timestamp"))
    users = (
        ev.groupBy("user_id")
        .agg(F.min(at("page_view")).alias("view"), F.max(at("add_to_cart")).alias("cart"), F.max(at("purchase")).alias("buy"))
        .where(F.col("view").isNotNull())
    )
    carts = ev.where(F.col("event_type") == "add_to_cart")
    daily = carts.groupBy("user_id", "day").agg(F.min("event_timestamp").alias("first_cart"))
    later = daily.join(users.select("user_id", "view"), "user_id").where(F.col("day") > F.to_date("view"))
    view_day = users.select("user_id", "view", F.to_date("view").alias("day"))
    same_day = (
        carts.join(view_day, ["user_id", "day"])
        .where(F.col("event_timestamp") >= F.col("view"))
        .select("user_id", F.col("event_timestamp").alias("first_cart"))
    )
    first_cart = later.select("user_id", "first_cart").union(same_day).groupBy("user_id").agg(F.min("first_cart").alias("first_cart"))
    stages = users.join(first_cart, "user_id", "left").select(
        (F.col("cart") >= F.col("view")).alias("carted"), (F.col("buy") >= F.col("first_cart")).alias("bought")
    )
    counts = stages.agg(
        F.count(F.lit(1)).alias("v"), F.count_if(F.col("carted")).alias("c"), F.count_if(F.col("bought")).alias("p")
    )
    v, c, p = F.col("v"), F.col("c"), F.col("p")
    rows = F.array(
        F.struct(F.lit("page_view").alias("stage"), v.alias("users"), F.lit(100).cast("decimal(5,2)").alias("r")),
        F.struct(F.lit("add_to_cart").alias("stage"), c.alias("users"), percent(c, v, 2, 5).alias("r")),
        F.struct(F.lit("purchase").alias("stage"), p.alias("users"), percent(p, c, 2, 5).alias("r")),
    )
    return counts.select(F.inline(rows)).select("stage", "users", F.col("r").alias("rate_from_previous"))


def product_event_conversion(events: DataFrame) -> DataFrame:
    """Per product id (known or not): views, carts, purchases and the two conversion rates."""
    per = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        _count_type("page_view").alias("views"),
        _count_type("add_to_cart").alias("carts"),
        _count_type("purchase").alias("purchases"),
    )
    return per.select(
        "product_id",
        "views",
        "carts",
        "purchases",
        percent(F.col("carts"), F.col("views")).alias("cart_rate"),
        percent(F.col("purchases"), F.col("carts")).alias("purchase_rate"),
    )


def cart_abandonment(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per product: cart additions, those with no purchase of the same user and product within
    ``window_days`` after (both ends included), and the abandonment rate.

    Purchases are reduced to their first and last time per user, product and day, and each such day
    is spread to the cart days that it can close: on the cart's own day the last purchase counts, on
    the last day of the window the first one, and any purchase on the days between.
    """
    known = events.where(F.col("product_id").isNotNull()).withColumn("day", F.to_date("event_timestamp"))
    key = ["user_id", "product_id", "day"]
    buys = (
        known.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
        .groupBy(*key)
        .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    )
    after = F.explode(F.sequence(F.lit(0), F.lit(window_days))).alias("after")
    closing = (
        buys.select("user_id", "product_id", "day", "first", "last", after)
        .withColumn("day", F.date_sub("day", F.col("after")))
        .groupBy(*key)
        .agg(
            F.max(F.when(F.col("after") == 0, F.col("last"))).alias("same_day"),
            F.bool_or(F.col("after").between(1, window_days - 1)).alias("between"),
            F.min(F.when(F.col("after") == window_days, F.col("first"))).alias("last_day"),
        )
    )
    cart = F.col("event_timestamp")
    closed = (
        F.coalesce("between", F.lit(False))
        | F.coalesce(F.col("same_day") >= cart, F.lit(False))
        | F.coalesce(F.col("last_day") <= cart + F.make_dt_interval(F.lit(window_days)), F.lit(False))
    )
    judged = known.where(F.col("event_type") == "add_to_cart").join(closing, key, "left").withColumn("abandoned", ~closed)
    per = judged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if("abandoned").alias("abandoned")
    )
    return per.withColumn("abandonment_rate", percent(F.col("abandoned"), F.col("carts"), 2, 5))


def user_activity_daily(events: DataFrame) -> DataFrame:
    """Per user and day: events, counts per type and distinct non-null products."""
    return events.groupBy("user_id", F.to_date("event_timestamp").alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_type("page_view").alias("page_views"),
        _count_type("add_to_cart").alias("add_to_carts"),
        _count_type("purchase").alias("purchases"),
        F.countDistinct("product_id").alias("distinct_products"),
    )


def late_event_report(events_with_file: DataFrame) -> DataFrame:
    """Per event file: accepted events, events more than a day older than the file's day, and
    the largest lag in days (0 when no event is older than the file day)."""
    file_day = F.to_date(F.regexp_extract("src_file", r"_(\d{8})_", 1), "yyyyMMdd")
    lag = F.datediff(file_day, F.to_date("event_timestamp"))
    return (
        events_with_file.select("src_file", lag.alias("lag"))
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag") > 1).alias("late_events"),
            F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: a user's events with pauses of at most ``gap`` between them, one row per visit.

    Events within one clock slot as long as the gap always share a visit, so they are combined
    before the shuffle and only slots are put in order. A user has no more slots than the calendar
    does, however many events they have.
    """
    slot = F.window("event_timestamp", gap)["start"]
    ts = F.col("event_timestamp")
    per_product = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", slot.alias("slot"), "product_id")
        .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("events"), *[_count_type(t).alias(t) for t in STAGES])
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause_before = F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap}")
    opens = F.coalesce(F.col("first") > F.col("open_until"), F.lit(True))
    slots = (
        per_product.groupBy("user_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("open_until", pause_before)
        .withColumn("session_start", F.last(F.when(opens, F.col("first")), ignorenulls=True).over(in_order))
        .select("user_id", "slot", "session_start")
    )
    sums = [F.sum(c).alias(c) for c in ["events", *STAGES]]
    return (
        per_product.join(slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start", "product_id")
        .agg(F.max("last").alias("last"), *sums)
        .groupBy("user_id", "session_start")
        .agg(F.max("last").alias("session_end"), *sums, F.count("product_id").alias("products"))
        .select(
            "user_id", "session_start", "session_end", "events", F.col("page_view").alias("page_views"),
            F.col("add_to_cart").alias("add_to_carts"), F.col("purchase").alias("purchases"), "products",
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
_COUNTS = (
    "SELECT count(*) FILTER (WHERE event_type = 'page_view') AS v, count(*) FILTER (WHERE event_type = 'add_to_cart') "
    "AS c, count(*) FILTER (WHERE event_type = 'purchase') AS p FROM clean_events"
)
CONVERSION_FUNNEL_SQL = S.with_clean("clean_events") + (
    f"SELECT 'page_view' AS stage, v AS count, CAST(100 AS DECIMAL(10,2)) AS conversion_rate_from_previous, "
    f"{S.pct('v', 'v')} AS conversion_rate_from_start FROM ({_COUNTS}) UNION ALL "
    f"SELECT 'add_to_cart', c, {S.pct('c', 'v')}, {S.pct('c', 'v')} FROM ({_COUNTS}) UNION ALL "
    f"SELECT 'purchase', p, {S.pct('p', 'c')}, {S.pct('p', 'v')} FROM ({_COUNTS})"
)
FUNNEL_BY_DAY_SQL = S.with_clean("clean_events") + (
    "SELECT CAST(event_timestamp AS DATE) AS event_day, count(*) FILTER (WHERE event_type = 'page_view') AS page_views, "
    "count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts, "
    "count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM clean_events GROUP BY 1"
)
_RETURNS = (
    "SELECT CAST(u.signup_date AS DATE) AS signup_day, o.k AS day_offset, count(*) AS total_signups, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clean_events e WHERE e.user_id = u.user_id "
    "AND CAST(e.event_timestamp AS DATE) = CAST(u.signup_date AS DATE) + CAST(o.k AS INTEGER))) AS returned_users "
    "FROM clean_users u, (SELECT unnest(generate_series({lo}, {hi})) AS k) o GROUP BY 1, 2"
)
RETENTION_D7_SQL = S.with_clean("clean_users", "clean_events") + (
    "SELECT signup_day, total_signups, returned_users, "
    + S.pct("returned_users", "total_signups", 5)
    + f" AS retention_percentage FROM ({_RETURNS.format(lo=7, hi=7)})"
)
RETENTION_CURVE_SQL = S.with_clean("clean_users", "clean_events") + (
    "SELECT signup_day, CAST(day_offset AS INT) AS day_offset, total_signups, returned_users, "
    + S.pct("returned_users", "total_signups", 5)
    + f" AS retention_percentage FROM ({_RETURNS.format(lo=1, hi=30)})"
)
ORDERED_USER_FUNNEL_SQL = S.with_clean("clean_events") + (
    "SELECT * FROM (WITH v AS (SELECT user_id, min(event_timestamp) AS t0 FROM clean_events WHERE event_type = 'page_view' "
    "AND user_id IS NOT NULL GROUP BY 1), c AS (SELECT e.user_id, min(e.event_timestamp) AS t1 FROM clean_events e "
    "JOIN v USING (user_id) WHERE e.event_type = 'add_to_cart' AND e.event_timestamp >= v.t0 GROUP BY 1), "
    "p AS (SELECT DISTINCT e.user_id FROM clean_events e JOIN c USING (user_id) WHERE e.event_type = 'purchase' "
    "AND e.event_timestamp >= c.t1), n AS (SELECT (SELECT count(*) FROM v) AS nv, (SELECT count(*) FROM c) AS nc, "
    "(SELECT count(*) FROM p) AS np) "
    "SELECT 'page_view' AS stage, nv AS users, CAST(100 AS DECIMAL(5,2)) AS rate_from_previous FROM n UNION ALL "
    f"SELECT 'add_to_cart', nc, {S.pct('nc', 'nv', 5)} FROM n UNION ALL "
    f"SELECT 'purchase', np, {S.pct('np', 'nc', 5)} FROM n)"
)
PRODUCT_EVENT_CONVERSION_SQL = S.with_clean("clean_events") + (
    f"SELECT product_id, views, carts, purchases, {S.pct('carts', 'views')} AS cart_rate, "
    f"{S.pct('purchases', 'carts')} AS purchase_rate FROM (SELECT product_id, "
    "count(*) FILTER (WHERE event_type = 'page_view') AS views, count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts, "
    "count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM clean_events WHERE product_id IS NOT NULL GROUP BY 1)"
)
CART_ABANDONMENT_SQL = S.with_clean("clean_events") + (
    f"SELECT product_id, carts, abandoned, {S.pct('abandoned', 'carts', 5)} AS abandonment_rate FROM ("
    "SELECT product_id, count(*) AS carts, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_events p "
    "WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id "
    "AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 7 DAY)) AS abandoned "
    "FROM clean_events c WHERE c.event_type = 'add_to_cart' AND c.product_id IS NOT NULL GROUP BY 1)"
)
USER_ACTIVITY_DAILY_SQL = S.with_clean("clean_events") + (
    "SELECT user_id, CAST(event_timestamp AS DATE) AS event_day, count(*) AS events, "
    "count(*) FILTER (WHERE event_type = 'page_view') AS page_views, count(*) FILTER (WHERE event_type = 'add_to_cart') "
    "AS add_to_carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, "
    "count(DISTINCT product_id) AS distinct_products FROM clean_events GROUP BY 1, 2"
)
LATE_EVENT_REPORT_SQL = S.with_clean("clean_events_files") + (
    "SELECT src_file, count(*) AS events, count(*) FILTER (WHERE lag > 1) AS late_events, "
    "CAST(greatest(max(lag), 0) AS INT) AS max_days_late FROM (SELECT src_file, date_diff('day', "
    "CAST(event_timestamp AS DATE), CAST(strptime(regexp_extract(src_file, '_(\\d{8})_', 1), '%Y%m%d') AS DATE)) AS lag "
    "FROM clean_events_files) GROUP BY 1"
)
USER_SESSIONS_SQL = S.with_clean("clean_events") + (
    "SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events, "
    "count(*) FILTER (WHERE event_type = 'page_view') AS page_views, count(*) FILTER (WHERE event_type = 'add_to_cart') "
    "AS add_to_carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT product_id) AS products "
    "FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS visit FROM (SELECT *, "
    "CASE WHEN event_timestamp <= lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) "
    "+ INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM clean_events WHERE user_id IS NOT NULL)) GROUP BY user_id, visit"
)
