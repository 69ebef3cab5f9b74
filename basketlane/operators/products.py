"""Product analytics over paid order lines (quantity x unit price).

A paid line is an accepted order line whose order is an accepted order with status exactly
'paid'. Lines are aggregated per product before any join with the catalogue, so the catalogue
join sees one row per product whatever the line volume; a hot product is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S
from basketlane.operators.revenue import paid
from basketlane.session import shared_dir


def paid_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Accepted lines of accepted paid orders (a semi join on order_id)."""
    return items.join(paid(orders).select("order_id"), "order_id", "left_semi")


def line_totals(lines: DataFrame) -> DataFrame:
    """Units and exact line revenue per product (decimal(31,2))."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_revenue"),
    )


def product_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """All-time paid units and line revenue per accepted product; unsold products are absent."""
    totals = line_totals(paid_lines(items, orders))
    return totals.join(products.select("product_id", "product_name", "category"), "product_id", "inner").select(
        "product_id", "product_name", "category", "total_units_sold", "total_revenue"
    )


def _ranked_first(df: DataFrame, limit: int, order: list) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a top-k), numbered from 1 as ``rank``."""
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(product_rev: DataFrame, limit: int = 5, days: int | None = None) -> DataFrame:
    """The ``limit`` best-selling products of all time by paid line revenue.

    ``days`` is accepted for compatibility with the serving API and deliberately unused: the
    ranking is all-time.
    """
    if days is not None and days < 1:
        raise ValueError("days must be a positive integer")
    ranked = _ranked_first(product_rev, limit, [F.desc("total_revenue"), F.asc("product_id")])
    return ranked.select(
        "rank", "product_id", "product_name", "category", "total_units_sold", "total_revenue"
    )


def top_products_recent(
    items: DataFrame, orders: DataFrame, products: DataFrame, days: int = 7, limit: int = 5
) -> DataFrame:
    """Top products by paid line revenue among orders placed since the latest order minus ``days``.

    The cutoff keeps the time of day and is taken over all accepted orders, whatever their
    status; it is a scalar subquery, evaluated once on the cluster.
    """
    if days < 1 or limit < 1:
        raise ValueError("days and limit must be positive integers")
    cutoff = orders.select(F.max("order_date") - F.make_dt_interval(F.lit(days))).scalar()
    recent = orders.where(F.col("order_date") >= cutoff)
    totals = line_totals(paid_lines(items, recent))
    rev = totals.join(products.select("product_id", "product_name"), "product_id", "inner")
    return (
        rev.orderBy(F.desc("total_revenue"), F.asc("product_id"))
        .limit(limit)
        .select("product_id", "product_name", "total_units_sold", "total_revenue")
    )


def category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Paid units, line revenue and products sold per exact category text (null is one group)."""
    return (
        product_revenue(items, orders, products)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products_sold"),
            F.sum("total_units_sold").alias("total_units_sold"),
            F.sum("total_revenue").cast("decimal(31,2)").alias("total_revenue"),
        )
    )


def top_products_by_category(product_rev: DataFrame, per_category: int = 3) -> DataFrame:
    """The best ``per_category`` products of each category by paid line revenue.

    ``row_number() <= k`` lets Spark cut each category to k rows on the map side before the
    shuffle, so a category with most of the products still moves only k rows per task.
    """
    w = Window.partitionBy("category").orderBy(F.desc("total_revenue"), F.asc("product_id"))
    return (
        product_rev.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_category)
        .select("category", "rank", "product_id", "total_revenue")
    )


def product_price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per accepted product with accepted lines (any order): how often and how far line prices
    differ from the catalogue price. Lines are first counted per (product, unit price)."""
    per_price = items.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    joined = per_price.join(products.select("product_id", "price"), "product_id", "inner")
    return joined.groupBy("product_id", "price").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("unit_price") != F.col("price"), F.col("n"))), F.lit(0)).alias(
            "off_price_lines"
        ),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in the same paid order, and how much more often than by chance (``lift``).

    Lines are first reduced to one row per order and product, stored once and joined with
    themselves on the order; pairs are counted before they are shuffled.
    """
    shared_dir(items.sparkSession)
    held = paid_lines(items, orders).join(products.select("product_id"), "product_id", "left_semi")
    held = held.select("order_id", "product_id").distinct().checkpoint()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: held.select("order_id", F.col("product_id").alias(f"product_{name}"))
    total = lambda name: per_product.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))
    all_orders = held.agg(F.count_distinct("order_id").alias("all_orders"))  # one row
    return (
        side("a")
        .join(side("b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .join(total("a"), "product_a")
        .join(total("b"), "product_b")
        .join(F.broadcast(all_orders))
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
_PR = S.with_clean("clean_orders", "clean_items", "clean_products", "paid_lines", "product_rev")
PRODUCT_REVENUE_SQL = _PR + "SELECT * FROM product_rev"
TOP_PRODUCTS_SQL = _PR + (
    "SELECT CAST(rank AS INT) AS rank, product_id, product_name, category, total_units_sold, total_revenue FROM ("
    "SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_id) AS rank FROM product_rev) WHERE rank <= 5"
)
TOP_PRODUCTS_RECENT_SQL = S.with_clean("clean_orders", "clean_items", "clean_products") + (
    "SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_units_sold, "
    "CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue "
    "FROM clean_items i JOIN clean_orders o USING (order_id) JOIN clean_products USING (product_id) "
    "WHERE o.status = 'paid' AND o.order_date >= (SELECT max(order_date) FROM clean_orders) - INTERVAL 7 DAY "
    "GROUP BY ALL ORDER BY total_revenue DESC, product_id LIMIT 5"
)
CATEGORY_REVENUE_SQL = _PR + (
    "SELECT category, count(*) AS products_sold, CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold, "
    "CAST(sum(total_revenue) AS DECIMAL(31,2)) AS total_revenue FROM product_rev GROUP BY category"
)
TOP_PRODUCTS_BY_CATEGORY_SQL = _PR + (
    "SELECT category, CAST(rank AS INT) AS rank, product_id, total_revenue FROM (SELECT *, row_number() OVER "
    "(PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rank FROM product_rev) WHERE rank <= 3"
)
PRODUCT_PRICE_DRIFT_SQL = S.with_clean("clean_items", "clean_products") + (
    "SELECT product_id, price, count(*) AS lines, count(*) FILTER (WHERE unit_price <> price) AS off_price_lines, "
    "min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price "
    "FROM clean_items JOIN clean_products USING (product_id) GROUP BY product_id, price"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = S.with_clean("clean_orders", "clean_items", "clean_products") + (
    "SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, "
    "any_value(a.n) AS orders_a, any_value(b.n) AS orders_b, "
    "CAST(count(*) AS DOUBLE) * any_value(a.total) / (CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS lift "
    "FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS n, (SELECT count(DISTINCT order_id) FROM clean_items "
    "JOIN clean_products USING (product_id) JOIN clean_orders USING (order_id) WHERE status = 'paid') AS total "
    "FROM (SELECT DISTINCT order_id, product_id FROM clean_items JOIN clean_products USING (product_id) "
    "JOIN clean_orders USING (order_id) WHERE status = 'paid')) a JOIN (SELECT *, count(*) OVER (PARTITION BY product_id) AS n "
    "FROM (SELECT DISTINCT order_id, product_id FROM clean_items JOIN clean_products USING (product_id) "
    "JOIN clean_orders USING (order_id) WHERE status = 'paid')) b ON a.order_id = b.order_id AND a.product_id < b.product_id "
    "GROUP BY a.product_id, b.product_id"
)
