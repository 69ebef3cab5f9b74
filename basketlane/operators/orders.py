"""Orders with their lines nested, for serving and order histories.

Lines are nested per order with ``collect_list`` after restricting them to the chosen orders,
so only those orders' lines are shuffled; an order holds at most its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.functions import sql_rules as S
from basketlane.functions.rules import ORDER_STATUSES

ITEM_TYPE = (
    "struct<product_id:bigint,product_name:string,quantity:int,"
    "unit_price:decimal(10,2),subtotal:decimal(21,2)>"
)
ORDER_COLUMNS = ["order_id", "user_id", "order_date", "status", "total_amount"]


def with_items(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``orders`` plus ``items``: the order's accepted lines by ascending order_item_id.

    Each element has product_id, product_name (null for an unknown product), quantity,
    unit_price and subtotal = quantity x unit_price. An order without lines gets one element
    whose fields are all null.
    """
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    named = lines.join(products.select("product_id", "product_name"), "product_id", "left")
    nested = named.groupBy("order_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "order_item_id",
                    "product_id",
                    "product_name",
                    "quantity",
                    "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("subtotal"),
                )
            )
        ).alias("lines")
    )
    as_items = F.transform(
        "lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
            x["subtotal"].alias("subtotal"),
        ),
    )
    empty = F.array(
        F.struct(
            F.lit(None).cast("bigint").alias("product_id"),
            F.lit(None).cast("string").alias("product_name"),
            F.lit(None).cast("int").alias("quantity"),
            F.lit(None).cast("decimal(10,2)").alias("unit_price"),
            F.lit(None).cast("decimal(21,2)").alias("subtotal"),
        )
    )
    return orders.join(nested, "order_id", "left").select(
        *orders.columns, F.coalesce(as_items, empty).alias("items")
    )


def latest_orders(orders: DataFrame, per_user: int = 10) -> DataFrame:
    """Each non-null user's ``per_user`` latest orders by order_date, then order_id, descending.

    The ``row_number() <= k`` filter is planned as a per-partition group limit before the
    shuffle, so a user with a third of all orders still moves only k rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("order_date"), F.desc("order_id"))
    return (
        orders.where(F.col("user_id").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= per_user)
        .drop("__rn")
    )


def user_order_history(
    orders: DataFrame, items: DataFrame, products: DataFrame, per_user: int = 10, user_id: int | None = None
) -> DataFrame:
    """Each user's ``per_user`` latest orders of any status with their lines nested; with
    ``user_id``, that user's only (the filter is applied before ranking, so it reaches the scan).
    An unknown user gives no rows."""
    if user_id is not None:
        orders = orders.where(F.col("user_id") == F.lit(int(user_id)))
    return with_items(latest_orders(orders, per_user), items, products).select(
        "user_id", "order_id", "order_date", "status", "total_amount", "items"
    )


def orders_with_items(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every accepted order (any status, any user) with its accepted lines nested."""
    return with_items(orders, items, products).select(*ORDER_COLUMNS, "items")


def order_history_json(history: DataFrame) -> DataFrame:
    """One JSON document per user: the user's history rows, newest first, nulls kept."""
    doc = F.struct(
        F.col("order_id").alias("order_id"),
        F.date_format("order_date", "yyyy-MM-dd'T'HH:mm:ss").alias("order_date"),
        F.col("status").alias("status"),
        F.col("total_amount").alias("total_amount"),
        F.col("items").alias("items"),
    )
    grouped = history.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("order_date", "order_id", doc.alias("doc"))), asc=False).alias("o")
    )
    return grouped.select(
        "user_id",
        F.to_json(F.transform("o", lambda x: x["doc"]), {"ignoreNullFields": "false"}).alias("orders_json"),
    )


def revenue_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header total differs from the exact sum of their accepted lines."""
    totals = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("items_total"))
    return (
        orders.join(totals, "order_id", "inner")
        .where(F.col("total_amount") != F.col("items_total"))
        .select(
            "order_id",
            "status",
            "total_amount",
            "items_total",
            (F.col("total_amount") - F.col("items_total")).alias("difference"),
        )
    )


def order_status_history(rows: DataFrame, block: int = 1_000_000) -> DataFrame:
    """The statuses that each order went through, from accepted order rows with ``src_file`` and ``load_seq``.

    Later rows update an order; a run of rows with the same status is one period. Rows are compared
    within blocks of ``load_seq``, and one summary per order and block carries the status and the
    number of periods on to the next block, so an order with very many rows is split over tasks.
    """
    seq = F.col("load_seq")
    within = Window.partitionBy("order_id", "block").orderBy("load_seq")
    rows = rows.withColumn("block", F.floor(seq / block)).withColumn("before", F.lag("status").over(within))
    changes = F.coalesce(F.col("status") != F.col("before"), F.lit(False)).cast("int")
    over_blocks = Window.partitionBy("order_id").orderBy("block")
    opens = F.coalesce(F.col("starts_as") != F.lag("ends_as").over(over_blocks), F.lit(True)).cast("int")
    summary = (
        rows.groupBy("order_id", "block")
        .agg(F.min_by("status", "load_seq").alias("starts_as"), F.max_by("status", "load_seq").alias("ends_as"), F.sum(changes).alias("changes"))
        .withColumn("opens", opens)
        .withColumn("last_here", F.sum(F.col("opens") + F.col("changes")).over(over_blocks))
        .withColumn("versions", F.max("last_here").over(Window.partitionBy("order_id")))
        .select("order_id", "block", (F.col("last_here") - F.col("changes")).alias("first_here"), "versions")
    )
    return (
        rows.withColumn("changed", F.sum(changes).over(within))
        .join(summary, ["order_id", "block"])
        .groupBy("order_id", (F.col("first_here") + F.col("changed")).cast("int").alias("version"))
        .agg(
            F.any_value("status").alias("status"),
            F.max(F.struct("load_seq", "total_amount"))["total_amount"].alias("total_amount"),
            F.min(F.struct("load_seq", "src_file"))["src_file"].alias("first_file"),
            F.max(F.struct("load_seq", "src_file"))["src_file"].alias("last_file"),
            F.any_value("versions").alias("versions"),
        )
        .withColumn("is_current", F.col("version") == F.col("versions"))
        .drop("versions")
    )


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
REVENUE_RECONCILIATION_SQL = S.with_clean("clean_orders", "clean_items") + (
    "SELECT order_id, status, total_amount, items_total, CAST(total_amount - items_total AS DECIMAL(32,2)) AS difference "
    "FROM clean_orders JOIN (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS items_total "
    "FROM clean_items GROUP BY order_id) USING (order_id) WHERE total_amount <> items_total"
)
CASCADE_DELETE_ORDERS_SQL = S.with_clean("clean_orders", "clean_items") + (
    "SELECT * FROM clean_items WHERE order_id NOT IN (SELECT order_id FROM clean_orders WHERE status = 'cancelled')"
)
ORDER_STATUS_HISTORY_SQL = (
    "WITH good AS (SELECT order_id, load_seq, src_file, status, " + S.money("total_amount") + " AS total_amount FROM shop_orders "
    f"WHERE {S.is_ts('order_date')} AND {S.is_amount('total_amount')} AND {S.one_of('status', ORDER_STATUSES)}), "
    "steps AS (SELECT *, CASE WHEN status = lag(status) OVER o THEN 0 ELSE 1 END AS opens FROM good "
    "WINDOW o AS (PARTITION BY order_id ORDER BY load_seq)), "
    "periods AS (SELECT *, sum(opens) OVER (PARTITION BY order_id ORDER BY load_seq) AS version FROM steps) "
    "SELECT order_id, CAST(version AS INT) AS version, any_value(status) AS status, arg_max(total_amount, load_seq) AS total_amount, "
    "arg_min(src_file, load_seq) AS first_file, arg_max(src_file, load_seq) AS last_file, "
    "version = max(version) OVER (PARTITION BY order_id) AS is_current FROM periods GROUP BY order_id, version"
)
