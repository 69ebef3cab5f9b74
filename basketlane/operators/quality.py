"""Data-quality checks over the tables as stored, and the gate that fails a run on them.

All five checks are computed (one small aggregate each) before the gate looks at any, so a
failed run still reports every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.functions import rules as R
from basketlane.functions import sql_rules as S


class QualityCheckFailed(RuntimeError):
    """Raised by ``enforce`` when a data-quality check failed."""


def _check(df: DataFrame, name: str, observed, passed) -> DataFrame:
    return df.agg(observed.alias("observed")).select(
        F.lit(name).alias("check_name"), F.col("observed").cast("bigint").alias("observed"), passed.alias("passed")
    )


def dq_report(users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Five checks: users and products non-empty, no negative order totals, no event type
    outside the three (a null type is not counted), no order line without an order.

    ``orders`` may hold ``total_amount`` as text (raw) or as a decimal (stored).
    """
    if orders.schema["total_amount"].dataType.simpleString() == "string":
        negative = R.is_negative_number(F.col("total_amount"))
    else:
        negative = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    neg_rows = orders.where(negative)
    orphan_items = items.select("order_id").join(orders.select("order_id"), "order_id", "left_anti")
    parts = [
        _check(users, "users_not_empty", F.count(F.lit(1)), F.col("observed") > 0),
        _check(products, "products_not_empty", F.count(F.lit(1)), F.col("observed") > 0),
        _check(neg_rows, "no_negative_amounts", F.count(F.lit(1)), F.col("observed") == 0),
        _check(
            events,
            "valid_event_types",
            F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(R.EVENT_TYPES)),
            F.col("observed") == 0,
        ),
        _check(orphan_items, "no_orphan_items", F.count(F.lit(1)), F.col("observed") == 0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame) -> list[tuple[str, int, bool]]:
    """Collects the (five-row) report and raises QualityCheckFailed if any check failed."""
    rows = [(r["check_name"], r["observed"], r["passed"]) for r in report.collect()]
    failed = [name for name, _, ok in rows if not ok]
    if failed:
        raise QualityCheckFailed("data-quality checks failed: " + ", ".join(failed))
    return rows


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
DQ_REPORT_SQL = (
    "SELECT 'users_not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM users UNION ALL "
    "SELECT 'products_not_empty', count(*), count(*) > 0 FROM products UNION ALL "
    "SELECT 'no_negative_amounts', count(*), count(*) = 0 FROM shop_orders WHERE "
    f"regexp_matches({S.strip('total_amount')}, '{S.NUMBER_PATTERN}') AND isfinite(try_cast({S.strip('total_amount')} AS DOUBLE)) "
    f"AND try_cast({S.strip('total_amount')} AS DOUBLE) < 0 UNION ALL "
    "SELECT 'valid_event_types', count(*), count(*) = 0 FROM user_events WHERE event_type IS NOT NULL AND "
    "event_type NOT IN ('page_view', 'add_to_cart', 'purchase') UNION ALL "
    "SELECT 'no_orphan_items', count(*), count(*) = 0 FROM order_items i WHERE NOT EXISTS "
    "(SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"
)
