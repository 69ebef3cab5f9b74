"""The row rules written as standard SQL text (DuckDB dialect), for reference queries.

The reference queries state what a job returns in a second, independent form: window functions
instead of joins, SQL casts instead of Column expressions. Tests run them with DuckDB over the
same Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

TS_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(\.\d{3}|\.\d{6})?)?)?"
    r"(?:[+-](\d{2}):(\d{2}))?)?$"
)
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def local_ts(c: str) -> str:
    """Local timestamp of ISO text or NULL (offset dropped, date alone is midnight)."""
    t = f"replace({c}, 'Z', '+00:00')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{TS_PATTERN}', {i})"

    def part(i: int) -> str:
        return f"(CASE WHEN {g(i)} = '' THEN '00' ELSE {g(i)} END)"

    text = f"{g(1)} || ' ' || {part(2)} || ':' || {part(3)} || ':' || {part(4)} || {g(5)}"
    ranges = (
        f"try_cast({part(2)} AS INT) <= 23 AND try_cast({part(3)} AS INT) <= 59 "
        f"AND try_cast({part(4)} AS INT) <= 59 "
        f"AND ({g(6)} = '' OR (try_cast({g(6)} AS INT) <= 23 AND try_cast({g(7)} AS INT) <= 59))"
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{TS_PATTERN}') AND {ranges} "
        f"THEN try_cast({text} AS TIMESTAMP) END)"
    )


def is_ts(c: str) -> str:
    return f"({local_ts(c)} IS NOT NULL)"


def _finite(c: str) -> str:
    s = strip(c)
    return f"(coalesce(regexp_matches({s}, '{NUMBER_PATTERN}') AND isfinite(try_cast({s} AS DOUBLE)), false))"


def is_amount(c: str) -> str:
    return f"(coalesce({_finite(c)} AND try_cast({strip(c)} AS DOUBLE) >= 0, false))"


def is_positive(c: str) -> str:
    return f"(coalesce({_finite(c)} AND try_cast({strip(c)} AS DOUBLE) > 0, false))"


def money(c: str) -> str:
    return f"try_cast(round(try_cast({strip(c)} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"


def whole(c: str) -> str:
    return f"try_cast(round(try_cast({strip(c)} AS DECIMAL(38,10)), 0) AS INTEGER)"


def is_email(c: str) -> str:
    return f"(coalesce(contains({c}, '@') AND contains({c}, '.'), false))"


def one_of(c: str, values: list[str]) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"(coalesce({c} IN ({vals}), false))"


def first(key: str) -> str:
    """True when the row holds ``key`` first in load order (or the key is null)."""
    return f"({key} IS NULL OR load_seq = min(load_seq) OVER (PARTITION BY {key}))"


def pct(part: str, whole_: str, precision: int = 10) -> str:
    """100 * part / whole rounded half up to 2 places, exactly; NULL for a zero divisor."""
    return (
        f"(CASE WHEN {whole_} > 0 THEN CAST(((20000 * CAST({part} AS HUGEINT) + {whole_}) // (2 * {whole_})) "
        f"AS DECIMAL(38,0)) / 100 END)::DECIMAL({precision},2)"
    )


def with_clean(*names: str) -> str:
    """A WITH clause naming the accepted-row reference queries: clean_users, clean_products,
    clean_orders, clean_items, clean_events (and clean_events_files, with src_file)."""
    from basketlane.operators import validation as V

    sources = {
        "clean_users": V.accepted_sql("users"),
        "clean_products": V.accepted_sql("products"),
        "clean_orders": V.accepted_sql("shop_orders"),
        "clean_items": V.accepted_sql("order_items"),
        "clean_events": V.accepted_sql("user_events"),
        "clean_events_files": V.accepted_sql("user_events", extra="src_file, load_seq"),
        "paid_lines": "SELECT i.* FROM clean_items i JOIN clean_orders o USING (order_id) WHERE o.status = 'paid'",
        "daily": "SELECT CAST(order_date AS DATE) AS order_day, CAST(sum(total_amount) AS DECIMAL(20,2)) "
        "AS daily_revenue, count(*) AS total_orders FROM clean_orders WHERE status = 'paid' GROUP BY 1",
        "product_rev": "SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS total_units_sold, "
        "CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue "
        "FROM paid_lines JOIN clean_products USING (product_id) GROUP BY ALL",
    }
    return "WITH " + ", ".join(f"{n} AS ({sources[n]})" for n in names) + " "
