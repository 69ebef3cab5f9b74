"""Row validation of the five raw load tables, and their accepted rows typed as stored.

Each raw table has a spec: the keys that must be unique in load order (checked first, each
with its own message) and the value rules that follow. A row is judged by every rule, its
failed messages are joined with '; ' in rule order, and it is valid when none failed.

Two forms share the spec:

* ``annotate`` keeps every row and adds ``validation_errors`` and ``is_valid`` (reports,
  quarantine);
* ``accepted`` returns only valid rows, typed as stored. Value rules run as plain filters
  before any shuffle, and key uniqueness is a semi join on (key, load_seq), so only rows
  that already passed the value rules are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlane.functions import rules as R
from basketlane.functions import sql_rules as S
from basketlane.functions.keys import flag_held_again, flag_repeats, held_again, keep_first_holders


@dataclass(frozen=True)
class LoadSpec:
    """How one raw load table is judged and typed."""

    raw: str
    stored: str
    key: str
    unique: tuple[tuple[str, str], ...]  # (column, message) in message order
    rules: Callable[[], list[tuple[Column, str]]]  # value rules after the key checks
    typed: Callable[[], list[Column]]  # projection of an accepted row as stored
    text_columns: tuple[str, ...]  # input columns, as written to the quarantine


def _users_rules() -> list[tuple[Column, str]]:
    return [
        (R.is_email(F.col("email")), "Invalid email format"),
        (R.is_timestamp(F.col("signup_date")), "Invalid signup_date timestamp"),
    ]


def _products_rules() -> list[tuple[Column, str]]:
    return [(R.is_amount(F.col("price")), "Invalid price (must be non-negative)")]


def _orders_rules() -> list[tuple[Column, str]]:
    return [
        (R.is_timestamp(F.col("order_date")), "Invalid order_date timestamp"),
        (R.is_amount(F.col("total_amount")), "Invalid total_amount (must be non-negative)"),
        (
            R.is_one_of(F.col("status"), R.ORDER_STATUSES),
            f"Invalid status (must be one of {R.quoted_list(R.ORDER_STATUSES)})",
        ),
    ]


def _items_rules() -> list[tuple[Column, str]]:
    return [
        (R.is_positive_number(F.col("quantity")), "Invalid quantity (must be positive)"),
        (R.is_amount(F.col("unit_price")), "Invalid unit_price (must be non-negative)"),
    ]


def _events_rules() -> list[tuple[Column, str]]:
    return [
        (R.is_timestamp(F.col("event_timestamp")), "Invalid event_timestamp"),
        (
            R.is_one_of(F.col("event_type"), R.EVENT_TYPES),
            f"Invalid event_type (must be one of {R.quoted_list(R.EVENT_TYPES)})",
        ),
    ]


SPECS: dict[str, LoadSpec] = {
    "users": LoadSpec(
        raw="users",
        stored="users",
        key="user_id",
        unique=(("user_id", "Duplicate user_id"), ("email", "Duplicate email")),
        rules=_users_rules,
        typed=lambda: [
            F.col("user_id"),
            F.col("email"),
            F.col("full_name"),
            R.local_timestamp(F.col("signup_date")).alias("signup_date"),
        ],
        text_columns=("user_id", "email", "full_name", "signup_date"),
    ),
    "products": LoadSpec(
        raw="products",
        stored="products",
        key="product_id",
        unique=(("product_id", "Duplicate product_id"),),
        rules=_products_rules,
        typed=lambda: [
            F.col("product_id"),
            F.col("product_name"),
            F.col("category"),
            R.money(F.col("price")).alias("price"),
        ],
        text_columns=("product_id", "product_name", "category", "price"),
    ),
    "shop_orders": LoadSpec(
        raw="shop_orders",
        stored="orders",
        key="order_id",
        unique=(("order_id", "Duplicate order_id"),),
        rules=_orders_rules,
        typed=lambda: [
            F.col("order_id"),
            F.col("user_id"),
            R.local_timestamp(F.col("order_date")).alias("order_date"),
            F.col("status"),
            R.money(F.col("total_amount")).alias("total_amount"),
        ],
        text_columns=("order_id", "user_id", "order_date", "status", "total_amount"),
    ),
    "order_items": LoadSpec(
        raw="order_items",
        stored="order_items",
        key="order_item_id",
        unique=(("order_item_id", "Duplicate order_item_id"),),
        rules=_items_rules,
        typed=lambda: [
            F.col("order_item_id"),
            F.col("order_id"),
            F.col("product_id"),
            R.whole_number(F.col("quantity")).alias("quantity"),
            R.money(F.col("unit_price")).alias("unit_price"),
        ],
        text_columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    ),
    "user_events": LoadSpec(
        raw="user_events",
        stored="events",
        key="event_id",
        unique=(("event_id", "Duplicate event_id"),),
        rules=_events_rules,
        typed=lambda: [
            F.col("event_id"),
            F.col("user_id"),
            F.col("event_type"),
            F.col("product_id"),
            R.local_timestamp(F.col("event_timestamp")).alias("event_timestamp"),
        ],
        text_columns=("event_id", "user_id", "event_type", "product_id", "event_timestamp"),
    ),
}


def annotate(
    raw: DataFrame,
    spec: LoadSpec,
    seen: dict[str, DataFrame] | None = None,
    seq: str = "load_seq",
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every raw row with ``validation_errors`` (null when none) and ``is_valid``.

    ``seen`` optionally maps a unique column to key values held by rows loaded before ``raw``
    (earlier micro-batches of a stream); a row holding such a value is a repeat too. ``seq`` orders the rows.
    ``keep`` stores a table and returns it as stored. With it, repeated keys are listed first, and the rows
    themselves are shuffled only if the lists are long.
    """
    df = raw
    checks: list[tuple[Column, str]] = []
    for i, (column, message) in enumerate(spec.unique):
        flag = f"__repeat_{i}"
        df = flag_held_again(df, keep(held_again(raw, column, seq)), column, flag, seq) if keep else flag_repeats(df, column, flag, seq)
        if seen and column in seen:
            prior = seen[column].select(F.col(column).alias("__seen_k")).distinct()
            prior = (keep(prior) if keep else prior).withColumn("__seen", F.lit(True))
            df = (
                df.join(prior, F.col(column) == F.col("__seen_k"), "left")
                .withColumn(flag, F.col(flag) | F.col("__seen").isNotNull())
                .drop("__seen_k", "__seen")
            )
        checks.append((~F.col(flag), message))
    out = df.withColumn("validation_errors", R.joined_messages(checks + spec.rules()))
    out = out.withColumn("is_valid", F.col("validation_errors") == "")
    out = out.withColumn("validation_errors", F.when(~F.col("is_valid"), F.col("validation_errors")))
    return out.drop(*[f"__repeat_{i}" for i in range(len(spec.unique))])


def report(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """Per raw row: ``load_seq``, its key, ``is_valid`` and ``validation_errors``."""
    return annotate(raw, spec).select("load_seq", spec.key, "is_valid", "validation_errors")


def keeping_value_rules(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """The raw rows whose values pass, repeated keys included."""
    ok = F.lit(True)
    for passes, _ in spec.rules():
        ok = ok & passes
    return raw.where(ok)


def accepted_raw(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """The valid raw rows, untyped (value rules first, then one semi join per unique key)."""
    df = keeping_value_rules(raw, spec)
    for column, _ in spec.unique:
        df = keep_first_holders(df, raw, column)
    return df


def accepted(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """The valid rows typed as stored."""
    return accepted_raw(raw, spec).select(*spec.typed())


def accepted_with_lineage(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """The valid rows typed as stored, plus ``src_file`` and ``load_seq``."""
    return accepted_raw(raw, spec).select(*spec.typed(), "src_file", "load_seq")


def rejected(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """The rejected raw rows with ``validation_errors``."""
    return annotate(raw, spec).where(~F.col("is_valid")).drop("is_valid")


def validate_users(raw: DataFrame) -> DataFrame:
    """Judges raw users: repeated id, repeated email, email shape, sign-up timestamp."""
    return report(raw, SPECS["users"])


def validate_products(raw: DataFrame) -> DataFrame:
    """Judges raw products: repeated id and price."""
    return report(raw, SPECS["products"])


def validate_orders(raw: DataFrame) -> DataFrame:
    """Judges raw orders: repeated id, order timestamp, total amount, status."""
    return report(raw, SPECS["shop_orders"])


def validate_order_items(raw: DataFrame) -> DataFrame:
    """Judges raw order lines: repeated id, quantity, unit price."""
    return report(raw, SPECS["order_items"])


def validate_events(raw: DataFrame) -> DataFrame:
    """Judges raw behaviour events: repeated id, timestamp, event type."""
    return report(raw, SPECS["user_events"])


def clean_users(raw: DataFrame) -> DataFrame:
    """Accepted users typed as stored."""
    return accepted(raw, SPECS["users"])


def clean_products(raw: DataFrame) -> DataFrame:
    """Accepted products typed as stored."""
    return accepted(raw, SPECS["products"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Accepted orders typed as stored."""
    return accepted(raw, SPECS["shop_orders"])


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Accepted order lines typed as stored."""
    return accepted(raw, SPECS["order_items"])


def clean_events(raw: DataFrame) -> DataFrame:
    """Accepted behaviour events typed as stored."""
    return accepted(raw, SPECS["user_events"])


def quarantine_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every rejected row of the given raw load tables: table_name, src_file, load_seq, errors."""
    return rejected_report({name: rejected(df, SPECS[name]) for name, df in raw_tables.items()})


def rejected_report(rejects: dict[str, DataFrame]) -> DataFrame:
    """The rejected rows of several raw load tables as one table."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "src_file", "load_seq", "validation_errors") for name, df in rejects.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected rows per table and message (a row with several messages counts under each)."""
    return (
        quarantined.select("table_name", F.explode(F.split("validation_errors", "; ", -1)).alias("message"))
        .groupBy("table_name", "message")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Reference SQL (DuckDB dialect) for the same judgements: repeated keys by window functions,
# rules as SQL casts. Used by tests as an independent statement of the expected rows.
_SQL_SPECS: dict[str, tuple[list[tuple[str, str]], list[tuple[str, str]], str]] = {
    # raw table: (unique (column, message)), (rule SQL, message), typed projection SQL
    "users": (
        [("user_id", "Duplicate user_id"), ("email", "Duplicate email")],
        [
            (S.is_email("email"), "Invalid email format"),
            (S.is_ts("signup_date"), "Invalid signup_date timestamp"),
        ],
        f"user_id, email, full_name, {S.local_ts('signup_date')} AS signup_date",
    ),
    "products": (
        [("product_id", "Duplicate product_id")],
        [(S.is_amount("price"), "Invalid price (must be non-negative)")],
        f"product_id, product_name, category, {S.money('price')} AS price",
    ),
    "shop_orders": (
        [("order_id", "Duplicate order_id")],
        [
            (S.is_ts("order_date"), "Invalid order_date timestamp"),
            (S.is_amount("total_amount"), "Invalid total_amount (must be non-negative)"),
            (
                S.one_of("status", R.ORDER_STATUSES),
                f"Invalid status (must be one of {R.quoted_list(R.ORDER_STATUSES)})",
            ),
        ],
        f"order_id, user_id, {S.local_ts('order_date')} AS order_date, status, "
        f"{S.money('total_amount')} AS total_amount",
    ),
    "order_items": (
        [("order_item_id", "Duplicate order_item_id")],
        [
            (S.is_positive("quantity"), "Invalid quantity (must be positive)"),
            (S.is_amount("unit_price"), "Invalid unit_price (must be non-negative)"),
        ],
        f"order_item_id, order_id, product_id, {S.whole('quantity')} AS quantity, "
        f"{S.money('unit_price')} AS unit_price",
    ),
    "user_events": (
        [("event_id", "Duplicate event_id")],
        [
            (S.is_ts("event_timestamp"), "Invalid event_timestamp"),
            (
                S.one_of("event_type", R.EVENT_TYPES),
                f"Invalid event_type (must be one of {R.quoted_list(R.EVENT_TYPES)})",
            ),
        ],
        f"event_id, user_id, event_type, product_id, {S.local_ts('event_timestamp')} AS event_timestamp",
    ),
}


def _annotated_sql(table: str) -> str:
    unique, rules, _ = _SQL_SPECS[table]
    flags = ", ".join(f"NOT {S.first(c)} AS dup_{i}" for i, (c, _) in enumerate(unique))
    msgs = [f"CASE WHEN dup_{i} THEN {S.text(m)} END" for i, (_, m) in enumerate(unique)]
    msgs += [f"CASE WHEN NOT {r} THEN {S.text(m)} END" for r, m in rules]
    return (
        f"SELECT *, nullif(concat_ws('; ', {', '.join(msgs)}), '') AS validation_errors "
        f"FROM (SELECT *, {flags} FROM {table})"
    )


def report_sql(table: str) -> str:
    """Reference SQL of the per-row validation report of a raw load table."""
    key = SPECS[table].key
    return (
        f"SELECT load_seq, {key}, validation_errors IS NULL AS is_valid, validation_errors "
        f"FROM ({_annotated_sql(table)})"
    )


def accepted_sql(table: str, extra: str = "") -> str:
    """Reference SQL of the accepted rows of a raw load table, typed as stored (plus ``extra``)."""
    _, _, typed = _SQL_SPECS[table]
    cols = f"{typed}, {extra}" if extra else typed
    return f"SELECT {cols} FROM ({_annotated_sql(table)}) WHERE validation_errors IS NULL"


def rejected_sql(table: str) -> str:
    """Reference SQL of the rejected rows of a raw load table with their messages."""
    return f"SELECT * FROM ({_annotated_sql(table)}) WHERE validation_errors IS NOT NULL"


VALIDATE_USERS_SQL = report_sql("users")
VALIDATE_PRODUCTS_SQL = report_sql("products")
VALIDATE_ORDERS_SQL = report_sql("shop_orders")
VALIDATE_ORDER_ITEMS_SQL = report_sql("order_items")
VALIDATE_EVENTS_SQL = report_sql("user_events")
CLEAN_USERS_SQL = accepted_sql("users")
CLEAN_PRODUCTS_SQL = accepted_sql("products")
CLEAN_ORDERS_SQL = accepted_sql("shop_orders")
CLEAN_ORDER_ITEMS_SQL = accepted_sql("order_items")
CLEAN_EVENTS_SQL = accepted_sql("user_events")

QUARANTINED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, src_file, load_seq, validation_errors FROM ({rejected_sql(t)})"
    for t in SPECS
)
REJECT_REASON_COUNTS_SQL = (
    "SELECT table_name, message, count(*)::BIGINT AS rows FROM ("
    "SELECT table_name, unnest(string_split(validation_errors, '; ')) AS message "
    f"FROM ({QUARANTINED_ROWS_SQL})) GROUP BY ALL"
)


def accepted_raw_sql(table: str) -> str:
    """Reference SQL of the accepted rows of a raw load table, as raw text."""
    return f"SELECT * FROM ({_annotated_sql(table)}) WHERE validation_errors IS NULL"
