"""Table specifications: raw input schemas and the typed schemas of the stored tables.

Raw load tables arrive as text (every value except integer ids is the CSV cell's text) plus
``src_file`` (the export file a row came from) and ``load_seq`` (its place in load order).
Stored tables hold the validated, typed rows.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw tables as delivered, with explicit schemas so that no scan has to infer them.
RAW_SCHEMAS: dict[str, str] = {
    "users": "user_id bigint, email string, full_name string, signup_date string, "
    "src_file string, load_seq bigint",
    "products": "product_id bigint, product_name string, category string, price string, "
    "src_file string, load_seq bigint",
    "shop_orders": "order_id bigint, user_id bigint, order_date string, status string, "
    "total_amount string, src_file string, load_seq bigint",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity string, "
    "unit_price string, src_file string, load_seq bigint",
    "user_events": "event_id bigint, user_id bigint, event_type string, product_id bigint, "
    "event_timestamp string, src_file string, load_seq bigint",
    "app_events": "event_id bigint, user_id bigint, event_type string, product_id bigint, "
    "event_timestamp string, src_file string, load_seq bigint",
    "event_batches": "batch_id bigint, received_at timestamp_ntz, body string",
    "feed_files": "file_name string, arrived_at timestamp_ntz, content string",
    "feed_jobs": "job_id string, process_id string, file_name string, "
    "start_time timestamp_ntz, end_time timestamp_ntz",
}

# Typed schemas of the five stored tables.
STORED_SCHEMAS: dict[str, str] = {
    "users": "user_id bigint, email string, full_name string, signup_date timestamp_ntz",
    "products": "product_id bigint, product_name string, category string, price decimal(10,2)",
    "orders": "order_id bigint, user_id bigint, order_date timestamp_ntz, status string, "
    "total_amount decimal(10,2)",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2)",
    "events": "event_id bigint, user_id bigint, event_type string, product_id bigint, "
    "event_timestamp timestamp_ntz",
}

# Every stored row also records when it was stored.
LOAD_TIME_COLUMN = "created_at"

# Stored tables partitioned by calendar month: table -> (partition column, timestamp it is taken from).
MONTH_PARTITIONS: dict[str, tuple[str, str]] = {
    "orders": ("order_month", "order_date"),
    "events": ("event_month", "event_timestamp"),
}

# Raw load table -> stored table, in foreign-key load order.
LOAD_ORDER: list[tuple[str, str]] = [
    ("users", "users"),
    ("products", "products"),
    ("shop_orders", "orders"),
    ("order_items", "order_items"),
    ("user_events", "events"),
]

# Primary key of each raw load table.
PRIMARY_KEYS: dict[str, str] = {
    "users": "user_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "user_events": "event_id",
}


def schema(ddl: str) -> StructType:
    """Parses a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
