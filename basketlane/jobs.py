"""One function per named job. Each takes a SparkSession and the folder holding the raw tables
(``<name>.parquet``) and returns the job's result as a lazy DataFrame.

Jobs that write (stored tables, quarantine files, audits, exports) do so under a fresh run
folder inside the cluster's shared folder (``spark.checkpoint.dir``) unless given another
location, and return their report or result afterwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlane.operators import (
    approx,
    attribution,
    behaviour,
    customers,
    feeds,
    identity,
    intake,
    integrity,
    modeling,
    orders,
    products,
    quality,
    reports,
    revenue,
)
from basketlane.operators import validation as V
from basketlane.plans import feed_runs, increments, intake_runs, loads, refresh
from basketlane.plans.store import TableStore
from basketlane.session import new_run_dir
from basketlane.sources.raw import raw_table
from basketlane.streaming import streams

LOAD_TABLES = ["users", "products", "shop_orders", "order_items", "user_events"]


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table of ``root``."""
    return raw_table(spark, root, name)


def clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The accepted rows of raw load table ``name``, typed as stored."""
    return V.accepted(raw_table(spark, root, name), V.SPECS[name])


def raw_load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw load tables by name."""
    return {t: raw_table(spark, root, t) for t in LOAD_TABLES}


# --- validation -----------------------------------------------------------------------------


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """Per raw user row: repeated id or email, email shape, sign-up timestamp."""
    return V.validate_users(raw(spark, root, "users"))


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Per raw product row: repeated id, price."""
    return V.validate_products(raw(spark, root, "products"))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per raw order row: repeated id, order timestamp, amount, status."""
    return V.validate_orders(raw(spark, root, "shop_orders"))


def validate_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Per raw order line: repeated id, quantity, unit price."""
    return V.validate_order_items(raw(spark, root, "order_items"))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Per raw behaviour event: repeated id, timestamp, event type."""
    return V.validate_events(raw(spark, root, "user_events"))


def quarantined_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected raw row of the five load tables with its file and messages (no writes)."""
    return V.quarantine_rows(raw_load_tables(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows per table and message."""
    return V.reject_reason_counts(V.quarantine_rows(raw_load_tables(spark, root)))


# --- integrity and quality ------------------------------------------------------------------


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose key or user email an earlier row already held."""
    return integrity.unique_violations(raw_load_tables(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted child rows whose reference has no accepted parent."""
    return integrity.foreign_key_violations(raw_load_tables(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows the stored tables' declared rules would refuse."""
    return integrity.check_violations(raw_load_tables(spark, root))


def dq_report(spark: SparkSession, root: str, gate: bool = False) -> DataFrame:
    """The five data-quality checks over the raw tables as delivered.

    With ``gate``, raises ``QualityCheckFailed`` after all checks ran if any of them failed.
    """
    t = raw_load_tables(spark, root)
    report = quality.dq_report(t["users"], t["products"], t["shop_orders"], t["order_items"], t["user_events"])
    if gate:
        quality.enforce(report)
    return report


# --- revenue --------------------------------------------------------------------------------


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue and paid orders per day."""
    return revenue.daily_revenue(clean(spark, root, "shop_orders"))


def daily_revenue_range(
    spark: SparkSession, root: str, from_date: str = "2024-01-01", to_date: str = "2024-06-30"
) -> DataFrame:
    """Daily paid revenue between two inclusive dates."""
    return revenue.daily_revenue_range(clean(spark, root, "shop_orders"), from_date, to_date)


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of revenue days and total paid revenue."""
    return revenue.revenue_summary(revenue.daily_revenue(clean(spark, root, "shop_orders")))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue, orders and buyers per month."""
    return revenue.monthly_revenue(clean(spark, root, "shop_orders"))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid revenue with trailing seven-day sums."""
    return revenue.rolling_7day_revenue(revenue.daily_revenue(clean(spark, root, "shop_orders")))


def average_order_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: paid orders, mean and largest paid total."""
    return revenue.average_order_value_daily(clean(spark, root, "shop_orders"))


def order_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per day and status."""
    return revenue.order_status_daily(clean(spark, root, "shop_orders"))


# --- products -------------------------------------------------------------------------------


def _product_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return clean(spark, root, "order_items"), clean(spark, root, "shop_orders"), clean(spark, root, "products")


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All-time paid units and line revenue per product."""
    return products.product_revenue(*_product_inputs(spark, root))


def top_products(spark: SparkSession, root: str, limit: int = 5, days: int | None = None) -> DataFrame:
    """The best-selling products of all time by paid line revenue."""
    return products.top_products(products.product_revenue(*_product_inputs(spark, root)), limit, days)


def top_products_recent(spark: SparkSession, root: str, days: int = 7, limit: int = 5) -> DataFrame:
    """Top products by paid line revenue in the last ``days`` days of data."""
    return products.top_products_recent(*_product_inputs(spark, root), days=days, limit=limit)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid units and line revenue per category."""
    return products.category_revenue(*_product_inputs(spark, root))


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each category."""
    return products.top_products_by_category(products.product_revenue(*_product_inputs(spark, root)))


def product_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often and how far line prices differ from catalogue prices."""
    return products.product_price_drift(clean(spark, root, "order_items"), clean(spark, root, "products"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same paid order, and how much more often than by chance."""
    return products.products_bought_together(*_product_inputs(spark, root))


# --- orders ---------------------------------------------------------------------------------


def user_order_history(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Each user's ten latest orders with their lines nested (or one user's, given ``user_id``)."""
    items, ords, prods = _product_inputs(spark, root)
    return orders.user_order_history(ords, items, prods, user_id=user_id)


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted order with its lines nested."""
    items, ords, prods = _product_inputs(spark, root)
    return orders.orders_with_items(ords, items, prods)


def order_history_json(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest orders as one JSON document."""
    items, ords, prods = _product_inputs(spark, root)
    return orders.order_history_json(orders.user_order_history(ords, items, prods))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header total differs from their lines."""
    return orders.revenue_reconciliation(clean(spark, root, "shop_orders"), clean(spark, root, "order_items"))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status that an order went through over the daily exports; later rows update an order."""
    spec = V.SPECS["shop_orders"]
    rows = V.keeping_value_rules(raw(spark, root, "shop_orders"), spec)
    return orders.order_status_history(rows.select(*spec.typed(), "src_file", "load_seq"))


# --- customers ------------------------------------------------------------------------------


def user_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per user: paid orders, paid revenue, first and last order."""
    return customers.user_lifetime_value(clean(spark, root, "shop_orders"))


def top_users_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest paid revenue."""
    return customers.top_users_by_revenue(customers.user_lifetime_value(clean(spark, root, "shop_orders")), k)


def first_purchase_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: days from sign-up to first paid order."""
    return customers.first_purchase_latency(clean(spark, root, "users"), clean(spark, root, "shop_orders"))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month: buyers and repeat buyers."""
    return customers.repeat_purchase_rate(clean(spark, root, "users"), clean(spark, root, "shop_orders"))


def new_vs_returning_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first-time and returning buyers."""
    return customers.new_vs_returning_buyers(clean(spark, root, "shop_orders"))


def signup_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue per sign-up cohort and months since sign-up."""
    return customers.signup_cohort_revenue(clean(spark, root, "users"), clean(spark, root, "shop_orders"))


def duplicate_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """User ids linked through shared emails, transitively."""
    return identity.duplicate_account_groups(raw(spark, root, "users"))


# --- behaviour ------------------------------------------------------------------------------


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """View, cart and purchase event counts with conversion rates."""
    return behaviour.conversion_funnel(clean(spark, root, "user_events"))


def funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily view, cart and purchase counts."""
    return behaviour.funnel_by_day(clean(spark, root, "user_events"))


def retention_d7(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up day, the share of users active exactly seven days later."""
    return behaviour.retention_d7(clean(spark, root, "users"), clean(spark, root, "user_events"))


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up day, the share of users active on each of the 30 following days."""
    return behaviour.retention_curve(clean(spark, root, "users"), clean(spark, root, "user_events"))


def ordered_user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users who viewed, then carted, then purchased, in time order."""
    return behaviour.ordered_user_funnel(clean(spark, root, "user_events"))


def product_event_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per product: views, carts, purchases and conversion rates."""
    return behaviour.product_event_conversion(clean(spark, root, "user_events"))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per product: carts not followed by a purchase within seven days."""
    return behaviour.cart_abandonment(clean(spark, root, "user_events"))


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: behaviour counts."""
    return behaviour.user_activity_daily(clean(spark, root, "user_events"))


def user_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits: events with pauses of at most ``gap``."""
    return behaviour.user_sessions(clean(spark, root, "user_events"), gap)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event file: late events and the largest lag."""
    return behaviour.late_event_report(
        V.accepted_with_lineage(raw(spark, root, "user_events"), V.SPECS["user_events"])
    )


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per paid order: the channel, web or app, that its buyer used last in the seven days before."""
    app_events = V.accepted(raw(spark, root, "app_events"), V.SPECS["user_events"])
    return attribution.order_attribution(clean(spark, root, "shop_orders"), clean(spark, root, "user_events"), app_events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return approx.approx_daily_active_users(clean(spark, root, "user_events"))


def approx_product_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewers per product."""
    return approx.approx_product_viewers(clean(spark, root, "user_events"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of paid order totals per month."""
    return approx.approx_order_value_quantiles(clean(spark, root, "shop_orders"))


# --- event intake ---------------------------------------------------------------------------


def event_batch_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Per posted batch: is the body a non-empty JSON array of events."""
    return intake.event_batch_bodies(raw(spark, root, "event_batches"))


def validate_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Per element of each accepted batch: the intake's verdict and messages."""
    return intake.validate_event_payloads(raw(spark, root, "event_batches"))


def event_batch_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct batch: the intake's answer (no writes)."""
    return intake.event_batch_ingest(
        raw(spark, root, "event_batches"), clean(spark, root, "users"), clean(spark, root, "products")
    )


def event_batch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The intake's reject records."""
    return intake.event_batch_rejects(
        raw(spark, root, "event_batches"), clean(spark, root, "users"), clean(spark, root, "products")
    )


def ingested_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """The events the intake appends, numbered after the accepted stored events."""
    return intake.ingested_event_rows(
        raw(spark, root, "event_batches"),
        clean(spark, root, "users"),
        clean(spark, root, "products"),
        clean(spark, root, "user_events"),
    )


# --- feed files -----------------------------------------------------------------------------


def feed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: records, valid records, site and error flag."""
    return feeds.feed_totals(raw(spark, root, "feed_files"))


def feed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every valid transaction record of the feed files."""
    return feeds.feed_transactions(raw(spark, root, "feed_files"))


def feed_intake(spark: SparkSession, root: str, reverse: bool = False) -> DataFrame:
    """Feed files still waiting for processing, in name order."""
    return feeds.feed_intake(raw(spark, root, "feed_files"), raw(spark, root, "feed_jobs"), reverse)


def feed_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that stopped before finishing and the run that completed the file later."""
    return feeds.feed_stopped_runs(raw(spark, root, "feed_jobs"))


def feed_site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store site: files, records, valid records, failed files and amount."""
    return feeds.feed_site_summary(raw(spark, root, "feed_files"))


def feed_duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids reported by more than one valid record."""
    return feeds.feed_duplicate_transactions(feeds.feed_transactions(raw(spark, root, "feed_files")))


def feed_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: latest run, status, destination and counts (no writes)."""
    return feeds.feed_file_processing(raw(spark, root, "feed_files"), raw(spark, root, "feed_jobs"))


def feed_job_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit records of the completed latest runs."""
    return feeds.feed_job_audit(raw(spark, root, "feed_files"), raw(spark, root, "feed_jobs"))


# --- jobs that write ------------------------------------------------------------------------


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_run_dir(spark, job)


def _load(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    return loads.load_one(spark, raw(spark, root, table), table, _out(spark, f"load_{table}", out))


def load_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantines rejected users, appends accepted ones all or none; returns accepted rows."""
    return _load(spark, root, "users", out)


def load_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantines rejected products, appends accepted ones all or none; returns accepted rows."""
    return _load(spark, root, "products", out)


def load_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantines rejected orders, appends accepted ones all or none; returns accepted rows."""
    return _load(spark, root, "shop_orders", out)


def load_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantines rejected order lines, appends accepted ones all or none; returns accepted rows."""
    return _load(spark, root, "order_items", out)


def load_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantines rejected events, appends accepted ones all or none; returns accepted rows."""
    return _load(spark, root, "user_events", out)


def quarantined_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes every table's quarantine CSV folders and returns the rejected rows."""
    tables = raw_load_tables(spark, root)
    return loads.quarantine_all(tables, f"{_out(spark, 'quarantine', out)}/quarantine")


def validated_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validates, quarantines and appends the five tables in foreign-key order; per-table report."""
    return loads.validated_load(spark, raw_load_tables(spark, root), _out(spark, "validated_load", out))


def daily_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reload, views, checks and export, each only after the previous step succeeded."""
    return refresh.daily_refresh(spark, raw_load_tables(spark, root), _out(spark, "daily_refresh", out))


def repeated_refresh(
    spark: SparkSession, root: str, out: str | None = None, first_until: date = date(2023, 12, 31)
) -> DataFrame:
    """Refreshes one store from the exports up to ``first_until`` and then from all; one row per run."""
    return refresh.repeated_refresh(spark, raw_load_tables(spark, root), _out(spark, "repeated_refresh", out), first_until)


def incremental_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the export files not loaded yet, one run per calendar quarter; one row per run and table."""
    runs = increments.incremental_load(spark, raw_load_tables(spark, root), _out(spark, "incremental_load", out), "quarter")
    return runs.withColumnRenamed("period", "quarter")


def monthly_shop_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refreshes the stored tables and reports sign-ups, activity and sales per month from that one load."""
    store = refresh.refresh_storable(spark, raw_load_tables(spark, root), _out(spark, "monthly_shop_report", out))
    return reports.monthly_shop_report(*(store.read(t) for t in ("users", "orders", "order_items", "events")))


def stored_analytics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refreshes the stored tables and publishes the standing reports over that one load as table ``metrics``."""
    store = refresh.refresh_storable(spark, raw_load_tables(spark, root), _out(spark, "stored_analytics", out))
    metrics = reports.standing_metrics(*(store.read(t) for t in ("users", "products", "orders", "order_items", "events")))
    with TableStore(spark, store.root).change() as change:
        change.replace("metrics", metrics)
    return change.read("metrics")


def export_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes daily_revenue.csv (oldest day first) and returns the exported rows."""
    daily = revenue.daily_revenue(clean(spark, root, "shop_orders"))
    refresh.export_daily_revenue(spark, daily, _out(spark, "export_daily_revenue", out))
    return daily


def cascade_delete_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the accepted orders and lines, deletes the cancelled orders with their lines, and
    returns the remaining stored lines."""
    store = TableStore(spark, f"{_out(spark, 'cascade_delete_orders', out)}/tables")
    if not store.exists("orders"):
        store.append("orders", clean(spark, root, "shop_orders"))
        store.append("order_items", clean(spark, root, "order_items"))
    return refresh.cascade_delete_orders(spark, store)


def event_batch_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingests the posted batches once each into stored events, rejects and answers; returns the
    answers of every batch."""
    store = intake_runs.intake_store(spark, f"{_out(spark, 'event_batch_ingest', out)}/tables")
    if not store.exists("events"):
        store.append("events", clean(spark, root, "user_events"))
    intake_runs.ingest(spark, raw(spark, root, "event_batches"), clean(spark, root, "users"), clean(spark, root, "products"), store)
    return store.read("intake_answers")


def feed_file_processing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audits and routes completed feed files once each; returns every file's status."""
    return feed_runs.process_feeds(
        spark, raw(spark, root, "feed_files"), raw(spark, root, "feed_jobs"), _out(spark, "feed_file_processing", out)
    )


# --- streams --------------------------------------------------------------------------------


def daily_revenue_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily paid revenue kept current over the order files read as a stream."""
    return streams.daily_revenue_stream(spark, root, _out(spark, "daily_revenue_stream", out), max_files)


def conversion_funnel_stream(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The funnel kept current over the event files read as a stream."""
    return streams.conversion_funnel_stream(spark, root, _out(spark, "conversion_funnel_stream", out), max_files)


def validate_events_stream(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Behaviour events validated and quarantined as event files arrive."""
    return streams.validate_events_stream(spark, root, _out(spark, "validate_events_stream", out), max_files)


def event_batch_ingest_stream(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The event intake as a stream over arriving batches."""
    return streams.event_batch_ingest_stream(
        spark,
        root,
        clean(spark, root, "users"),
        clean(spark, root, "products"),
        clean(spark, root, "user_events"),
        _out(spark, "event_batch_ingest_stream", out),
        max_files,
    )


def feed_file_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Feed-file processing as a stream over arriving files."""
    return streams.feed_file_stream(
        spark, root, raw(spark, root, "feed_jobs"), _out(spark, "feed_file_stream", out), max_files
    )


# --- models ---------------------------------------------------------------------------------


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the modelled chance of a purchase event in the next seven days."""
    return modeling.purchase_propensity(
        clean(spark, root, "users"), clean(spark, root, "user_events"), clean(spark, root, "shop_orders")
    )


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per user: products recommended from co-viewed and co-purchased products."""
    return modeling.product_recommendations(
        clean(spark, root, "user_events"),
        clean(spark, root, "order_items"),
        clean(spark, root, "shop_orders"),
        clean(spark, root, "products"),
    )
