"""Incremental loads: runs by quarter, rows that wait for their parents, interrupted and repeated runs."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from basketlane.plans import increments
from basketlane.tables import LOAD_ORDER, LOAD_TIME_COLUMN, RAW_SCHEMAS
from conftest import canon

# Made-up exports: (file day, row). The order of day 2 waits for its user, the line for the order.
ROWS = {
    "users": [("20240101", 1, "a@x.org", "A", "2024-01-01"), ("20240401", 2, "b@x.org", "B", "2024-04-01"), ("20240401", 3, "a@x.org", "C", "2024-04-01")],
    "products": [("20240101", 1, "Pen", None, "2.50"), ("20240701", 1, "Pen again", None, "3")],
    "shop_orders": [
        ("20240102", 1, 2, "2024-01-02", "paid", "5"),
        ("20240401", 2, 1, "2024-04-01", "paid", "7"),
        ("20240101", 2, 1, "2024-01-01", "gone", "7"),  # holds its id from an earlier day, though it is refused
        ("20240701", 3, None, "2024-07-01", "paid", "1"),
    ],
    "order_items": [("20240102", 1, 1, 1, "2", "2.5"), ("20240102", 2, 9, 1, "1", "1")],
    "user_events": [("20240102", 1, 1, "page_view", None, "2024-01-02"), ("20240102", 2, 2, "purchase", 1, "2024-01-02")],
}


def exports(spark, days=("00000000", "99999999")):
    tables = {}
    for raw, _ in LOAD_ORDER:
        rows = [(*r[1:], f"{raw}_{r[0]}_00.csv", i) for i, r in enumerate(ROWS[raw]) if days[0] <= r[0] <= days[1]]
        tables[raw] = spark.createDataFrame(rows, RAW_SCHEMAS[raw])
    return tables


def stored_rows(spark, out):
    store = increments.increment_store(spark, f"{out}/tables")
    return {name: canon(store.read(name).drop(LOAD_TIME_COLUMN).collect()) for _, name in LOAD_ORDER}


def test_rows_wait_until_their_parents_are_stored(spark, scratch_dir):
    tables = exports(spark)
    runs = increments.incremental_load(spark, tables, scratch_dir)
    con = duckdb.connect()
    for name, df in tables.items():
        con.register("given", df.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
    assert canon(runs.collect()) == canon(con.sql(increments.INCREMENTAL_LOAD_SQL).fetchall())
    got = {(str(r["period"]), r["table_name"]): tuple(r)[2:] for r in runs.collect()}
    assert len(got) == 15
    assert got["2024-01-01", "orders"] == (2, 1, 0, 1)
    assert got["2024-04-01", "orders"] == (1, 1, 1, 0)
    assert got["2024-07-01", "orders"] == (1, 1, 0, 0)
    assert got["2024-01-01", "order_items"] == (2, 0, 0, 2)
    assert got["2024-04-01", "order_items"] == (0, 0, 1, 1)
    assert got["2024-07-01", "order_items"] == (0, 0, 0, 1)
    assert got["2024-01-01", "events"] == (2, 0, 1, 1)
    assert got["2024-04-01", "events"] == (0, 0, 1, 0)
    assert got["2024-04-01", "users"] == (2, 1, 1, 0)
    assert got["2024-07-01", "products"] == (1, 1, 0, 0)
    reasons = increments.rejected_rows(increments.increment_store(spark, f"{scratch_dir}/tables"))
    assert {(r["table_name"], r["load_seq"]): r["reason"] for r in reasons.collect()} == {
        ("users", 2): "Duplicate email",
        ("products", 1): "Duplicate product_id",
        ("orders", 1): "Duplicate order_id",
        ("orders", 2): "Invalid status (must be one of ['pending', 'paid', 'cancelled', 'shipped'])",
        ("orders", 3): "user_id: not_null",
    }


def test_grouping_of_days_and_repeated_runs_change_nothing(spark, scratch_dir):
    increments.incremental_load(spark, exports(spark), f"{scratch_dir}/quarters")
    want = stored_rows(spark, f"{scratch_dir}/quarters")
    increments.incremental_load(spark, exports(spark), f"{scratch_dir}/year", "year")
    assert stored_rows(spark, f"{scratch_dir}/year") == want
    runs = increments.incremental_load(spark, exports(spark), f"{scratch_dir}/quarters")
    assert runs.count() == 15 and stored_rows(spark, f"{scratch_dir}/quarters") == want


def test_no_export_files_make_no_run(spark, scratch_dir):
    tables = {raw: df.where(F.lit(False)) for raw, df in exports(spark).items()}
    assert increments.incremental_load(spark, tables, scratch_dir).count() == 0


def test_new_files_are_judged_once_for_all_runs(spark, scratch_dir, monkeypatch):
    judged, real = [], increments.with_reason
    monkeypatch.setattr(increments, "with_reason", lambda raw, table, *args: judged.append(table) or real(raw, table, *args))
    assert increments.incremental_load(spark, exports(spark), scratch_dir).count() == 15
    assert sorted(judged) == sorted(raw for raw, _ in LOAD_ORDER)


def test_later_calls_know_the_keys_of_earlier_ones(spark, scratch_dir):
    increments.incremental_load(spark, exports(spark, ("0", "20240331")), f"{scratch_dir}/twice")
    increments.incremental_load(spark, exports(spark), f"{scratch_dir}/twice")
    increments.incremental_load(spark, exports(spark), f"{scratch_dir}/once")
    assert stored_rows(spark, f"{scratch_dir}/twice") == stored_rows(spark, f"{scratch_dir}/once")
