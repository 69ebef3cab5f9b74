"""Changes of several stored tables, and folders of files: results, interruptions and repeated runs."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from basketlane.operators import intake
from basketlane.streaming import streams
from basketlane.tables import LOAD_ORDER, RAW_SCHEMAS
from conftest import canon

STORED = [stored for _, stored in LOAD_ORDER]


def stop_at(monkeypatch, owner, name, call):
    """Makes the ``call``-th call of a function fail, as if the run had been stopped there."""
    real, calls = getattr(owner, name), []

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise InterruptedError
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, stopping)


def shop(spark, **rows):
    """Raw load tables of made-up rows; each row gets its file and load order."""
    tables = {}
    for name, _ in LOAD_ORDER:
        given = [(*r, f"{name}_20240101_00.csv", i) for i, r in enumerate(rows.get(name, []))]
        tables[name] = spark.createDataFrame(given, RAW_SCHEMAS[name])
    return tables


def small_shop(spark):
    return shop(
        spark,
        users=[(1, "a@x.org", "A", "2024-01-05"), (2, "b@x.org", "B" * 300, "2024-01-06"), (3, "c@x.org", "C", "2024-02-01"), (4, "d", "D", "2024-01-01")],
        products=[(1, "Pen", "office", "2.50"), (2, "Cup", None, "-1")],
        shop_orders=[(1, 1, "2024-02-03", "paid", "5.00"), (2, 2, "2024-02-03", "paid", "9.00"), (3, 3, "2024-03-01", "shipped", "1")],
        order_items=[(1, 1, 1, "2", "2.50"), (2, 2, 1, "1", "2.50"), (3, 1, 2, "1", "1"), (4, 3, 1, "7", "1")],
        user_events=[(1, 1, "page_view", None, "2024-02-01"), (2, 1, "purchase", 1, "2024-02-03"), (3, 3, "page_view", 2, "2024-02-03")],
    )


def test_of_a_repeated_json_key_the_last_value_counts(spark):
    body = '[{"user_id": 1, "event_type": "x", "event_type": "purchase", "event_timestamp": "2024-01-01"}]'
    batches = spark.createDataFrame([(1, body), (2, '{"a": 1, "a": 2}')], "batch_id long, body string")
    batches = batches.selectExpr("batch_id", "timestamp_ntz'2024-01-02' as received_at", "body")
    assert canon(intake.event_batch_bodies(batches).select("batch_id", "accepted").collect()) == [(1, True), (2, False)]
    assert [r["errors"] for r in intake.validate_event_payloads(batches).collect()] == [[]]


def write_csv(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


GOOD_FEED = "Site: North\n\nTransaction ID: 1\nCustomer: C\nAmount: 5\nStatus: ok\nTimestamp: 2024-01-01\n"


def test_feed_stream_takes_up_files_whose_run_ends_later(spark, scratch_dir):
    stamp = "timestamp_ntz'2024-01-01 10:00:00'"
    files = spark.createDataFrame([("a.txt", GOOD_FEED), ("b.txt", GOOD_FEED)], "file_name string, content string")
    files.selectExpr("file_name", f"{stamp} as arrived_at", "content").coalesce(1).write.parquet(f"{scratch_dir}/in/feed_files.parquet")
    runs = spark.sql(f"select 'JOB_1' as job_id, '1' as process_id, 'a.txt' as file_name, {stamp} as start_time, {stamp} as end_time")
    later = runs.union(spark.sql(f"select 'JOB_2', '1', 'b.txt', {stamp}, {stamp}"))
    for known, done in ((runs, ["a.txt"]), (later, ["a.txt", "b.txt"]), (later, ["a.txt", "b.txt"])):
        streams.feed_file_stream(spark, f"{scratch_dir}/in", known, f"{scratch_dir}/out")
        assert sorted(r["file"] for r in spark.read.parquet(f"{scratch_dir}/out/state/audit").collect()) == done
        assert sorted(r["file_name"] for r in spark.read.parquet(f"{scratch_dir}/out/state/routed").collect()) == done
