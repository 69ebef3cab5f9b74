"""Loads, refresh, export, deletes, intake runs and streams: their files and their reruns."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlane import jobs
from basketlane.functions.numbering import number_rows
from basketlane.operators import approx, identity
from basketlane.streaming import streams
from basketlane.tables import RAW_SCHEMAS
from conftest import canon, data_dir


def _split(src: str, table: str, dest: str, parts: int) -> None:
    """Writes ``table`` of ``src`` into ``dest`` as several files in load order."""
    t = pq.read_table(f"{src}/{table}.parquet")
    key = "load_seq" if "load_seq" in t.column_names else t.column_names[0]
    t = t.sort_by(key)
    step = -(-t.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/{table}_{i:03d}.parquet")


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_equal_batch_jobs_across_splits_and_restarts(spark, scratch_dir, parts):
    root = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "in")
    for t in ["shop_orders", "user_events"]:
        _split(root, t, src, parts)
    out = os.path.join(scratch_dir, "out")
    got = streams.daily_revenue_stream(spark, src, f"{out}/orders", max_files=1).collect()
    assert canon(got) == canon(jobs.daily_revenue(spark, root).collect())
    again = streams.daily_revenue_stream(spark, src, f"{out}/orders", max_files=1).collect()
    assert canon(again) == canon(got)
    report = streams.validate_events_stream(spark, src, f"{out}/events", max_files=1).collect()
    assert canon(report) == canon(jobs.validate_events(spark, root).collect())


def test_feed_and_intake_streams_equal_batch_jobs(spark, scratch_dir):
    root = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "in")
    _split(root, "event_batches", src, 3)
    _split(root, "feed_files", src, 2)
    users, products, events = (jobs.clean(spark, root, t) for t in ["users", "products", "user_events"])
    got = streams.event_batch_ingest_stream(spark, src, users, products, events, f"{scratch_dir}/intake", max_files=1)
    assert canon(got.collect()) == canon(jobs.event_batch_ingest_report(spark, root).collect())
    feeds_out = streams.feed_file_stream(spark, src, jobs.raw(spark, root, "feed_jobs"), f"{scratch_dir}/feeds", max_files=1)
    assert canon(feeds_out.collect()) == canon(jobs.feed_file_status(spark, root).collect())


def test_duplicate_account_groups_match_union_find(spark):
    root = data_dir("sf0.01")
    rows = duckdb.sql(f"SELECT user_id, lower(trim(email)) FROM read_parquet('{root}/users.parquet') WHERE email IS NOT NULL").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, e in rows:
        a, b = find(("u", u)), find(("e", e))
        if a != b:
            parent[a] = b
    comps: dict = {}
    for u, _ in rows:
        comps.setdefault(find(("u", u)), set()).add(u)
    want = sorted((u, min(c), len(c)) for c in comps.values() if len(c) > 1 for u in c)
    got = sorted(tuple(r) for r in jobs.duplicate_account_groups(spark, root).collect())
    assert got == want


def test_approximations_stay_within_bounds(spark):
    root = data_dir("sf0.01")
    ev = jobs.clean(spark, root, "user_events")
    exact = {r[0]: r[1] for r in ev.groupBy(ev.event_timestamp.cast("date")).agg(F.countDistinct("user_id")).collect()}
    for r in approx.approx_daily_active_users(ev).collect():
        assert abs(r[1] - exact[r[0]]) <= 0.05 * exact[r[0]]
    views = ev.where("event_type = 'page_view' AND product_id IS NOT NULL")
    exact_v = {r[0]: r[1] for r in views.groupBy("product_id").agg(F.countDistinct("user_id")).collect()}
    got_v = {r[0]: r[1] for r in approx.approx_product_viewers(ev).collect()}
    assert set(got_v) == set(exact_v)
    assert all(abs(got_v[k] - exact_v[k]) <= 0.05 * exact_v[k] for k in exact_v)
    orders = jobs.clean(spark, root, "shop_orders").where("status = 'paid'")
    amounts: dict = {}
    for r in orders.select(orders.order_date.cast("date"), "total_amount").collect():
        amounts.setdefault(r[0].replace(day=1), []).append(r[1])
    for r in approx.approx_order_value_quantiles(jobs.clean(spark, root, "shop_orders")).collect():
        vals = sorted(amounts[r["month"]])
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= max(1, 0.01 * len(vals))


def test_number_rows_is_gap_free_in_order(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(7)
    got = number_rows(df, ["k"], "n", start=100).select("k", "n").collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(k, 101 + k) for k in range(5000)]


def test_feed_processing_audits_each_file_once(spark, scratch_dir):
    root = data_dir("sf0.01")
    first = canon(jobs.feed_file_processing(spark, root, scratch_dir).collect())
    again = canon(jobs.feed_file_processing(spark, root, scratch_dir).collect())
    assert first == again
    audits = spark.read.parquet(f"{scratch_dir}/audit")
    assert audits.count() == audits.select("file").distinct().count()
    routed = spark.read.parquet(f"{scratch_dir}/routed")
    assert routed.count() == audits.count()


def test_duplicate_accounts_follow_a_long_email_chain(spark):
    # made-up users: user i shares an email with user i + 1, in a chain of 200 ids
    rows = []
    for i in range(1, 201):
        rows.append((i, f"chain{i}@x.org", "n", "2024-01-01", "users_20240101_00.csv", 2 * i))
        rows.append((i + 1, f" Chain{i}@X.org", "n", "2024-01-01", "users_20240101_00.csv", 2 * i + 1))
    rows.append((500, "alone@x.org", "n", "2024-01-01", "users_20240101_00.csv", 1000))
    users = spark.createDataFrame(rows, RAW_SCHEMAS["users"])
    got = sorted(tuple(r) for r in identity.duplicate_account_groups(users).collect())
    assert got == [(u, 1, 201) for u in range(1, 202)]


def test_intake_stream_restart_and_batch_replay_change_nothing(spark, scratch_dir):
    root = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "in")
    _split(root, "event_batches", src, 3)
    users, products, events = (jobs.clean(spark, root, t) for t in ["users", "products", "user_events"])
    folder = f"{scratch_dir}/intake"
    first = canon(streams.event_batch_ingest_stream(spark, src, users, products, events, folder, max_files=1).collect())
    # a second run over the same checkpoint finds nothing new
    again = canon(streams.event_batch_ingest_stream(spark, src, users, products, events, folder, max_files=1).collect())
    assert again == first
    from basketlane.streaming.micro_batches import BatchState

    state = BatchState(spark, f"{folder}/state")
    ids = state.read("events", "event_id bigint")
    assert ids.count() == ids.distinct().count()
    # replaying a micro-batch rewrites its own partition instead of adding to it
    batch0 = state.read("answers", streams.ANSWER_SCHEMA).limit(5)
    rows = batch0.collect()
    state.write("replay", spark.createDataFrame(rows, streams.ANSWER_SCHEMA), 0)
    state.write("replay", spark.createDataFrame(rows, streams.ANSWER_SCHEMA), 0)
    assert state.read("replay", streams.ANSWER_SCHEMA).count() == len(rows)


def test_order_history_of_one_user_equals_its_share_of_all(spark):
    root = data_dir("sf0.01")
    everyone = jobs.user_order_history(spark, root).where("user_id = 7")
    one = jobs.user_order_history(spark, root, user_id=7)
    assert canon(one.collect()) == canon(everyone.collect()) and one.count() == 10
    assert jobs.user_order_history(spark, root, user_id=-1).count() == 0
