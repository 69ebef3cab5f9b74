"""One key holding a third of all rows: results stay exact, and repeat detection partitions on
the (key, load_seq) pair rather than on the key. Broadcast joins are switched off here so that
the shuffle joins used at scale are the ones tested."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from basketlane.functions import keys
from basketlane.operators import behaviour, orders
from basketlane.operators import validation as V
from basketlane.tables import RAW_SCHEMAS


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _events(n: int, seed: int = 3):
    """Made-up events: event id 42 and user 7 / product 3 hold a third of the rows each."""
    rnd = random.Random(seed)
    start = datetime(2024, 1, 1)
    rows = []
    seqs = list(range(1, n + 1))
    rnd.shuffle(seqs)
    for i, seq in enumerate(seqs):
        hot = i % 3 == 0
        eid = 42 if hot else 1000 + i
        user = 7 if hot else rnd.randint(1, 50)
        product = 3 if hot else rnd.randint(1, 20)
        etype = rnd.choice(["page_view", "add_to_cart", "purchase", "click"])
        ts = (start + timedelta(minutes=rnd.randint(0, 60 * 24 * 90))).strftime("%Y-%m-%dT%H:%M:%S")
        rows.append((eid, user, etype, product, ts, "events_20240101_00.csv", seq))
    return rows


def test_repeated_hot_event_id_is_exact(spark, no_broadcast):
    rows = _events(3000)
    df = spark.createDataFrame(rows, RAW_SCHEMAS["user_events"]).repartition(8)
    got = {r["load_seq"]: r["validation_errors"] for r in V.validate_events(df).collect()}
    first: dict = {}
    for r in sorted(rows, key=lambda r: r[6]):
        first.setdefault(r[0], r[6])
    want = {}
    for eid, _, etype, _, _, _, seq in rows:
        msgs = []
        if first[eid] != seq:
            msgs.append("Duplicate event_id")
        if etype not in ("page_view", "add_to_cart", "purchase"):
            msgs.append("Invalid event_type (must be one of ['page_view', 'add_to_cart', 'purchase'])")
        want[seq] = "; ".join(msgs) or None
    assert got == want
    plan = V.validate_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [event_id" in plan and "load_seq" in plan.split("SortMergeJoin [event_id")[1].split("]")[0]


def test_hot_pair_cart_abandonment_is_exact(spark, no_broadcast):
    rows = _events(2400, seed=5)
    df = spark.createDataFrame(rows, RAW_SCHEMAS["user_events"])
    clean = V.clean_events(df)
    got = {r["product_id"]: (r["carts"], r["abandoned"]) for r in behaviour.cart_abandonment(clean).collect()}
    kept = [(r["user_id"], r["product_id"], r["event_type"], r["event_timestamp"]) for r in clean.collect()]
    buys: dict = {}
    for u, p, t, ts in kept:
        if t == "purchase":
            buys.setdefault((u, p), []).append(ts)
    want: dict = {}
    for u, p, t, ts in kept:
        if t == "add_to_cart":
            c, a = want.get(p, (0, 0))
            closed = any(ts <= b <= ts + timedelta(days=7) for b in buys.get((u, p), []))
            want[p] = (c + 1, a + (0 if closed else 1))
    assert got == want


def test_hot_user_keeps_exactly_ten_latest_orders(spark, no_broadcast):
    rnd = random.Random(9)
    rows = []
    for i in range(1, 1501):
        user = 7 if i % 3 == 0 else rnd.randint(1, 100)
        day = datetime(2024, 1, 1) + timedelta(hours=rnd.randint(0, 5000))
        rows.append((i, user, day, "paid", None))
    ords = spark.createDataFrame(rows, "order_id bigint, user_id bigint, order_date timestamp_ntz, status string, total_amount decimal(10,2)")
    got = sorted(r["order_id"] for r in orders.latest_orders(ords).where("user_id = 7").collect())
    want = sorted(r[0] for r in sorted((r for r in rows if r[1] == 7), key=lambda r: (r[2], r[0]), reverse=True)[:10])
    assert got == want


def test_sessions_of_a_hot_user_and_at_the_exact_gap(spark, no_broadcast):
    at = lambda *minutes: [(7, datetime(2024, 1, 1, 23, 40) + timedelta(minutes=m)) for m in minutes]
    rows = at(0, 30, 60, 91, 91, 200)  # the pause of 31 minutes opens a visit, those of 30 don't
    events = spark.createDataFrame([(i, u, "page_view", i % 2 or None, t) for i, (u, t) in enumerate(rows)], "event_id long, user_id long, event_type string, product_id long, event_timestamp timestamp_ntz")
    got = sorted((r.events, r.products, r.session_end - r.session_start) for r in behaviour.user_sessions(events).collect())
    assert got == [(1, 1, timedelta(0)), (2, 1, timedelta(0)), (3, 1, timedelta(hours=1))]


def test_status_history_is_the_same_for_any_block_size(spark, no_broadcast):
    rnd = random.Random(4)
    rows = [(7 if i % 3 else i, rnd.choice(["paid", "pending"]), None, f"f{i // 50}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "order_id long, status string, total_amount decimal(10,2), src_file string, load_seq long")
    whole, split = (sorted(orders.order_status_history(df, block).collect()) for block in (10_000, 7))
    assert whole == split
    hot = [r[1] for r in rows if r[0] == 7]
    changes = [s for s, before in zip(hot, [None, *hot], strict=False) if s != before]
    assert [r.status for r in whole if r.order_id == 7] == changes
    assert [r.version for r in whole if r.is_current and r.order_id == 7] == [len(changes)]


def test_listed_keys_flag_the_same_repeats(spark):
    rows = [("a", 1), ("a", 2), ("a", None), ("b", 3), ("b", 3), ("c", None), (None, 4), (None, 5), ("d", 6)]
    df = spark.createDataFrame(rows, "k string, load_seq long")
    listed = keys.flag_held_again(df, keys.held_again(df, "k"), "k", "again")
    assert sorted(map(str, listed.collect())) == sorted(map(str, keys.flag_repeats(df, "k", "again").collect()))
    assert listed.where("again").count() == 3
