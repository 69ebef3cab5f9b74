"""Rules, loads and reports on small tables written by hand, with the expected rows beside them."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlane.functions import rules as R
from basketlane.operators import behaviour, intake, modeling, quality, revenue
from basketlane.operators.validation import SPECS, accepted_raw, annotate
from basketlane.tables import RAW_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_numbers_round_once_and_timestamps_end(spark):
    text = spark.createDataFrame([("12.34499999999999",), (" 12.345 ",), ("1e2",), ("x",)], "t string")
    assert [r[0] for r in text.select(R.money(F.col("t"))).collect()] == [Decimal("12.34"), Decimal("12.35"), Decimal("100.00"), None]
    stamps = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("0000-01-01",), ("2024-01-05T10:00:00Z",)], "t string")
    assert [r[0] for r in stamps.select(R.is_timestamp(F.col("t"))).collect()] == [True, False, False, True]


def test_a_body_is_one_json_array(spark):
    bodies = ["[1]", "[1] [2]", "[1]]", "[1],[2]", "[]", "{}", ' [{"a": 1}]\n', '[1]],"x":[[2]']
    rows = spark.createDataFrame([(i, datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], "batch_id long, received_at timestamp, body string")
    accepted = {r.batch_id: r.accepted for r in intake.event_batch_bodies(rows).collect()}
    assert [i for i, ok in accepted.items() if ok and i in accepted] and {i for i, ok in accepted.items() if ok} == {0, 6}


def test_daily_mean_is_exact(spark):
    rows = [(i, 1, at("2024-01-01"), "paid", Decimal(v)) for i, v in enumerate(("1.00", "1.00", "2.00"))]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)")
    assert revenue.average_order_value_daily(orders).first().avg_order_value == 4 / 3


EVENTS = "user_id long, product_id long, event_type string, event_timestamp timestamp_ntz"


def test_carts_close_within_seven_days(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (1, 1, "add_to_cart", at("2024-01-01T10:00")), (1, 1, "purchase", at("2024-01-08T10:00")),  # just in time
        (2, 1, "add_to_cart", at("2024-01-01T10:00")), (2, 1, "purchase", at("2024-01-08T10:01")),  # a minute late
        (3, 1, "add_to_cart", at("2024-01-01T10:00")), (3, 1, "purchase", at("2024-01-01T09:00")),  # bought before
        (4, 1, "add_to_cart", at("2024-01-01T10:00")), (4, 1, "purchase", at("2024-01-01T10:00")),
        (5, 1, "add_to_cart", at("2024-01-01T10:00")), (5, 1, "purchase", at("2024-01-04T00:00")),
        (None, 1, "add_to_cart", at("2024-01-01T10:00")), (None, 1, "purchase", at("2024-01-01T11:00")),
    ]
    row = behaviour.cart_abandonment(spark.createDataFrame(rows, EVENTS)).first()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (row.carts, row.abandoned, row.abandonment_rate) == (6, 3, Decimal("50.00"))


def test_ordered_funnel_needs_the_order(spark):
    steps = {
        1: [("page_view", 1), ("add_to_cart", 2), ("purchase", 3)],
        2: [("add_to_cart", 1), ("page_view", 2), ("purchase", 3)],
        3: [("page_view", 1), ("purchase", 2), ("add_to_cart", 3)],
        4: [("add_to_cart", 1), ("page_view", 2), ("purchase", 3), ("add_to_cart", 30)],
        5: [("page_view", 1), ("add_to_cart", 30), ("purchase", 40)],
        6: [("add_to_cart", 1), ("purchase", 2)],
    }
    rows = [(u, 1, kind, at(f"2024-01-{1 + h // 24:02}T{h % 24:02}:00")) for u, s in steps.items() for kind, h in s]
    got = {r.stage: r.users for r in behaviour.ordered_user_funnel(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {"page_view": 5, "add_to_cart": 4, "purchase": 2}


def test_many_purchases_leave_room_for_recommendations(spark):
    made = [(u, p, "page_view", at("2024-01-01")) for u in range(1, 30) for p in range(1, 61) if (u + p) % 3]
    made += [(1, p, "purchase", at("2024-01-02")) for p in range(1, 41)]
    made += [(2, 50, "page_view", at("2024-01-02"))] * 10  # looked at often, never bought
    items = spark.createDataFrame([], "order_id long, product_id long, quantity int")
    orders = spark.createDataFrame([], "order_id long, user_id long, status string")
    products = spark.range(1, 61).select(F.col("id").alias("product_id"))
    recs = modeling.product_recommendations(spark.createDataFrame(made, EVENTS), items, orders, products).collect()
    per_user = {u: [r.product_id for r in recs if r.user_id == u] for u in range(1, 30)}
    assert all(len(p) == 5 for p in per_user.values())
    assert all(p > 40 for p in per_user[1])


USERS = [(1, " a@x.org ", 'Ann "A" O', "2024-01-01", "users_20240101_00.csv", 1), (2, "b.x", " B, C ", "2024-01-01", "users_20240102_00.csv", 2)]


def test_null_keys_stay_accepted(spark):
    rows = [(None, "a@x.org", "A", "2024-01-01", "f", 1), (None, "b@x.org", "B", "2024-01-01", "f", 2)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["users"])
    assert accepted_raw(raw, SPECS["users"]).count() == annotate(raw, SPECS["users"]).where("is_valid").count() == 2


FILES = {
    "users_20240101_00.csv": "email,user_id,signup_date,full_name\na@x.org,1,2024-01-01,A\n",
    "products_20240101_00.csv": "product_id,product_name,category,price\n1,P,c,2.50\n",
    "orders_20240101_00.csv": "order_id,user_id,order_date,status,total_amount\n1,1,2024-01-02,paid,{total}\n",
    "order_items_20240101_00.csv": "order_item_id,order_id,product_id,quantity,unit_price\n1,1,1,2,2.50\n",
    "events_20240101_00.csv": "event_id,user_id,event_type,product_id,event_timestamp\n1,1,purchase,1,2024-01-02\n",
}


def write_files(folder: str, total: str) -> str:
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text.replace("{total}", total))
    return folder


def test_the_gate_raises_after_all_checks(spark):
    report = spark.createDataFrame([("users_not_empty", 0, False), ("no_orphan_items", 2, False)], "check_name string, observed long, passed boolean")
    with pytest.raises(quality.QualityCheckFailed, match="users_not_empty, no_orphan_items"):
        quality.enforce(report)
