"""Edge cases of the row rules and validators on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketlane.functions import rules as R
from basketlane.operators import validation as V
from basketlane.tables import RAW_SCHEMAS


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_timestamp_rule(spark):
    good = ["2024-03-05", "2024-03-05 10:30", "2024-03-05T10:30Z", "2024-03-05T10:30:00.123", "2024-03-05T23:30:00-05:00"]
    bad = ["2024", "2024-3-5", "2024-02-30T00:00:00", "", None, "31/01/2024 10:00", "NULL", "1706745600", "2024-03-05T24:00:00",
           "2024-03-05T10:30:00+5", "2024-03-05T10:30:00.12"]
    assert all(_eval(spark, good, R.is_timestamp))
    assert not any(_eval(spark, bad, R.is_timestamp))


def test_local_timestamp_drops_offset(spark):
    got = _eval(spark, ["2024-03-05T23:30:00-05:00", "2024-03-05", "2024-03-05T10:30Z", "2024-03-05 10:30:00.123456"], R.local_timestamp)
    assert got == [
        dt.datetime(2024, 3, 5, 23, 30),
        dt.datetime(2024, 3, 5),
        dt.datetime(2024, 3, 5, 10, 30),
        dt.datetime(2024, 3, 5, 10, 30, 0, 123456),
    ]


def test_amount_rule_and_rounding(spark):
    assert _eval(spark, ["0", "0.00", " 12.50 ", "1e2", "-0"], R.is_amount) == [True] * 5
    assert _eval(spark, ["-0.01", "NaN", "abc", "", None, "12,50", "$19.99", "inf", "1e400"], R.is_amount) == [False] * 9
    assert _eval(spark, ["12.345", "1e2", "0", "99999999.995"], R.money) == [Decimal("12.35"), Decimal("100.00"), Decimal("0.00"), None]
    assert _eval(spark, ["1.5", "3.0", "0.4", "2.5"], R.whole_number) == [2, 3, 0, 3]
    assert _eval(spark, ["1.5", "0.4", "3.0"], R.is_positive_number) == [True, True, True]
    assert _eval(spark, ["0", "-1", "two", None], R.is_positive_number) == [False] * 4
    assert _eval(spark, ["99999999.995", "99999999.99", "1e30"], R.money_out_of_range) == [True, False, True]


def test_email_and_enum(spark):
    assert _eval(spark, [".@", "a@b.c", "a@b", "", None], R.is_email) == [True, True, False, False, False]
    assert _eval(spark, ["paid", "Paid", " paid", None], lambda c: R.is_one_of(c, R.ORDER_STATUSES)) == [True, False, False, False]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (2, 3), (0, 0), (5, 4)], "p long, w long")
    got = [r[0] for r in df.select(R.percent(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("12.50"), Decimal("1.01"), Decimal("66.67"), None, Decimal("125.00")]


def _orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def test_order_messages_in_order_and_first_holder_keeps_key(spark):
    # made-up rows: an invalid first holder, then a clean repeat of its id
    rows = [
        (1, 5, "2024-02-30", "Paid", "-1", "orders_20240101_00.csv", 1),
        (1, 5, "2024-01-01T10:00:00", "paid", "10.00", "orders_20240102_00.csv", 2),
        (2, None, "2024-01-01", "shipped", " 3.50 ", "orders_20240102_00.csv", 3),
    ]
    got = {r["load_seq"]: r["validation_errors"] for r in V.validate_orders(_orders(spark, rows)).collect()}
    assert got[1] == (
        "Invalid order_date timestamp; Invalid total_amount (must be non-negative); "
        "Invalid status (must be one of ['pending', 'paid', 'cancelled', 'shipped'])"
    )
    assert got[2] == "Duplicate order_id"
    assert got[3] is None
    clean = V.clean_orders(_orders(spark, rows)).collect()
    assert [(r["order_id"], r["total_amount"]) for r in clean] == [(2, Decimal("3.50"))]


def test_user_duplicate_email_is_exact_and_independent(spark):
    # made-up users: a repeated email in another case is not a repeat; nulls never repeat
    rows = [
        (1, "a@x.org", "A", "2024-01-01", "users_20240101_00.csv", 1),
        (2, "A@x.org", "B", "2024-01-01", "users_20240101_00.csv", 2),
        (3, "a@x.org", "C", "2024-01-01", "users_20240101_00.csv", 3),
        (1, None, "D", "bad", "users_20240101_00.csv", 4),
        (4, None, "E", "2024-01-01", "users_20240101_00.csv", 5),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["users"])
    got = {r["load_seq"]: r["validation_errors"] for r in V.validate_users(df).collect()}
    assert got == {
        1: None,
        2: None,
        3: "Duplicate email",
        4: "Duplicate user_id; Invalid email format; Invalid signup_date timestamp",
        5: "Invalid email format",
    }


def test_valid_plus_invalid_is_input_whatever_the_partitioning(spark):
    rows = [(i % 7, "x@y.z", "n", "2024-01-01", "f.csv", i) for i in range(1, 60)]
    for parts in (1, 5):
        df = spark.createDataFrame(rows, RAW_SCHEMAS["users"]).repartition(parts)
        rep = V.validate_users(df)
        assert rep.count() == 59
        assert rep.where("is_valid").count() == V.clean_users(df).count() == 1
