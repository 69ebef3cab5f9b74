"""The event intake and the feed parser against plain-Python renditions of their rules."""

from __future__ import annotations

import json
import re
from datetime import datetime

import duckdb

from basketlane import jobs
from basketlane.operators import intake
from basketlane.tables import RAW_SCHEMAS
from conftest import data_dir

TS = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(\.\d{3}|\.\d{6})?)?)?(?:[+-](\d{2}):(\d{2}))?)?$")
NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
TYPES = ["page_view", "add_to_cart", "purchase"]


def ts_ok(s) -> bool:
    if not isinstance(s, str):
        return False
    m = TS.match(s.replace("Z", "+00:00"))
    if not m:
        return False
    if m.group(6) and (int(m.group(6)) > 23 or int(m.group(7)) > 59):
        return False
    try:
        datetime.strptime(f"{m.group(1)} {m.group(2) or '00'}:{m.group(3) or '00'}:{m.group(4) or '00'}", "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def int_like(v) -> bool:
    return isinstance(v, (bool, int, float)) or (isinstance(v, str) and re.match(r"^\s*[+-]?\d+\s*$", v) is not None)


def element_errors(e) -> list[str]:
    if not isinstance(e, dict):
        return [f"Missing required field: {k}" for k in ("user_id", "event_type", "event_timestamp")]
    errs = [f"Missing required field: {k}" for k in ("user_id", "event_type", "event_timestamp") if k not in e]
    if "event_type" in e and e["event_type"] not in TYPES:
        errs.append("Invalid event_type. Must be one of ['page_view', 'add_to_cart', 'purchase']")
    if "event_timestamp" in e and not ts_ok(e["event_timestamp"]):
        errs.append("Invalid timestamp format. Must be ISO8601")
    if "user_id" in e and not int_like(e["user_id"]):
        errs.append("user_id must be an integer")
    if e.get("product_id") is not None and not int_like(e["product_id"]):
        errs.append("product_id must be an integer")
    return errs


def test_bodies_and_payloads_match_python_rules(spark):
    root = data_dir("sf0.01")
    rows = duckdb.sql(f"SELECT DISTINCT batch_id, body FROM read_parquet('{root}/event_batches.parquet')").fetchall()
    want_bodies, want_elems = {}, {}
    for batch_id, body in rows:
        try:
            v = json.loads(body)
        except ValueError:
            v = None
        if isinstance(v, list) and v:
            want_bodies[batch_id] = (True, len(v), None)
            for i, e in enumerate(v):
                want_elems[(batch_id, i)] = element_errors(e)
        elif isinstance(v, list):
            want_bodies[batch_id] = (False, 0, intake.EMPTY_ERROR)
        else:
            want_bodies[batch_id] = (False, None, intake.BODY_ERROR)
    got_bodies = {r[0]: tuple(r[1:]) for r in jobs.event_batch_bodies(spark, root).collect()}
    got_elems = {(r[0], r[1]): list(r[3]) for r in jobs.validate_event_payloads(spark, root).collect()}
    assert got_bodies == want_bodies
    assert got_elems == want_elems


def _batches(spark, bodies):
    rows = [(i + 1, datetime(2024, 1, 1, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["event_batches"])


def test_intake_answers(spark):
    # made-up posted bodies
    ok = '{"user_id": 1, "event_type": "page_view", "event_timestamp": "2024-01-01T10:00:00"}'
    bad = '{"user_id": 1, "event_type": "click", "event_timestamp": "2024-01-01T10:00:00"}'
    unknown = '{"user_id": 99, "event_type": "page_view", "event_timestamp": "2024-01-01T10:00:00"}'
    bodies = ["[]", "{}", "[" + ok + "]", "[" + ok + "," + bad + "]", "[" + bad + "]", "[" + unknown + "]", "[1, 2"]
    users = spark.createDataFrame([(1,)], "user_id bigint")
    products = spark.createDataFrame([(1,)], "product_id bigint")
    got = {r[0]: tuple(r[1:]) for r in intake.event_batch_ingest(_batches(spark, bodies), users, products).collect()}
    assert got == {
        1: (400, 0, None, intake.EMPTY_ERROR),
        2: (400, 0, None, intake.BODY_ERROR),
        3: (201, 1, 0, None),
        4: (207, 1, 1, None),
        5: (207, 0, 1, None),
        6: (500, 0, None, intake.DATABASE_ERROR),
        7: (400, 0, None, intake.BODY_ERROR),
    }
    stored = spark.createDataFrame([(10,)], "event_id bigint")
    rows = intake.ingested_event_rows(_batches(spark, bodies), users, products, stored).orderBy("event_id").collect()
    assert [(r["event_id"], r["batch_id"], r["index"]) for r in rows] == [(11, 3, 0), (12, 4, 0)]
