"""Periodic runs against a comparison of all word pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from basketlane.llm import periodic_runs as runs


def brute_force(words):
    """Every maximal stretch that repeats with some period, with its least period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng, alphabet, least):
    words = []
    while len(words) < least:
        piece = [f"w{rng.randrange(alphabet)}" for _ in range(rng.randint(1, 30))]
        words += piece * rng.choice([1, 1, 2, 3, 4, 7]) + piece[: rng.randint(0, len(piece))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    texts = [repetitive_text(rng, rng.choice([1, 2, 3, 5, 50]), rng.choice([5, 40, 200, 600])) for _ in range(250)]
    texts += [["same"] * 23, ["same"] * 24, [f"w{i % 400}" for i in range(1300)], [f"w{i % 400}" for i in range(1199)]]
    got = runs.find_runs(pa.array([" ".join(t) for t in texts])).to_pylist()
    assert sum(len(g["runs"]) for g in got) > 150
    for words, g in zip(texts, got, strict=True):
        want = brute_force(words)
        assert sorted((r["start"], r["length"], r["period"]) for r in g["runs"]) == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert g["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_and_summary(spark):
    long = "x " * 30_000 + "y"
    rows = [(1, None, "a"), (1, "", "b"), (None, " \t\n", "c"), (2, "one\ttwo  three", "d"), (3, long, "e"), (3, long, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.periodic_runs(docs)
    got = sorted(found.collect(), key=lambda r: (r["doc_id"] or 0, r["collapsed"]))
    assert [(r["doc_id"], len(r["runs"]), r["collapsed"]) for r in got] == [
        (None, 0, ""), (1, 0, ""), (1, 0, ""), (2, 0, "one two three"), (3, 1, "x y"), (3, 1, "x y"),
    ]
    summary = found.where("doc_id = 3").select(*runs.run_summary(F.col("runs"), F.col("collapsed"))).first()
    assert tuple(summary)[:5] == (1, 0, 30_000, 1, 30_000_000)
    assert runs.periodic_runs(docs.limit(0)).count() == 0
