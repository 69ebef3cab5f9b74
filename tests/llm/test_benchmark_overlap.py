"""Benchmark passages in documents against a look-up of every window, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from basketlane.llm import benchmark_overlap, jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    """Per document: its number of words, the places that windows cover, and the items found."""
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add("" if item is None else str(item))
    out = []
    for _, text in docs:
        w, covered, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    covered |= set(range(k, k + n))
                    found |= own
        out.append((len(w), sorted(covered), sorted(found)))
    return out


@pytest.mark.parametrize("block", [10**6, 40])
def test_overlap_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_WINDOWS", block)
    rng = random.Random(6)
    text = lambda n, k=12: " ".join(f"w{rng.randrange(k)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([25, 14, 10, 9, 3, 12, 12, 2])]
    items += [(3, "Three, WORDS; äö"), (None, "no id here"), (20, None), (21, " .. "), (10, items[0][1])]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    for i in range(60, 120):
        own = (rng.choice(items)[1] or "").split()
        a = rng.randint(0, len(own))
        docs.append((i, f"{text(20)} {'-'.join(own[a : a + rng.randint(3, 20)]).upper()}! {text(9)}"))
    docs += [(7, None), (7, ""), (None, "three words ÄÖ three words äö"), (8, docs[70][1]), (8, docs[70][1])]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, items string")
    b = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, window string")
    got = benchmark_overlap.benchmark_overlap(d, b).collect()
    of = lambda r: (r["n_words"], [i for h in r["hits"] for i in range(h["start"], h["stop"])], r["items"])
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = [(doc, w) for (doc, _), w in zip(docs, brute_force(docs, items), strict=True)]
    assert sorted(((r["doc_id"], of(r)) for r in got), key=key) == sorted(want, key=key)
    assert sum(bool(w[1][1]) for w in want) > 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap.benchmark_overlap(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), items).count() == 0


def test_leaks_count_words_and_items(spark, scratch_dir):
    spark.createDataFrame([(1, "a b c a b x"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(10, "A b"), (9, "a, b")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in jobs.benchmark_leaks(spark, scratch_dir).collect()}
    assert (rows[1]["n_words"], rows[1]["n_hit"], rows[1]["n_items"], rows[1]["contaminated"]) == (6, 4, 2, True)
    assert (rows[2]["n_words"], rows[2]["n_hit"], rows[2]["contaminated"]) == (0, 0, False)
