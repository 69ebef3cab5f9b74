"""All stages of the corpus pipeline on rows made up for the test, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmn')}{rng.choice('aeiou')}{rng.choice(['r', 'st', 'n'])}{rng.randrange(90)}" for _ in range(90))


def test_stages_on_odd_rows(spark, scratch_dir):
    texts = {i: prose(i) for i in range(20)}
    texts |= {30: texts[0], 31: texts[1] + " end", 32: texts[2].upper(), 40: None, 41: "", 42: " \t", 43: "too short"}
    texts[5] += " write to someone@example.org"
    rows = [(i, t, None if i % 3 else "en", None if i == 7 else "site", None) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = docs
        if name != "piece_encoding":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = lambda name: sorted(r.doc_id for r in kept[name].collect())
    assert ids("quality_rules") == sorted([*range(20), 3, 30, 31, 32])
    assert ids("near_dedup") == ids("personal_data") == list(range(20))
    assert "someone@example.org" not in kept["personal_data"].where("doc_id = 5").first().text
    encoded = kept["piece_encoding"].collect()
    assert encoded and all(r.restored and r.n_pieces == len(r.pieces) > 0 for r in encoded)


def test_stages_on_no_rows(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
