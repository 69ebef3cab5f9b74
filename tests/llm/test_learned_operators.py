"""Learned text operators: held-out accuracy and recall on the test tables, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketlane.llm import jobs, language, neighbours, toxicity
from conftest import data_dir


def test_language_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.language_guesses(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 250
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    model = language.LanguageModel.learn(["the cat and the dog", "der hund und die katze"], ["en", "de"])
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "12 34!"), (3, "the"), (4, "é")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identified(docs, model).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[3] == "en" and got[4] in ("en", "de")
    nothing = language.learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identified(docs, nothing).collect()} == {"und"}


def test_only_real_letters_make_a_language(spark):
    model = language.LanguageModel.learn(["the cat", "der hund"], ["en", "de"])
    docs = spark.createDataFrame([(0, "½ ² Ⅷ"), (1, "½ ж")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identified(docs, model).orderBy("doc_id").collect()] == [True, False]


def test_learners_take_tables_with_clashing_columns(spark):
    rows = [(i, "good day to all" if i % 2 else "rubbishy folk you are", "en" if i % 2 else "xx", i % 2, 0, 0, 0, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, id int, label int, of int, class string")
    assert language.learn_languages(docs).languages == ["en", "xx"]
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic", "id", "label"))
    assert toxicity.scored(docs.limit(0), model).count() == 0 and toxicity.scored(docs, model).count() == 40


def test_neighbours_of_equal_score_come_by_id(spark):
    rows = [(i, [1.0, float(i + 1)]) for i in range(60)] + [(100, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 100")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(20))


def test_any_two_codewords_differ_in_several_bits():
    for n in (4, 6, 40):
        codes = language.codewords(n)
        least = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
        assert least >= 4


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    score = np.array([r.score for r in rows])
    toxic = np.array([r.toxic for r in rows])
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.94
    assert np.mean(score[toxic == 1][:, None] > score[toxic == 0][None, :]) > 0.9


def test_toxicity_of_odd_texts(spark):
    model = toxicity.ToxicityModel.learn(["good day to all"] * 8 + ["you are rubbishy folk"] * 8, [0] * 8 + [1] * 8)
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "?!"), (3, "\U0001f600" * 5000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.scored(docs, model).collect())


def test_neighbours_against_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 16)).astype(np.float32)
    x[100:140] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None, *[1.0] * 15]), (5003, [float("nan")] * 16), (5004, [1.0]), (5005, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 2000, 20))
    wide, hits = x.astype(float), 0
    for q, got in found.items():
        score = wide @ wide[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score))[:10]
        hits += len({r.vec_id for r in got} & set(best.tolist()))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in got) and [r.rank for r in got] == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(found)
    assert [r.vec_id for r in found[100]] == list(range(101, 111))


def test_fewer_candidates_than_asked_for(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(two, two).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert neighbours.nearest(two.limit(0), two).count() == 0
