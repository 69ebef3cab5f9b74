"""The behaviour models: held-out ranking quality and well-formed recommendations."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketlane import jobs
from basketlane.operators import modeling
from basketlane.operators.best_matches import best_matches
from conftest import data_dir


def test_propensity_ranks_held_out_users_better_than_chance(spark):
    root = data_dir("sf0.01")
    users, events, orders = (jobs.clean(spark, root, t) for t in ["users", "user_events", "shop_orders"])
    _, train = modeling.propensity_model(users, events, orders)
    assert train.inputFiles() == []  # stored once, not derived from the raw tables by each step
    fit_part, held_out = train.randomSplit([0.7, 0.3], seed=11)
    model = modeling.propensity_pipeline().fit(fit_part)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(held_out))
    assert auc > 0.6
    scores = jobs.purchase_propensity(spark, root)
    assert scores.count() == users.count()
    assert scores.where((F.col("purchase_propensity") < 0) | (F.col("purchase_propensity") > 1)).count() == 0


def test_recommendations_are_new_known_products(spark):
    root = data_dir("sf0.01")
    recs = jobs.product_recommendations(spark, root)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d"))
    assert per_user.where((F.col("n") > 5) | (F.col("n") != F.col("d"))).count() == 0
    products = jobs.clean(spark, root, "products").select("product_id")
    assert recs.join(products, "product_id", "left_anti").count() == 0


def test_best_matches_equal_scoring_every_pair(spark):
    rng = np.random.default_rng(5)
    users, products = rng.normal(size=(60, 8)).round(3), rng.normal(size=(900, 8)).round(3)
    known = {(u, p) for u in range(60) for p in rng.integers(0, 900, 20).tolist()} | {(0, p) for p in range(897)}
    table = lambda v: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id int, features array<float>")
    pairs = spark.createDataFrame([*known], "user int, product int")
    found = {(r.user, r.rank): r.product for r in best_matches(table(users), table(products), pairs, 5).collect()}
    expected = {}
    for u, scores in enumerate(users @ products.T):
        new = [p for p in np.argsort(-scores).tolist() if (u, p) not in known]
        expected |= {(u, i): p for i, p in enumerate(new[:5], 1)}
    assert found == expected
