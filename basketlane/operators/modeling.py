"""Behaviour models: purchase propensity and product recommendations, trained with Spark MLlib.

Both are distributed end to end: features are per-user aggregates over accepted events and
orders, the propensity model is a logistic regression fitted by MLlib's distributed optimiser,
and recommendations come from implicit-feedback ALS, which factorises the user x product
interaction matrix in blocks instead of pairing products within users.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.functions.numbering import number_rows
from basketlane.operators.best_matches import best_matches
from basketlane.session import shared_dir

FEATURES = [
    "views_7d", "carts_7d", "purchases_7d", "views_30d", "carts_30d", "purchases_30d",
    "days_since_last_event", "paid_orders", "paid_revenue", "account_age_days",
]
# Weight of each interaction in the implicit-feedback matrix.
INTERACTION_WEIGHTS = {"page_view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
PAID_LINE_WEIGHT = 5.0


def _features(users: DataFrame, events: DataFrame, orders: DataFrame, at) -> DataFrame:
    """Per accepted user: behaviour before ``at`` (a timestamp Column or literal)."""
    ev = events.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") < at))
    age = F.datediff(F.to_date(at), F.to_date("event_timestamp"))

    def n(t: str, days: int) -> F.Column:
        return F.count_if((F.col("event_type") == t) & (age < days))

    per_user = ev.groupBy("user_id").agg(
        n("page_view", 7).alias("views_7d"), n("add_to_cart", 7).alias("carts_7d"), n("purchase", 7).alias("purchases_7d"),
        n("page_view", 30).alias("views_30d"), n("add_to_cart", 30).alias("carts_30d"), n("purchase", 30).alias("purchases_30d"),
        F.min(age).alias("days_since_last_event"),
    )
    paid = orders.where((F.col("status") == "paid") & (F.col("order_date") < at)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("total_amount").cast("double").alias("paid_revenue")
    )
    base = users.where(F.col("signup_date") < at).select(
        "user_id", F.datediff(F.to_date(at), F.to_date("signup_date")).alias("account_age_days")
    )
    out = base.join(per_user, "user_id", "left").join(paid, "user_id", "left")
    return out.fillna({c: 0 for c in FEATURES if c != "days_since_last_event"}).fillna({"days_since_last_event": 9999})


def _label(events: DataFrame, start, days: int) -> DataFrame:
    window = (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < start + F.make_dt_interval(F.lit(days)))
    return events.where(window & (F.col("event_type") == "purchase")).select("user_id").distinct().withColumn("label", F.lit(1.0))


def propensity_model(users: DataFrame, events: DataFrame, orders: DataFrame, horizon_days: int = 7):
    """Fits the model on the snapshot ``horizon_days`` before the latest event, labelled by
    purchases in the following ``horizon_days``. Returns (fitted pipeline, training frame)."""
    latest = events.select(F.max("event_timestamp")).first()[0]
    snapshot = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(horizon_days))
    train = _features(users, events, orders, snapshot).join(_label(events, snapshot, horizon_days), "user_id", "left")
    # stored, as the scaler and the regression each read it
    shared_dir(users.sparkSession)
    train = train.fillna({"label": 0.0}).checkpoint()
    return propensity_pipeline().fit(train), train


def propensity_pipeline() -> Pipeline:
    """Feature vector, scaling and logistic regression, unfitted."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def purchase_propensity(users: DataFrame, events: DataFrame, orders: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per accepted user: the modelled chance of a purchase event in the next ``horizon_days``,
    from behaviour up to the latest event. The few columns needed are stored once, for all the steps that read them."""
    shared_dir(users.sparkSession)
    users = users.select("user_id", "signup_date").checkpoint()
    events = events.select("user_id", "event_type", "event_timestamp").checkpoint()
    orders = orders.where("status = 'paid'").select("user_id", "order_date", "status", "total_amount").checkpoint()
    model, _ = propensity_model(users, events, orders, horizon_days)
    latest = events.select(F.max("event_timestamp")).first()[0]
    now = F.lit(latest).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))
    scored = model.transform(_features(users, events, orders, now))
    return scored.select("user_id", vector_to_array("probability")[1].alias("purchase_propensity"), *FEATURES)


def _dense_ids(values: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` numbered 1..n (ALS needs integer ids)."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return number_rows(distinct, [column], "__ix").select(column, F.col("__ix").cast("int").alias(f"{column}_ix"))


def interactions(events: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Implicit feedback per (user, product): weighted views, carts, purchases and paid lines, and whether
    the user ``bought`` the product (a purchase event or a line of a paid order)."""
    weight = F.coalesce(*[F.when(F.col("event_type") == t, F.lit(w)) for t, w in INTERACTION_WEIGHTS.items()], F.lit(0.0))
    ev = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id", weight.alias("w"), (F.col("event_type") == "purchase").alias("b")
    )
    paid = orders.where((F.col("status") == "paid") & F.col("user_id").isNotNull()).select("order_id", "user_id")
    lines = items.join(paid, "order_id").select(
        "user_id", "product_id", (F.col("quantity") * PAID_LINE_WEIGHT).cast("double").alias("w"), F.lit(True).alias("b")
    )
    return ev.unionByName(lines).groupBy("user_id", "product_id").agg(F.sum("w").alias("strength"), F.max("b").alias("bought"))


def product_recommendations(
    events: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 5, rank: int = 16
) -> DataFrame:
    """Per user with interactions: the ``k`` accepted products ALS scores highest, excluding
    products the user already bought (a purchase event or a paid order line).

    The tables are read once, into the stored interactions. ``best_matches`` finds the best products.
    """
    shared_dir(events.sparkSession)
    strength = interactions(events, items, orders).join(products.select("product_id"), "product_id", "left_semi").checkpoint()
    uix, pix = _dense_ids(strength, "user_id"), _dense_ids(strength, "product_id")
    ratings = strength.join(uix, "user_id").join(pix, "product_id").select("user_id_ix", "product_id_ix", "strength", "bought").checkpoint()
    als = ALS(
        userCol="user_id_ix", itemCol="product_id_ix", ratingCol="strength", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7, checkpointInterval=5,
    )
    model = als.fit(ratings)
    bought = ratings.where("bought").select(F.col("user_id_ix").alias("user"), F.col("product_id_ix").alias("product"))
    top = best_matches(model.userFactors, model.itemFactors, bought, k)
    named = top.join(uix, F.col("user") == F.col("user_id_ix")).join(pix, F.col("product") == F.col("product_id_ix"))
    return named.select("user_id", "rank", "product_id", "score")
