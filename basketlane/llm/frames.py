"""Join and graph helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.session import shared_dir

BROADCAST_ROWS = 1_000_000
CHOICE_PARTS = 64
BATCH_BYTES = "2m"


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps don't repeat the work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, after limiting what the session hands to a Python worker at once to ``BATCH_BYTES``.

    Whole texts are large: by default a batch may have 64 MB, which both sides hold several times over.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of few, narrow columns, marked for broadcast only if it has at most ``rows`` rows.

    A larger one is joined by a shuffle, whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def chosen_per_class(rows: DataFrame, per_class: int) -> DataFrame:
    """Of rows (id, class), the ``per_class`` with the least id hashes of each class.

    Parts of a class are cut first, so that no task sorts a whole class.
    """
    order = [F.xxhash64("id"), F.col("id")]
    part = F.pmod(F.hash("id"), F.lit(CHOICE_PARTS))
    first = F.row_number().over(Window.partitionBy("class", part).orderBy(*order))
    rows = rows.select("id", "class").withColumn("n", first).where(F.col("n") <= per_class)
    again = F.row_number().over(Window.partitionBy("class").orderBy(*order))
    return rows.withColumn("n", again).where(F.col("n") <= per_class).drop("n")


def connected(edges: DataFrame) -> DataFrame:
    """(id, label) for each id in the edges (a, b): the smallest id that can be reached from it.

    Each round an id takes the smallest label next to it and then that label's own label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    near = stored(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = near.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    total = None
    while True:
        labels = stored(labels)
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        best = (
            near.join(labels, near["b"] == labels["id"])
            .select(F.col("a").alias("id"), "label")
            .union(labels)
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        to = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = best.join(to, "label").select("id", F.least("label", "next").alias("label"))
