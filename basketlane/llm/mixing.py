"""Mixing document sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the output over its share of the input.
Each document is repeated a Poisson number of times with that mean: the distribution is inverted at
a uniform number made from the seed and the document's id, so a rerun gives the same mix and no
document needs to know of any other. Rates above ``LARGEST_STEP`` are sums of several draws. The
copies are then dealt out and sorted by a second hash, which shuffles all sources together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import sized, stored

TEMPERATURE = 0.5
LARGEST_STEP = 16.0


def uniform(*parts: str | int | Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    named = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.shiftrightunsigned(F.xxhash64(*named), 11) * F.lit(2.0**-53)


def cumulated(rate: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... events, as far as doubles tell them from 1."""
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def one_more(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    most = F.ceil(rate + 12 * F.sqrt(rate) + 16).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), first, one_more, lambda s: s["sums"])


def repetition_rates(docs: DataFrame, source_col: str, weights: Mapping[str, float] | None, size: float) -> DataFrame:
    """(of, steps, sums): for each source, the number of draws and the cumulated probabilities of one.

    Weights are relative. Without them a source weighs its document count to the power
    ``TEMPERATURE``, which lifts small sources; sources that ``weights`` doesn't name weigh nothing.
    """
    counts = stored(docs.groupBy(F.col(source_col).alias("of")).agg(F.count(F.lit(1)).alias("n")))
    if weights is None:
        weight = F.pow("n", F.lit(TEMPERATURE))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None)
        weight = F.coalesce(given[F.col("of")] if weights else given, F.lit(0.0))
    weighted = counts.withColumn("weight", weight.cast("double"))
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    mean = F.coalesce(size * F.col("all_n") * F.try_divide(F.col("weight"), F.col("all_weight")) / F.col("n"), F.lit(0.0))
    steps = F.greatest(F.ceil(mean / LARGEST_STEP), F.lit(1)).cast("int")
    rates = weighted.join(F.broadcast(total)).select("of", steps.alias("steps"), (mean / steps).alias("rate"))
    return rates.select("of", "steps", cumulated(F.col("rate")).alias("sums"))


def mixed(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    size: float = 1.0,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """The documents repeated to the target weights, in random order, with ``mix_copy`` from 1.

    ``size`` is the expected number of output rows per input row. All input columns are kept as they
    are (a column named ``mix_copy`` is replaced). Rows with the same id get the same count. Rows
    without a source form a source of their own; a null id draws like any other value.
    """
    rate = sized(stored(repetition_rates(docs, source_col, weights, size)), 100_000)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "mix_copy")).alias("row")
    keyed = docs.select(row, F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    draw = lambda total, step: total + F.size(F.filter("sums", lambda p: p <= uniform(seed, F.col("id"), step)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("steps")), F.lit(0), draw)
    place = F.xxhash64(F.lit(seed + 1), "id", "mix_copy")
    return (
        keyed.join(rate, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("times", times)
        .where("times > 0")
        .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("mix_copy"))
        .withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", "mix_copy")
    )
