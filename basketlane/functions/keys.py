"""First-holder logic for keys that must be unique in load order.

A row repeats a key when some row with a smaller ``load_seq`` holds the same non-null value.
The smallest ``load_seq`` per key is a map-side-combined aggregate, so a hot key costs one row
per task before the shuffle. Rows are then matched on the pair (key, load_seq): that pair is
unique, so a hot key's rows hash to many partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_holders(df: DataFrame, key: str, seq: str = "load_seq") -> DataFrame:
    """One row per non-null ``key`` value with the smallest ``seq`` holding it (``first_seq``)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(seq).alias("first_seq"))


def _pair(df: DataFrame, key: str, seq: str, tag: str) -> DataFrame:
    firsts = first_holders(df, key, seq)
    return firsts.select(
        F.col(key).alias(f"__{tag}_k"), F.col("first_seq").alias(f"__{tag}_s"), F.lit(True).alias(f"__{tag}_hit")
    )


def flag_repeats(df: DataFrame, key: str, flag: str, seq: str = "load_seq") -> DataFrame:
    """Adds boolean ``flag``: true when an earlier row holds the row's non-null ``key``."""
    tag = flag.strip("_")
    firsts = _pair(df, key, seq, tag)
    joined = df.join(
        firsts, (F.col(key) == F.col(f"__{tag}_k")) & (F.col(seq) == F.col(f"__{tag}_s")), "left"
    )
    return joined.withColumn(flag, F.col(key).isNotNull() & F.col(f"__{tag}_hit").isNull()).drop(
        f"__{tag}_k", f"__{tag}_s", f"__{tag}_hit"
    )


def held_again(df: DataFrame, key: str, seq: str = "load_seq") -> DataFrame:
    """The non-null keys that rows at different places in load order hold, with the first place (``first_seq``)."""
    places = F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"), F.count_if(F.col(seq).isNull()).alias("unplaced")
    held = df.where(F.col(key).isNotNull()).groupBy(key).agg(*places)
    return held.where("unplaced > 0 or first_seq <> last_seq").select(key, "first_seq")


def flag_held_again(df: DataFrame, again: DataFrame, key: str, flag: str, seq: str = "load_seq") -> DataFrame:
    """Adds the same ``flag`` as ``flag_repeats``, from the keys listed by ``held_again``.

    Repeated keys are few as a rule. Where Spark knows that, as for a stored list, ``df`` isn't shuffled.
    """
    listed = again.select(F.col(key).alias("__again_k"), F.col("first_seq").alias("__again_s"), F.lit(True).alias("__again"))
    first = F.coalesce(F.col(seq) == F.col("__again_s"), F.lit(False))
    joined = df.join(listed, F.col(key) == F.col("__again_k"), "left")
    return joined.withColumn(flag, F.col("__again").isNotNull() & ~first).drop("__again_k", "__again_s", "__again")


def keep_first_holders(df: DataFrame, all_rows: DataFrame, key: str, seq: str = "load_seq") -> DataFrame:
    """Keeps the rows of ``df`` that hold their ``key`` first among ``all_rows``.

    ``df`` is usually ``all_rows`` after cheap row filters, so those filters run before the
    shuffle. A null key repeats nothing, so its rows stay.
    """
    tag = f"keep_{key}"
    firsts = _pair(all_rows, key, seq, tag)
    joined = df.join(firsts, (F.col(key) == F.col(f"__{tag}_k")) & (F.col(seq) == F.col(f"__{tag}_s")), "left")
    return joined.where(F.col(key).isNull() | F.col(f"__{tag}_hit")).drop(f"__{tag}_k", f"__{tag}_s", f"__{tag}_hit")


def repeated_keys(df: DataFrame, key: str, seq: str = "load_seq") -> DataFrame:
    """Rows whose ``key`` was held earlier, with ``first_seq``, the smallest ``seq`` holding it.

    Repeats are found with the skew-free pair join first; only those rows are then joined to
    their key's first holder, a join that adaptive skew handling splits when one key is hot.
    """
    flagged = flag_repeats(df, key, "__repeat", seq).where("__repeat").drop("__repeat")
    firsts = first_holders(df, key, seq).withColumnRenamed(key, "__rk")
    return flagged.join(firsts, F.col(key) == F.col("__rk"), "inner").drop("__rk")
