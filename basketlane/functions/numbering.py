"""Gap-free numbering of rows in a global order, without funnelling rows through one task.

The rows are range-partitioned and sorted on the order, and the layout is frozen with a
reliable checkpoint. Each partition's row count (one row per partition) gives its offset; a
row's number is its partition's offset plus its position within the partition. Only the
per-partition counts, bounded by the number of partitions, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlane.session import shared_dir


def number_rows(df: DataFrame, order: list[str | Column], name: str, start: Column | int = 0) -> DataFrame:
    """Adds ``name`` = start + 1, start + 2, ... following ``order``, which must be a total order."""
    shared_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, base.cast("long") + F.col("__off") + F.col("__pos") + F.lit(1))
        .drop("__part", "__pos", "__off")
    )
