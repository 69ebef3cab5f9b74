"""Micro-batch state kept as Parquet datasets partitioned by batch id.

A stream's state and outputs live in ``<folder>/<dataset>/batch=<id>/``. A micro-batch writes
its partitions with dynamic overwrite and reads state only from partitions with a smaller id.
Together with the stream checkpoint this makes every output exactly-once: a batch replayed
after a failure rewrites its own partitions from the same inputs and the same earlier state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


class BatchState:
    """Datasets of a stream partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Writes ``df`` as batch ``batch_id`` of dataset ``name``, replacing an earlier attempt."""
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path(name))
        )

    def batches(self, name: str) -> list[int]:
        """The ids of the batches that have rows in dataset ``name``."""
        p = self._path(self.path(name))
        found = [st.getPath().getName() for st in self._fs.listStatus(p)] if self._fs.exists(p) else []
        return sorted(int(n.removeprefix(f"{BATCH}=")) for n in found if n.startswith(f"{BATCH}="))

    def read(self, name: str, schema: str, before: int | None = None, besides: int | None = None) -> DataFrame:
        """Dataset ``name`` (all batches, those before ``before``, or those besides one), without the batch column."""
        p = self._path(self.path(name))
        if not self._fs.exists(p):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(f"{schema}, {BATCH} bigint").parquet(self.path(name))
        if before is not None:
            df = df.where(F.col(BATCH) < before)
        if besides is not None:
            df = df.where(F.col(BATCH) != besides)
        return df.drop(BATCH)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Runs ``handler(batch_df, batch_id)`` over everything available now, then stops."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def file_stream(
    spark: SparkSession, folder: str, table: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """A stream of table ``table`` arriving in ``folder``: the files of the folder
    ``<folder>/<table>.parquet`` when that is a folder, else the files ``<table>*.parquet``."""
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table_path = path_cls(f"{folder.rstrip('/')}/{table}.parquet")
    fs = table_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(table_path) and fs.getFileStatus(table_path).isDirectory():
        return reader.parquet(table_path.toString())
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)
