"""Reads the raw shop tables with their declared schemas.

Every reader takes the folder that holds ``<name>.parquet`` and returns a lazy DataFrame, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlane.tables import RAW_SCHEMAS


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads raw table ``name`` from ``root`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
