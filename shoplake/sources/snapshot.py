"""Parquet snapshots: overwrite a folder with rows and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_snapshot(rows: DataFrame, path: str) -> int:
    """Replace the snapshot at ``path`` with ``rows``; returns the number of rows written.

    The count is observed while writing, so the rows are produced once.
    """
    seen = Observation("snapshot")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the snapshot at ``path``."""
    return spark.read.parquet(path)
