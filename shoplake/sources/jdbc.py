"""Bulk export of fact days to a relational table over JDBC.

Rows are appended with at most ``writers`` concurrent connections and
``batch_size`` rows per batch insert; other days in the target table are never
touched.  Times keep whole-second precision.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_COLUMNS


def export_day(facts: DataFrame, url: str, table: str, day: date, properties: dict[str, str] | None = None,
               writers: int = 4, batch_size: int = 100_000) -> None:
    """Append the fact rows of ``day`` to ``table`` in parallel batches."""
    rows = facts.where(F.col("event_date") == F.lit(day)).select(*FACT_COLUMNS)
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(writers))
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_day(spark: SparkSession, url: str, table: str, day: date,
             properties: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``day`` in ``table``, the filter pushed to the database."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
    return df.where(F.col("event_date") == F.lit(day)).select(*FACT_COLUMNS)
