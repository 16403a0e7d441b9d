"""The fact table and the rollup table: day-partitioned Parquet.

Days are replaced with dynamic partition overwrite: a write replaces exactly
the day folders present in the new rows and leaves every other day as it was;
empty input replaces nothing.  Facts are written in ranges of day, event type
and user: a day's files do not overlap in them, which keeps Parquet statistics
selective, and their number follows the data and not the input's splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_COLUMNS, FACT_SCHEMA, ROLLUP_COLUMNS, ROLLUP_SCHEMA

FACT_SORT = ["event_date", "event_type", "user_id"]


def _day_writer(df: DataFrame, mode: str):
    w = df.write.mode(mode).partitionBy("event_date")
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    return w


def in_fact_ranges(rows: DataFrame, ranges: int = 0) -> DataFrame:
    """Rows in ranges of day, event type and user; a hash of the row splits a user or a day too large for one task.

    With fewer than two ``ranges``, Spark chooses their number by the size of the rows.
    """
    number = [ranges] if ranges > 1 else []
    return rows.repartitionByRange(*number, *FACT_SORT, F.xxhash64(*rows.columns))


def write_facts(facts: DataFrame, path: str, mode: str = "overwrite", in_ranges: bool = False) -> None:
    """Write facts; with mode "overwrite" only the days present in ``facts`` are replaced.

    ``in_ranges`` says that the rows come from ``in_fact_ranges`` already.
    """
    facts = facts.select(*FACT_COLUMNS)
    ordered = (facts if in_ranges else in_fact_ranges(facts)).sortWithinPartitions(*FACT_SORT)
    _day_writer(ordered, mode).parquet(path)


def replace_days(rows: DataFrame, path: str) -> None:
    """Idempotently replace the days present in ``rows``; other days stay untouched."""
    write_facts(rows, path, mode="overwrite")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with its declared types."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def _rollup_by_day(rollup: DataFrame) -> DataFrame:
    # Gathers each day into few files, and splits a day with very many categories.
    return rollup.select(*ROLLUP_COLUMNS).hint("rebalance", F.col("event_date")).sortWithinPartitions("event_date", "category")


def write_rollup(rollup: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rollup rows by day: "overwrite" replaces their days, "append" adds partial rows."""
    _day_writer(_rollup_by_day(rollup), mode).parquet(path)


def replace_rollup(rollup: DataFrame, path: str) -> None:
    """Replace the whole rollup table with ``rollup`` (no old day survives)."""
    _rollup_by_day(rollup).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "event_date"
    ).parquet(path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Rollup rows (possibly partial) with the declared types."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*ROLLUP_COLUMNS)
