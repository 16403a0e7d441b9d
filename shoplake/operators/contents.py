"""Comparing the contents of two fact tables, such as a table and its backup.

Row counts miss a changed row. Each hour of each day therefore gets sums of row
hashes, which don't depend on the order of rows and in which repeats count. Only
hours whose sums differ are then compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import SECONDS_PER_DAY
from shoplake.functions.schemas import FACT_COLUMNS

COMPARED = [c for c in FACT_COLUMNS if c != "loaded_at"]


def utc_hour(ts: str = "event_ts") -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def hour_sums(rows: DataFrame, columns: list[str] = COMPARED) -> DataFrame:
    """Per event day and hour, the number of rows and two sums of their hashes."""
    # A hash skips NULLs, so it also gets which columns are NULL.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)"))
    return rows.groupBy("event_date", utc_hour().alias("hour")).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("sum_1"), total(2).alias("sum_2"))


def differing_hours(facts: DataFrame, copy: DataFrame, columns: list[str] = COMPARED) -> DataFrame:
    """(event_date, hour) of the hours that hold different rows: at most one for each day and hour."""
    sides = hour_sums(facts, columns).withColumn("side", F.lit(1)).unionByName(hour_sums(copy, columns).withColumn("side", F.lit(2)))
    sums = F.count_distinct(F.struct("rows", "sum_1", "sum_2"))
    return sides.groupBy("event_date", "hour").agg(F.count(F.lit(1)).alias("sides"), sums.alias("kinds")).where("sides = 1 OR kinds = 2").select("event_date", "hour")


def compare_contents(facts: DataFrame, copy: DataFrame, columns: list[str] = COMPARED) -> DataFrame:
    """Per differing day and hour: rows on each side, and rows that one side has in excess.

    Rows are equal if all ``columns`` are; repeats count. A changed row is in
    excess on both sides. Hours with equal contents are not listed.
    """
    hours = differing_hours(facts, copy, columns).collect()
    spark = facts.sparkSession
    listed = F.broadcast(spark.createDataFrame(hours, "listed_date date, listed_hour int"))
    same = F.col("event_date").eqNullSafe(F.col("listed_date")) & F.col("hour").eqNullSafe(F.col("listed_hour"))
    days = reduce(lambda a, b: a | b, [F.col("event_date").eqNullSafe(F.lit(day)) for day in {row.event_date for row in hours}], F.lit(False))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        # Whole days are skipped by their folders before any row is read.
        rows = rows.where(days).select(*columns, utc_hour().alias("hour"))
        return rows.join(listed, same, "left_semi").select(*columns, "hour", F.lit(int(name == "facts")).alias("in_facts"), F.lit(int(name == "copy")).alias("in_copy"))

    both = counted(facts, "facts").unionByName(counted(copy, "copy"))
    rows = both.groupBy(*columns, "hour").agg(F.sum("in_facts").alias("in_facts"), F.sum("in_copy").alias("in_copy"))
    excess = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return rows.groupBy("event_date", "hour").agg(
        F.sum("in_facts").alias("fact_rows"), F.sum("in_copy").alias("copy_rows"),
        excess("in_facts", "in_copy").alias("only_in_facts"), excess("in_copy", "in_facts").alias("only_in_copy")).orderBy("event_date", "hour")
