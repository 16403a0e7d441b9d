"""Distinct users of any span of days, from stored states.

States are kept for single days and for spans of 2, 4, 8, … days, each beginning
at a multiple of its length. Any span is made up of a few of them, about two for
each length, so a report over years merges some twenty states and reads no facts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.schemas import LG_NOM_ENTRIES
from shoplake.operators.rollup import estimate

LEVELS = 12
"""The longest stored spans are of 2 ** (LEVELS - 1) days; longer ones are made up of several."""
STATE_SCHEMA = T.StructType([
    T.StructField("users", T.BinaryType()), T.StructField("days", T.LongType()), T.StructField("level", T.IntegerType()), T.StructField("span", T.IntegerType()),
])


def day_number(day: str) -> Column:
    return F.unix_date(F.col(day))


def covering_spans(days: DataFrame) -> DataFrame:
    """The rows of (event_date, ...) once for each stored span that covers their day, with its level and number."""
    rows = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return rows.withColumn("span", F.floor(day_number("event_date") / F.pow(F.lit(2), "level")).cast("int"))


def store_span_states(rollup: DataFrame, path: str, days: list[date] | None = None) -> None:
    """Store the states of all spans, or renew those that cover ``days`` after these were loaded again.

    They are made from the rollup's distinct-user states. A renewed span without
    any data is stored as empty.
    """
    states = covering_spans(rollup.where("event_date IS NOT NULL").select("event_date", "users"))
    if days is not None:
        spark = rollup.sparkSession
        renewed = covering_spans(spark.createDataFrame([(day,) for day in days], "event_date date")).select("level", "span").distinct()
        # At most LEVELS spans for each day.
        states = states.join(F.broadcast(renewed), ["level", "span"], "right")
    merged = states.groupBy("level", "span").agg(F.theta_union_agg("users", LG_NOM_ENTRIES).alias("users"), F.count_distinct("event_date").alias("days"))
    merged.select(*STATE_SCHEMA.names).repartition("level", "span").write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if days is not None else "static").partitionBy("level", "span").parquet(path)


def read_span_states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def stored_days(states: DataFrame) -> DataFrame:
    """The days that have data."""
    return states.where("level = 0 AND days > 0").select(F.date_from_unix_date("span").alias("event_date"))


def parts_of_span(spans: DataFrame) -> DataFrame:
    """(first_date, last_date, level, span) of the stored spans that make up each span exactly.

    On every level the undecided middle shrinks: a part at its left end that is
    the second half of a longer span, or one at its right end that is the first
    half, can't be had on a higher level.
    """
    size = F.pow(F.lit(2), "level")
    rows = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    rows = rows.withColumn("left", F.ceil(day_number("first_date") / size).cast("int")).withColumn("right", (F.floor((day_number("last_date") + 1) / size) - 1).cast("int"))
    ends = F.array_distinct(F.concat(
        F.when(F.pmod("left", F.lit(2)) == 1, F.array("left")).otherwise(F.array().cast("array<int>")),
        F.when(F.pmod("right", F.lit(2)) == 0, F.array("right")).otherwise(F.array().cast("array<int>"))))
    parts = F.when(F.col("level") == LEVELS - 1, F.sequence("left", "right")).otherwise(ends)
    return rows.where("left <= right").select("first_date", "last_date", "level", F.explode(parts).alias("span"))


def active_users(states: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct users and days with data of each (first_date, last_date)."""
    found = parts_of_span(spans).join(states, ["level", "span"], "left")
    merged = found.groupBy("first_date", "last_date").agg(F.theta_union_agg("users", LG_NOM_ENTRIES).alias("users"), F.sum("days").alias("days"))
    return merged.select("first_date", "last_date", estimate("users").alias("active_users"), F.coalesce("days", F.lit(0)).cast("long").alias("days_with_data"))


def all_spans(days: DataFrame) -> DataFrame:
    """Every pair of a first and a last day among the given ones, the first not after the last."""
    newest = days.agg(F.max("event_date")).first()[0]
    later = F.explode(F.sequence("event_date", F.lit(newest).cast("date")))
    return days.select(F.col("event_date").alias("first_date"), later.alias("event_date")).join(days, "event_date").select("first_date", F.col("event_date").alias("last_date"))
