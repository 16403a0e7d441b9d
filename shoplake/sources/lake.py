"""The lake: decoded events as Parquet, one folder per event day.

The lake is written by the ingest stream, whose file sink keeps a
``_spark_metadata`` log of committed files.  Reading the lake's root follows
that log (files of failed or unfinished batches are ignored); reading a day
folder directly would not, so readers always read the root and filter on
``event_date``, which Spark turns into a scan of that day's folder only.  Rows
without an event time live in the default (NULL) partition.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.schemas import LAKE_COLUMNS, LAKE_SCHEMA

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_day(text: str) -> date:
    """A validated YYYY-MM-DD day; anything else raises ValueError before any read."""
    if not isinstance(text, str) or not _DAY.fullmatch(text):
        raise ValueError(f"not a YYYY-MM-DD day: {text!r}")
    return date.fromisoformat(text)


def read_lake(spark: SparkSession, root: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """The whole lake from its root, event_date recovered from the folder names.

    ``fields`` names further text columns that newer rows may have.
    """
    schema = T.StructType(LAKE_SCHEMA.fields + [T.StructField(field, T.StringType()) for field in fields])
    return spark.read.schema(schema).parquet(root).select(*LAKE_COLUMNS, *fields)


def read_lake_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One validated day of the lake; only that day's folder is scanned."""
    d = parse_day(day)
    return read_lake(spark, root).where(F.col("event_date") == F.lit(d))


def register_lake(spark: SparkSession, root: str, view: str = "raw_events") -> DataFrame:
    """Expose the whole lake to SQL as a temporary view and return ``SELECT *`` of it."""
    read_lake(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def write_lake(events: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write lake rows partitioned by event day as a batch, for a lake no stream feeds.

    A lake that an ingest stream appends to must be written only by its sink:
    once the sink's ``_spark_metadata`` log exists, readers of the root see only
    the files it lists.

    Rows are range-partitioned by (event_date, kafka_partition, kafka_offset)
    before writing: each task writes a contiguous run of days, so few files are
    made per day, and a very busy day is split over several tasks by offset.
    """
    (
        events.select(*LAKE_COLUMNS)
        .repartitionByRange("event_date", "kafka_partition", "kafka_offset")
        .sortWithinPartitions("event_date", "kafka_partition", "kafka_offset")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(root)
    )
