"""Shop tables kept as Parquet files in one folder.

A table folder holds ``event_messages.parquet`` (topic records),
``lake_events.parquet`` (decoded lake rows) and ``fact_events.parquet`` (loaded
facts).  Readers apply the declared schema so downstream types never depend on
how a file was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.schemas import FACT_SCHEMA, LAKE_SCHEMA, MESSAGE_SCHEMA

MESSAGES = "event_messages"
LAKE = "lake_events"
FACTS = "fact_events"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as a bounded batch: key, value, topic, partition, offset, timestamp."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, MESSAGES))


def read_lake_table(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lake rows stored as one table."""
    return spark.read.schema(LAKE_SCHEMA).parquet(table_path(folder, LAKE))


def read_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded fact rows stored as one table."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(folder, FACTS))


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder, one file or a folder of files, read as a file stream (new files become new records)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # File streams refuse the path of a single file, but not a pattern that only this path fits.
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records of the folder as a stream with the message schema."""
    return stream_table(spark, folder, MESSAGES, MESSAGE_SCHEMA)


def stream_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the folder as a stream with the fact schema."""
    return stream_table(spark, folder, FACTS, FACT_SCHEMA)
