"""Document tables and intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a task and not the whole lineage, and nothing is computed twice.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
