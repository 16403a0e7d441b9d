"""Fact-table and rollup maintenance jobs.

* Writing facts as a day-partitioned table sorted by day, type and user.
* Rebuilding the whole rollup from every fact row (repairs missed or doubled
  incremental rows).
* Compacting a rollup: merging partial rows per (event_date, category) and
  writing the result in place of the partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.session import run_folder
from shoplake.operators.rollup import build_rollup, compact_rollup
from shoplake.sources.tables import read_fact_table
from shoplake.sources.warehouse import read_facts, read_rollup, replace_rollup, write_facts, write_rollup


def rebuild_rollup(facts: DataFrame, rollup_path: str) -> None:
    """Replace the whole rollup with one built from ``facts``; no old row survives."""
    replace_rollup(build_rollup(facts), rollup_path)


def compact_rollup_table(spark: SparkSession, rollup_path: str, staging_path: str) -> None:
    """Merge the rollup's partial rows into one row per (event_date, category), in place.

    The merged rows are first written to ``staging_path`` (Spark cannot overwrite
    a table it is reading), then replace the rollup's days.  Sketches stay
    mergeable, so compacting again changes nothing.
    """
    compact_rollup(read_rollup(spark, rollup_path)).write.mode("overwrite").parquet(staging_path)
    write_rollup(read_rollup(spark, staging_path), rollup_path, mode="overwrite")


def run_write_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all facts as a day-partitioned sorted table and read it back with the fact schema."""
    path = f"{run_folder(spark, 'write_fact_table')}/facts"
    write_facts(read_fact_table(spark, folder), path, mode="overwrite")
    return read_facts(spark, path)


WRITE_FACT_TABLE_SQL = "SELECT * FROM fact_events"
