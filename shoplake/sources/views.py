"""Temporary views of the shop tables, for analysts who query them in Spark SQL.

The rollup's ``users`` and ``buyers`` columns are theta sketches; merge them
with ``theta_union_agg(col, 16)`` and read them with ``theta_sketch_estimate``,
for example the daily active users::

    SELECT event_date, theta_sketch_estimate(theta_union_agg(users, 16)) AS dau
    FROM rollup GROUP BY event_date ORDER BY event_date
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.sources.lake import read_lake
from shoplake.sources.warehouse import read_facts, read_rollup


def register_views(spark: SparkSession, lake_root: str | None = None, facts_path: str | None = None,
                   rollup_path: str | None = None) -> list[str]:
    """Register ``raw_events`` (lake), ``facts`` and ``rollup`` views for the given paths."""
    names = []
    if lake_root:
        read_lake(spark, lake_root).createOrReplaceTempView("raw_events")
        names.append("raw_events")
    if facts_path:
        read_facts(spark, facts_path).createOrReplaceTempView("facts")
        names.append("facts")
    if rollup_path:
        read_rollup(spark, rollup_path).createOrReplaceTempView("rollup")
        names.append("rollup")
    return names
