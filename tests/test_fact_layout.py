"""The fact table's files: few, sorted over the whole day, and no task with all of a busy user or day."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_COLUMNS
from shoplake.sources.warehouse import in_fact_ranges, read_facts, write_facts


def many_facts(spark, rows=6000, days=12):
    """Facts of several days in mixed order; user 7 has a third of them, and day 0 more than half."""
    i = F.col("id")
    day = F.when(i % 20 < 11, 0).otherwise(i % days).cast("int")
    return spark.range(0, rows, 1, 16).select(
        F.concat(F.lit("e"), i).alias("event_id"), F.when(i % 3 == 0, 7).otherwise(i % 500).cast("long").alias("user_id"),
        (i % 50).alias("product_id"), F.lit("books").alias("category"), F.lit(1).cast("decimal(10,2)").alias("price"),
        F.element_at(F.array(F.lit("view"), F.lit("purchase")), (F.xxhash64("id") % 2 + 2).cast("int") % 2 + 1).alias("event_type"),
        F.lit(dt.datetime(2026, 10, 5)).alias("event_ts"), F.date_add(F.lit(dt.date(2026, 10, 5)), day).alias("event_date"),
        F.lit(dt.datetime(2026, 11, 1)).alias("loaded_at")).select(*FACT_COLUMNS)


def test_files_of_a_day_are_few_and_do_not_overlap(spark, workdir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_facts(many_facts(spark), f"{workdir}/facts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = F.struct("event_type", "user_id")
    files = read_facts(spark, f"{workdir}/facts").groupBy("event_date", F.input_file_name()).agg(F.min(key), F.max(key)).collect()
    assert len(files) <= 12 + 8
    by_day = defaultdict(list)
    for day, _, first, last in files:
        by_day[day].append((tuple(first), tuple(last)))
    assert max(map(len, by_day.values())) > 1
    for ranges in by_day.values():
        ranges.sort()
        assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))


def test_a_busy_day_and_user_are_split_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = in_fact_ranges(many_facts(spark)).select("*", F.spark_partition_id().alias("task"))
        tasks = lambda rows: rows.select("task").distinct().count()
        assert tasks(placed.where(F.col("event_date") == dt.date(2026, 10, 5))) >= 4
        assert tasks(placed.where("user_id = 7")) >= 4
        assert placed.groupBy("task").count().agg(F.max("count")).first()[0] < 6000 / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
