"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import metrics
from shoplake.operators.amplify import amplify
from shoplake.operators.rollup import build_rollup
from shoplake.plans.lake_reports import run_lake_day_scan
from shoplake.plans.loads import amplified_facts
from shoplake.sources.lake import read_lake_day, write_lake
from shoplake.sources.warehouse import read_facts, write_facts
from tests.conftest import data_dir
from tests.fixtures import golden_facts, lake_rows

LOADED = dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_load_shuffles_each_event_once_before_the_copies(spark):
    text = plan_text(amplified_facts(lake_rows(spark), 10, 1000, LOADED))
    assert text.count("Exchange") == 1
    assert text.index("Generate explode(") < text.index("rangepartitioning(event_date") < text.index("monotonically_increasing_id")


def test_tasks_of_a_large_load_make_a_bounded_number_of_facts(spark):
    one = lake_rows(spark).limit(1).drop("kafka_offset")
    events = one.crossJoin(spark.range(200_000).withColumnRenamed("id", "kafka_offset"))
    facts = amplified_facts(events, 10, 1000, LOADED, events=200_000)
    tasks = [row["count"] for row in facts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2_000_000 and len(tasks) == 4 and max(tasks) < 700_000


def test_lake_day_is_read_from_its_folder(spark, workdir):
    write_lake(lake_rows(spark), f"{workdir}/lake")
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(read_lake_day(spark, f"{workdir}/lake", "2026-10-05"))


def started_jobs(spark, work) -> int:
    """How many Spark jobs a piece of work starts."""
    spark.sparkContext.setJobGroup("counted", "counted")
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_amplify_starts_no_job_while_it_is_built(spark):
    lake = lake_rows(spark)
    assert started_jobs(spark, lambda: amplify(lake, 10)) == 0


def test_an_invalid_day_is_refused_before_any_job(spark):
    def scan():
        with pytest.raises(ValueError):
            run_lake_day_scan(spark, data_dir("sf0.001"), "2026-02-30")

    assert started_jobs(spark, scan) == 0


def test_metrics_read_only_needed_fact_columns(spark, workdir):
    path = f"{workdir}/facts"
    write_facts(golden_facts(spark), path)
    summary = metrics.daily_summary(build_rollup(read_facts(spark, path)))
    text = plan_text(summary)
    schema = text[text.index("ReadSchema: struct<"):].split(">")[0]
    assert "event_type" in schema and "user_id" in schema and "price" in schema
    for unused in ("event_id", "product_id", "loaded_at", "event_ts"):
        assert unused not in schema


def test_rollup_aggregates_partially_before_its_shuffle(spark):
    text = plan_text(build_rollup(golden_facts(spark)))
    assert "partial_theta_sketch_agg" in text
    assert text.count("Exchange hashpartitioning(event_date") == 1


def test_filtered_fact_day_prunes_partitions(spark, workdir):
    path = f"{workdir}/facts"
    write_facts(golden_facts(spark), path)
    df = read_facts(spark, path).where(F.col("event_date") == dt.date(2026, 10, 6))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(df)
    assert df.count() == 1


def test_decoding_parses_each_payload_once(spark):
    from shoplake.operators.messages import as_records, decode_messages, encode_events

    records = as_records(encode_events(lake_rows(spark)))
    assert plan_text(decode_messages(records)).count("from_json(") == 1
