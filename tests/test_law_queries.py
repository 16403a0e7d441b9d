"""Queries whose output holds fresh ids or load times, checked by their laws on the odd tables."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.operators.messages import decode_records
from shoplake.plans import lake_reports as lr
from shoplake.plans import load_reports as ld
from tests.conftest import data_dir, duck, same_rows

ODD = "odd"


def test_message_round_trip_gives_back_the_rows(spark):
    folder = data_dir(ODD)
    got = lr.run_message_round_trip(spark, folder)
    assert sorted(r[0] for r in got.select("kafka_offset").collect()) == list(range(got.count()))
    assert {r[0] for r in got.select("kafka_partition").distinct().collect()} == {0}
    want = duck(folder, """
        SELECT event_id, user_id, product_id, category, price, event_type,
               date_trunc('second', event_ts) AS ts, (date_trunc('second', event_ts) AT TIME ZONE 'UTC')::DATE
        FROM lake_events WHERE event_ts IS NOT NULL""")
    same_rows(got.drop("kafka_partition", "kafka_offset").collect(), want)


def test_published_messages_decode_to_the_rows(spark):
    folder = data_dir(ODD)
    msgs = lr.run_publish_events(spark, folder)
    assert msgs.columns == ["key", "value"]
    records = msgs.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"))
    decoded = decode_records(records).where("ingested")
    want = duck(folder, """
        SELECT event_id, user_id, product_id, category, price, event_type, date_trunc('second', event_ts)
        FROM lake_events WHERE event_ts IS NOT NULL""")
    same_rows(decoded.select("event_id", "user_id", "product_id", "category", "price", "event_type", "event_ts").collect(), want)
    keys = {(None if r.key is None else bytes(r.key).decode()) for r in msgs.select("key").collect()}
    users = {None if r[0] is None else str(r[0]) for r in duck(folder, "SELECT user_id FROM lake_events WHERE event_ts IS NOT NULL")}
    assert keys == users


def test_amplified_events_laws(spark):
    folder = data_dir(ODD)
    out = lr.run_amplify_events(spark, folder)
    n = duck(folder, "SELECT count(*) FROM lake_events WHERE event_date IS NOT NULL")[0][0]
    assert out.count() == 10 * n
    per_type = out.groupBy("event_date", "event_type").agg(F.count(F.lit(1)), F.sum("price")).collect()
    want = duck(folder, """SELECT event_date, event_type, 10 * count(*), 10 * sum(price) FROM lake_events
                           WHERE event_date IS NOT NULL GROUP BY ALL""")
    same_rows(per_type, want, rel=1e-9)
    originals = {r[0] for r in duck(folder, "SELECT DISTINCT event_id FROM lake_events WHERE event_date IS NOT NULL")}
    new_ids = out.join(
        spark.read.parquet(f"{folder}/lake_events.parquet").select("event_id").distinct(), "event_id", "left_anti"
    )
    assert new_ids.count() == 9 * n
    assert new_ids.select("event_id").distinct().count() == 9 * n
    bad_day = out.where(F.col("event_ts").isNotNull() & (F.to_date("event_ts") != F.col("event_date"))
                        & ~F.col("event_id").isin(list(originals)))
    assert bad_day.count() == 0


def test_fact_projection_matches_except_load_time(spark):
    folder = data_dir(ODD)
    out = lr.run_fact_projection(spark, folder)
    assert out.select("loaded_at").distinct().count() == 1
    want = duck(folder, """
        SELECT event_id, user_id::BIGINT, product_id::BIGINT, category,
               CASE WHEN abs(price) < 99999999.995 THEN round(price, 2) END, event_type,
               date_trunc('second', event_ts), event_date
        FROM lake_events WHERE event_date IS NOT NULL""")
    same_rows(out.drop("loaded_at").collect(), want)


def test_lake_schema_check_passes_on_the_lake(spark):
    rows = lr.run_lake_schema_check(spark, data_dir("sf0.001")).collect()
    assert [r.column_name for r in rows][-1] == "event_date"
    assert all(r.present and r.type_ok and r.extra_columns == 0 for r in rows)


def test_load_day_writes_ten_copies_per_row(spark):
    folder = data_dir("sf0.01")
    rows = ld.run_load_day(spark, folder)
    n = duck(folder, "SELECT count(*) FROM lake_events WHERE event_date = DATE '2026-09-15'")[0][0]
    assert rows.count() == 10 * n
    assert rows.where(F.col("event_date") != dt.date(2026, 9, 15)).count() == 0
    assert rows.select("loaded_at").distinct().count() == 1


def test_publish_retry_sends_each_source_record_once(spark):
    folder = data_dir(ODD)
    sources = duck(folder, "SELECT count(DISTINCT (kafka_partition, kafka_offset)) FROM lake_events WHERE event_ts IS NOT NULL")[0][0]
    assert lr.run_publish_retry(spark, folder).count() == sources
