"""Reports over the topic's records.

Each ``run_*`` function takes a folder of shop tables and reads its
``event_messages`` as a bounded batch.  Decoding follows the ingest stream, so
batch audits and the stream always agree on what is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.session import run_folder
from shoplake.operators import quality
from shoplake.operators.messages import message_view
from shoplake.plans.lake_jobs import quarantine_dropped, rebuild_lake_from_topic
from shoplake.sources.lake import read_lake
from shoplake.sources.snapshot import read_snapshot, write_snapshot
from shoplake.sources.tables import read_messages, stream_messages


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, folder)


def run_message_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as text with its partition and offset, for inspection."""
    return message_view(_records(spark, folder))


def run_message_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the records' text view as Parquet (replacing any earlier one) and count it back."""
    path = f"{run_folder(spark, 'message_snapshot')}/snapshot"
    written = write_snapshot(message_view(_records(spark, folder)), path)
    return read_snapshot(spark, path).agg(
        F.lit(written).cast("long").alias("written"), F.count(F.lit(1)).alias("read_back")
    )


def run_ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, records against rows ingestion keeps and drops."""
    return quality.ingest_reconciliation(_records(spark, folder))


def run_dropped_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped records written to a quarantine folder beside a lake, read back."""
    base = run_folder(spark, "dropped_messages")
    quarantine_dropped(_records(spark, folder), f"{base}/quarantine")
    return spark.read.schema("partition int, offset bigint, timestamp timestamp, payload string").parquet(
        f"{base}/quarantine"
    )


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, records arriving after the day ended (and 72 hours later), and the longest delay."""
    return quality.late_arrivals(_records(spark, folder))


def run_lake_rebuild_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The lake rebuilt from the whole topic in one bounded run, read back from its root."""
    base = run_folder(spark, "lake_rebuild_from_topic")
    result = rebuild_lake_from_topic(stream_messages(spark, folder), f"{base}/lake", f"{base}/checkpoint")
    return read_lake(spark, result.lake_root)


# DuckDB SQL over a view ``event_messages``: the decoding rules of the ingest.

DECODED_RECORDS_SQL = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS v FROM event_messages),
o AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j FROM m),
p AS (
  SELECT partition, "offset", "timestamp",
         j IS NOT NULL AND coalesce(json_type(j, '$.event_id'), 'NULL') <> 'NULL' AS ingested,
         CASE WHEN json_type(j, '$.event_id') = 'NULL' THEN NULL ELSE j ->> '$.event_id' END AS event_id,
         CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(j ->> '$.user_id' AS INTEGER) END AS user_id,
         CASE WHEN json_type(j, '$.product_id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(j ->> '$.product_id' AS INTEGER) END AS product_id,
         CASE WHEN json_type(j, '$.category') = 'NULL' THEN NULL ELSE j ->> '$.category' END AS category,
         CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN try_cast(j ->> '$.price' AS DOUBLE) END AS price,
         CASE WHEN json_type(j, '$.event_type') = 'NULL' THEN NULL ELSE j ->> '$.event_type' END AS event_type,
         CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN j ->> '$.event_ts' END AS ts_text
  FROM o),
f AS (
  SELECT * EXCLUDE (ts_text),
         CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(ts_text AS TIMESTAMPTZ)
              ELSE try_cast(ts_text AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_ts
  FROM p)
"""

STREAM_INGEST_SQL = DECODED_RECORDS_SQL + """
SELECT event_id, user_id, product_id, category, price, event_type, event_ts,
       partition AS kafka_partition, "offset" AS kafka_offset,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date
FROM f WHERE ingested
"""

INGEST_RECONCILIATION_SQL = DECODED_RECORDS_SQL + """
SELECT partition, count(*)::BIGINT AS messages,
       (count(*) FILTER (WHERE ingested))::BIGINT AS kept,
       (count(*) FILTER (WHERE NOT ingested))::BIGINT AS dropped,
       (count(*) FILTER (WHERE ingested AND event_ts IS NULL))::BIGINT AS null_time,
       min("offset")::BIGINT AS min_offset, max("offset")::BIGINT AS max_offset
FROM f GROUP BY partition ORDER BY partition
"""

DROPPED_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT f.partition, f."offset", f."timestamp", decode(m.value) AS payload
FROM f JOIN event_messages m ON m.partition = f.partition AND m."offset" = f."offset"
WHERE NOT f.ingested
"""

LATE_ARRIVALS_SQL = DECODED_RECORDS_SQL + """
, d AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM f WHERE ingested AND event_ts IS NOT NULL)
SELECT event_date, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE "timestamp" >= (event_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'))::BIGINT AS late,
       (count(*) FILTER (WHERE "timestamp" >= (event_date + 4)::TIMESTAMP AT TIME ZONE 'UTC'))::BIGINT AS late_72h,
       max((epoch_us("timestamp") - epoch_us(event_ts)) / 3600000000.0)::DOUBLE AS max_delay_hours
FROM d GROUP BY event_date ORDER BY event_date
"""

MESSAGE_VIEW_SQL = """SELECT decode(value) AS json, partition, "offset" FROM event_messages"""

MESSAGE_SNAPSHOT_SQL = """SELECT count(*)::BIGINT AS written, count(*)::BIGINT AS read_back FROM event_messages"""
