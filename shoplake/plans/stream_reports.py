"""Streaming jobs run over a folder of shop tables.

The folder's tables are read as file streams (new files would arrive as new
records), processed with an available-now trigger so each run ends when the
current input is consumed, and the job's output table is read back.  In
production the same start functions take a Kafka record stream and run on a
30-second processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.session import run_folder
from shoplake.operators import metrics
from shoplake.operators.messages import decode_messages
from shoplake.operators.rollup import rollup_counts
from shoplake.plans.topic_reports import DECODED_RECORDS_SQL
from shoplake.sources.lake import read_lake
from shoplake.sources.tables import stream_facts, stream_messages
from shoplake.streaming.ingest import IngestLayout, run_ingest, wait_all
from shoplake.streaming.rollup_stream import read_partial_rollup, start_rollup_stream, summary_input
from shoplake.streaming.triggers import AVAILABLE_NOW


def run_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic's records into a new lake as a stream; return the whole lake."""
    layout = IngestLayout(run_folder(spark, "stream_ingest"))
    wait_all(run_ingest(stream_messages(spark, folder), layout, trigger=AVAILABLE_NOW))
    return read_lake(spark, layout.lake)


def run_incremental_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Append one partial rollup per micro-batch of the fact stream; return the merged rollup."""
    base = run_folder(spark, "incremental_rollup")
    q = start_rollup_stream(stream_facts(spark, folder), f"{base}/rollup", f"{base}/checkpoint", AVAILABLE_NOW)
    wait_all([q])
    return rollup_counts(read_partial_rollup(spark, f"{base}/rollup")).orderBy("event_date", "category")


def run_streaming_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the daily summary from the record stream via per-batch partial rollups."""
    base = run_folder(spark, "streaming_daily_summary")
    events = summary_input(decode_messages(stream_messages(spark, folder)))
    q = start_rollup_stream(events, f"{base}/rollup", f"{base}/checkpoint", AVAILABLE_NOW)
    wait_all([q])
    return metrics.daily_summary(read_partial_rollup(spark, f"{base}/rollup"))


STREAMING_DAILY_SUMMARY_SQL = DECODED_RECORDS_SQL + """
, e AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM f WHERE ingested AND event_ts IS NOT NULL),
d AS (
  SELECT event_date,
         count(DISTINCT user_id)::BIGINT AS dau,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
         coalesce(sum(round(price::DECIMAL(38,6), 2)) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
  FROM e GROUP BY event_date)
SELECT event_date, dau, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d ORDER BY event_date
"""
