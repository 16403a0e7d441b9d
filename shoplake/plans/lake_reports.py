"""Reports and jobs over the lake table.

Each ``run_*`` function takes a folder of shop tables and reads its
``lake_events``.  Jobs that need the lake's folder layout write the rows into a
new day-partitioned lake under the shared working folder first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.session import now_seconds, run_folder
from shoplake.operators import metrics, quality
from shoplake.operators.amplify import amplify
from shoplake.operators.facts import to_facts
from shoplake.operators.messages import as_records, decode_messages, encode_events
from shoplake.operators.rollup import build_rollup
from shoplake.plans.loads import day_status
from shoplake.sources.lake import parse_day, read_lake_day, register_lake, write_lake
from shoplake.sources.topic import pending_messages, source_record
from shoplake.sources.tables import LAKE, read_fact_table, read_lake_table, table_path


def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder)


def run_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total lake rows, repeats and undated rows included."""
    return quality.event_count(_lake(spark, folder))


def run_lake_events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows per event day (undated rows as a NULL day), to see which days are filled."""
    return quality.events_per_day(_lake(spark, folder))


def run_event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each stored event type among lake rows."""
    return quality.event_type_mix(_lake(spark, folder))


def run_duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many event ids occur in more than one lake row."""
    return quality.duplicate_event_ids(_lake(spark, folder))


def run_replayed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, topic records written more than once: the trace of a replayed stream."""
    return quality.replayed_offsets(_lake(spark, folder))


def run_load_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per lake day, the rows that would make a day load refuse, found before loading."""
    return quality.load_readiness(_lake(spark, folder))


AVAILABILITY_RANGE = (date(2026, 8, 25), date(2026, 10, 2))


def run_day_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Which days from 2026-08-25 to 2026-10-02 hold lake events, so empty days are skipped."""
    start, end = AVAILABILITY_RANGE
    return quality.day_availability(_lake(spark, folder), start, end)


def run_amplify_user_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, whether a user step of 1000 keeps ten copies' users apart."""
    return quality.amplify_user_overlap(_lake(spark, folder), multiplier=10, user_step=1000)


def run_amplify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated lake row ten times: the original and nine copies with users 10000 apart."""
    lake = _lake(spark, folder).where(F.col("event_date").isNotNull())
    return amplify(lake, multiplier=10, user_step=10000)


def run_fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lake rows as typed fact rows with one load time for the run."""
    lake = _lake(spark, folder).where(F.col("event_date").isNotNull())
    return to_facts(lake, loaded_at=now_seconds())


def clean_days(lake: DataFrame) -> DataFrame:
    """Dated lake rows of the days that a day load would take."""
    dated = lake.where(F.col("event_date").isNotNull())
    clean = day_status(dated).where("bad_rows = 0")
    # One row per calendar day: small whatever the data volume, so it is broadcast
    # and the lake rows are never shuffled by day (a busy day would make one huge task).
    return dated.join(F.broadcast(clean.select("event_date")), "event_date", "left_semi")


def run_amplified_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lake days amplified tenfold (users 1000 apart) and summarised per day."""
    lake = clean_days(_lake(spark, folder))
    facts = to_facts(amplify(lake, multiplier=10, user_step=1000), loaded_at=now_seconds())
    return metrics.daily_summary(build_rollup(facts))


def run_stale_fact_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose loaded facts no longer match the lake: missing, stale, orphan or current."""
    lake = _lake(spark, folder)
    return quality.stale_fact_days(lake, read_fact_table(spark, folder), multiplier=10)


def run_lake_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored lake's columns and types; fail when one is missing or mistyped."""
    lake = spark.read.parquet(table_path(folder, LAKE))
    report = quality.lake_schema_check(lake)
    bad = [r["column_name"] for r in report.collect() if not (r["present"] and r["type_ok"])]
    if bad:
        raise ValueError(f"lake schema check failed for columns: {', '.join(bad)}")
    return report


def _staged_lake(spark: SparkSession, folder: str, name: str) -> str:
    root = f"{run_folder(spark, name)}/lake"
    write_lake(_lake(spark, folder), root)
    return root


def run_lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The lake written by day, read from its root and exposed to SQL as ``raw_events``."""
    return register_lake(spark, _staged_lake(spark, folder, "lake_scan"), "raw_events")


LAKE_DAY = "2026-09-15"


def run_lake_day_scan(spark: SparkSession, folder: str, day: str = LAKE_DAY) -> DataFrame:
    """One validated day of the lake, read from its folder only."""
    parse_day(day)
    return read_lake_day(spark, _staged_lake(spark, folder, "lake_day_scan"), day)


def run_publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages (key, value) for every lake row with an event time."""
    lake = _lake(spark, folder).where(F.col("event_ts").isNotNull())
    return encode_events(lake)


def run_publish_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for the lake's timed rows, one for each topic record they came from, as a retry-safe publish sends them."""
    lake = _lake(spark, folder).where(F.col("event_ts").isNotNull()).withColumn("source", source_record())
    return pending_messages(encode_events(lake, keep=("source",)))


def run_message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows encoded as messages on one partition and decoded again."""
    lake = _lake(spark, folder).where(F.col("event_ts").isNotNull())
    return decode_messages(as_records(encode_events(lake)))


# The same reports in DuckDB SQL over a view ``lake_events``.

EVENT_COUNT_SQL = "SELECT count(*)::BIGINT AS events FROM lake_events"

LAKE_EVENTS_PER_DAY_SQL = """
SELECT event_date, count(*)::BIGINT AS events FROM lake_events GROUP BY event_date
ORDER BY event_date NULLS FIRST
"""

EVENT_TYPE_MIX_SQL = """
SELECT event_type, count(*)::BIGINT AS events,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM lake_events GROUP BY event_type ORDER BY events DESC, event_type NULLS FIRST
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT count(*)::BIGINT AS duplicated_events
FROM (SELECT event_id FROM lake_events GROUP BY event_id HAVING count(*) > 1)
"""

REPLAYED_OFFSETS_SQL = """
WITH r AS (SELECT event_date, kafka_partition, kafka_offset, count(*) AS n
           FROM lake_events GROUP BY ALL)
SELECT event_date, sum(n)::BIGINT AS rows, (count(*) FILTER (WHERE n > 1))::BIGINT AS replayed_records,
       (sum(n) - count(*))::BIGINT AS surplus_rows
FROM r GROUP BY event_date ORDER BY event_date NULLS FIRST
"""

LOAD_READINESS_SQL = """
SELECT event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product,
       count(*) FILTER (WHERE category IS NULL)::BIGINT AS null_category,
       count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_price,
       count(*) FILTER (WHERE event_type IS NULL)::BIGINT AS null_type,
       count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS null_time,
       count(*) FILTER (WHERE user_id < 0 OR product_id < 0)::BIGINT AS negative_id,
       count(*) FILTER (WHERE abs(price) >= 99999999.995 OR isnan(price))::BIGINT AS bad_price,
       count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'add_to_cart', 'purchase'))::BIGINT AS unknown_type,
       count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL OR category IS NULL OR price IS NULL
                        OR event_type IS NULL OR event_ts IS NULL OR user_id < 0 OR product_id < 0
                        OR abs(price) >= 99999999.995 OR isnan(price)) = 0 AS loadable
FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date ORDER BY event_date
"""

DAY_AVAILABILITY_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2026-08-25', DATE '2026-10-02', INTERVAL 1 DAY))::DATE AS event_date),
     c AS (SELECT event_date, count(*) AS n FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT days.event_date, coalesce(c.n, 0)::BIGINT AS events, coalesce(c.n, 0) > 0 AS has_data
FROM days LEFT JOIN c USING (event_date) ORDER BY days.event_date
"""

AMPLIFY_USER_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT event_date, user_id::BIGINT AS user_id FROM lake_events
           WHERE event_date IS NOT NULL AND user_id IS NOT NULL),
     s AS (SELECT event_date, count(*) AS source_users FROM u GROUP BY event_date),
     a AS (SELECT event_date, count(DISTINCT user_id + k * 1000) AS amplified_users
           FROM u, range(0, 10) t(k) GROUP BY event_date)
SELECT event_date, source_users::BIGINT AS source_users, amplified_users::BIGINT AS amplified_users,
       (10 * source_users)::BIGINT AS expected_users, (10 * source_users - amplified_users)::BIGINT AS shared,
       10 * source_users = amplified_users AS separate
FROM s JOIN a USING (event_date) ORDER BY event_date
"""

AMPLIFIED_DAILY_SUMMARY_SQL = """
WITH dated AS (SELECT * FROM lake_events WHERE event_date IS NOT NULL),
     clean AS (SELECT event_date FROM dated GROUP BY event_date
               HAVING count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL OR category IS NULL OR price IS NULL
                                       OR event_type IS NULL OR event_ts IS NULL OR user_id < 0 OR product_id < 0
                                       OR isnan(price) OR abs(price) >= 99999999.995) = 0),
     src AS (SELECT d.* FROM dated d JOIN clean USING (event_date)),
     d AS (
       SELECT event_date,
              (SELECT count(DISTINCT s2.user_id::BIGINT + k * 1000) FROM src s2, range(0, 10) t(k)
               WHERE s2.event_date = s.event_date)::BIGINT AS dau,
              (10 * count(*) FILTER (WHERE event_type = 'view'))::BIGINT AS views,
              (10 * count(*) FILTER (WHERE event_type = 'add_to_cart'))::BIGINT AS carts,
              (10 * count(*) FILTER (WHERE event_type = 'purchase'))::BIGINT AS purchases,
              (10 * coalesce(sum(price::DECIMAL(10,2)) FILTER (WHERE event_type = 'purchase'), 0))::DECIMAL(38,2) AS revenue
       FROM src s GROUP BY event_date)
SELECT event_date, dau, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d ORDER BY event_date
"""

STALE_FACT_DAYS_SQL = """
WITH l AS (SELECT event_date, count(*) AS n FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date),
     f AS (SELECT event_date, count(*) AS n FROM fact_events GROUP BY event_date),
     j AS (SELECT coalesce(l.event_date, f.event_date) AS event_date, coalesce(l.n, 0)::BIGINT AS lake_rows,
                  coalesce(f.n, 0)::BIGINT AS fact_rows
           FROM l FULL JOIN f ON l.event_date = f.event_date)
SELECT event_date, lake_rows, fact_rows, (lake_rows * 10)::BIGINT AS expected,
       CASE WHEN fact_rows = 0 AND lake_rows > 0 THEN 'missing'
            WHEN lake_rows > 0 AND fact_rows <> lake_rows * 10 THEN 'stale'
            WHEN lake_rows = 0 AND fact_rows > 0 THEN 'orphan'
            ELSE 'current' END AS status
FROM j ORDER BY event_date
"""

LAKE_SCAN_SQL = "SELECT * FROM lake_events"

LAKE_DAY_SCAN_SQL = "SELECT * FROM lake_events WHERE event_date = DATE '2026-09-15'"
