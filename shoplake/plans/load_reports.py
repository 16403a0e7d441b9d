"""Day loads run over a folder of shop tables.

Each ``run_*`` function loads days of the folder's ``lake_events`` into a new
fact table and rollup under the shared working folder, then reports on what
was loaded.  The SQL constants state the expected reports from the lake alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.session import run_folder
from shoplake.operators import metrics
from shoplake.plans.loads import (
    LoadCheck, LoadOutcome, backfill, load_checks_frame, load_day, outcome_frame, reload_recent_days, reload_stale_days,
)
from shoplake.sources.tables import read_fact_table, read_lake_table
from shoplake.sources.warehouse import read_facts, read_rollup, write_facts

log = logging.getLogger(__name__)

LOAD_DAY = "2026-09-15"
MULTIPLIER = 10
USER_STEP = 1000
BACKFILL_START = "2026-09-01"
AS_OF = "2026-10-01"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_folder(spark, name)
    return f"{base}/facts", f"{base}/rollup"


def run_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2026-09-15 tenfold into a fact table and return that day's fact rows read back; log a failed check."""
    facts_path, rollup_path = _paths(spark, "load_day")
    check = load_day(read_lake_table(spark, folder), facts_path, rollup_path, LOAD_DAY, MULTIPLIER, USER_STEP, verify=False)
    _report_check(check)
    return read_facts(spark, facts_path).where(F.col("event_date") == F.lit(check.event_date))


def run_load_day_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2026-09-15 tenfold and report sent, loaded and rolled-up counts, and whether they agree."""
    facts_path, rollup_path = _paths(spark, "load_day_check")
    check = load_day(read_lake_table(spark, folder), facts_path, rollup_path, LOAD_DAY, MULTIPLIER, USER_STEP, verify=False)
    _report_check(check)
    return load_checks_frame(spark, [check])


def run_load_day_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2026-09-14, then 2026-09-15 twice; each day is held once in the fact table."""
    facts_path, rollup_path = _paths(spark, "load_day_rerun")
    lake = read_lake_table(spark, folder)
    days = ["2026-09-14", "2026-09-15", "2026-09-15"]
    for day in days:
        load_day(lake, facts_path, rollup_path, day, MULTIPLIER, USER_STEP, verify=False)
    wanted = sorted(set(days))
    facts = read_facts(spark, facts_path).groupBy("event_date").agg(F.count(F.lit(1)).alias("facts"))
    lake_rows = lake.where(F.col("event_date").isin(wanted)).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lake_rows")
    )
    return facts.join(lake_rows, "event_date", "full").select(
        "event_date",
        F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
        F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
    ).withColumn("ok", F.col("facts") == F.col("lake_rows") * F.lit(MULTIPLIER)).orderBy("event_date")


def _report(outcome: LoadOutcome) -> None:
    for day in outcome.skipped:
        log.info("skipped %s: no lake events", day)
    for day, why in sorted(outcome.refused.items()):
        log.warning("refused %s: %s", day, why)
    for check in outcome.loaded:
        _report_check(check)


def _report_check(check: LoadCheck) -> None:
    if not check.ok:
        log.warning("load check failed for %s: expected %d, loaded %d, in rollup %d",
                    check.event_date, check.expected, check.loaded, check.in_agg)


def loaded_summary(spark: SparkSession, rollup_path: str, outcome: LoadOutcome) -> DataFrame:
    """The day report of the days a load job loaded, from their rollup rows."""
    days = [c.event_date for c in outcome.loaded]
    if not days:
        return spark.createDataFrame([], metrics.SUMMARY_SCHEMA)
    rollup = read_rollup(spark, rollup_path).where(F.col("event_date").isin(days))
    return metrics.daily_summary(rollup)


def run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day from 2026-09-01 to 2026-09-30 in one job and report each loaded day."""
    facts_path, rollup_path = _paths(spark, "backfill")
    outcome = backfill(read_lake_table(spark, folder), facts_path, rollup_path, BACKFILL_START, AS_OF,
                       MULTIPLIER, USER_STEP)
    _report(outcome)
    return loaded_summary(spark, rollup_path, outcome)


def run_reload_recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, load the three days before 2026-10-01 again and report them."""
    facts_path, rollup_path = _paths(spark, "reload_recent_days")
    lake = read_lake_table(spark, folder)
    _report(backfill(lake, facts_path, rollup_path, BACKFILL_START, AS_OF, MULTIPLIER, USER_STEP))
    outcome = reload_recent_days(lake, facts_path, rollup_path, AS_OF, 3, MULTIPLIER, USER_STEP)
    _report(outcome)
    return loaded_summary(spark, rollup_path, outcome)


def run_reload_stale_days(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the facts into a fact table, reload the days that no longer match the lake, report each."""
    facts_path, rollup_path = _paths(spark, "reload_stale_days")
    write_facts(read_fact_table(spark, folder), facts_path)
    outcome = reload_stale_days(read_lake_table(spark, folder), read_facts(spark, facts_path), facts_path,
                                rollup_path, MULTIPLIER, USER_STEP)
    _report(outcome)
    return outcome_frame(spark, outcome)


def _loaded_days_sql(where: str) -> str:
    return f"""
WITH src AS (SELECT * FROM lake_events WHERE {where}),
     ok_days AS (SELECT event_date FROM src GROUP BY event_date
                 HAVING count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL OR category IS NULL
                          OR price IS NULL OR event_type IS NULL OR event_id IS NULL OR event_ts IS NULL
                          OR user_id < 0 OR product_id < 0
                          OR isnan(price) OR abs(price) >= 99999999.995) = 0),
     s AS (SELECT src.* FROM src JOIN ok_days USING (event_date)),
     d AS (
       SELECT event_date,
              (SELECT count(DISTINCT s2.user_id::BIGINT + k * 1000) FROM s s2, range(0, 10) t(k)
               WHERE s2.event_date = s.event_date)::BIGINT AS dau,
              (10 * count(*) FILTER (WHERE event_type = 'view'))::BIGINT AS views,
              (10 * count(*) FILTER (WHERE event_type = 'add_to_cart'))::BIGINT AS carts,
              (10 * count(*) FILTER (WHERE event_type = 'purchase'))::BIGINT AS purchases,
              (10 * coalesce(sum(price::DECIMAL(10,2)) FILTER (WHERE event_type = 'purchase'), 0))::DECIMAL(38,2) AS revenue
       FROM s GROUP BY event_date)
SELECT event_date, dau, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d ORDER BY event_date
"""


BACKFILL_SQL = _loaded_days_sql("event_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'")

RELOAD_RECENT_DAYS_SQL = _loaded_days_sql("event_date BETWEEN DATE '2026-09-28' AND DATE '2026-09-30'")

LOAD_DAY_CHECK_SQL = """
SELECT event_date, (10 * count(*))::BIGINT AS expected, (10 * count(*))::BIGINT AS loaded,
       (10 * count(*) FILTER (WHERE event_type IN ('view', 'add_to_cart', 'purchase')))::BIGINT AS in_agg,
       count(*) = count(*) FILTER (WHERE event_type IN ('view', 'add_to_cart', 'purchase')) AS ok
FROM lake_events WHERE event_date = DATE '2026-09-15' GROUP BY event_date
"""

LOAD_DAY_RERUN_SQL = """
SELECT event_date, (10 * count(*))::BIGINT AS facts, count(*)::BIGINT AS lake_rows, true AS ok
FROM lake_events WHERE event_date IN (DATE '2026-09-14', DATE '2026-09-15')
GROUP BY event_date ORDER BY event_date
"""

RELOAD_STALE_DAYS_SQL = """
WITH l AS (SELECT event_date, count(*) AS rows,
                  count(*) FILTER (WHERE user_id IS NULL OR product_id IS NULL OR category IS NULL OR price IS NULL
                                   OR event_type IS NULL OR event_id IS NULL OR event_ts IS NULL
                                   OR user_id < 0 OR product_id < 0 OR isnan(price)
                                   OR abs(price) >= 99999999.995) AS bad,
                  count(*) FILTER (WHERE event_type IN ('view', 'add_to_cart', 'purchase')) AS known
           FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date),
     f AS (SELECT event_date, count(*) AS n FROM fact_events GROUP BY event_date),
     todo AS (SELECT l.* FROM l LEFT JOIN f USING (event_date) WHERE coalesce(f.n, 0) <> 10 * l.rows)
SELECT event_date,
       CASE WHEN bad > 0 THEN 'refused' WHEN known = rows THEN 'loaded' ELSE 'check_failed' END AS status,
       CASE WHEN bad = 0 THEN 10 * rows END::BIGINT AS expected,
       CASE WHEN bad = 0 THEN 10 * rows END::BIGINT AS loaded,
       CASE WHEN bad = 0 THEN 10 * known END::BIGINT AS in_agg,
       CASE WHEN bad > 0 THEN bad || ' unloadable rows' END AS reason
FROM todo ORDER BY event_date
"""
