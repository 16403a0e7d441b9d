"""Reports over the fact table, answered from the day-by-category rollup.

Each ``run_*`` function takes a folder of shop tables, builds the rollup of its
``fact_events`` (one partial aggregation over the facts, then a small merge)
and reads the report from it.  The SQL constants state the same reports over
the raw facts with exact distinct counts; tests compare both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import metrics, quality
from shoplake.operators.rollup import build_rollup, rollup_counts
from shoplake.sources.tables import read_fact_table


def _rollup(spark: SparkSession, folder: str) -> DataFrame:
    return build_rollup(read_fact_table(spark, folder))


def run_rollup_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup of all facts, one row per (event_date, category), states read out as counts."""
    return rollup_counts(_rollup(spark, folder)).orderBy("event_date", "category")


def run_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per day, merged from the per-category user states."""
    return metrics.daily_active_users(_rollup(spark, folder))


def run_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: views, cart additions, purchases and the two conversion percentages."""
    return metrics.daily_funnel(_rollup(spark, folder))


def run_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and category: views, cart additions, purchases and the two conversion percentages."""
    return metrics.category_funnel(_rollup(spark, folder))


def run_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The day report: active users, funnel counts, revenue, conversions and average check."""
    return metrics.daily_summary(_rollup(spark, folder))


ONE_DAY_SUMMARY_DAYS = (date(2026, 9, 12), date(2026, 9, 15))


def run_one_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The day report for 2026-09-12 and for 2026-09-15, one row per day, zeros for a day without facts."""
    rollup = _rollup(spark, folder)
    out = None
    for day in ONE_DAY_SUMMARY_DAYS:
        one = metrics.one_day_summary(rollup, day)
        out = one if out is None else out.unionByName(one)
    return out


def run_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, purchases, distinct buyers and average check per day and category."""
    return metrics.category_revenue(_rollup(spark, folder))


def run_category_period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, purchases, buyers and average check per category over all days, ranked by revenue."""
    return metrics.category_period_revenue(_rollup(spark, folder))


def run_overall_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period conversions and average check, to compare with expected shop behaviour."""
    return metrics.overall_funnel(_rollup(spark, folder))


def run_active_users_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users over each trailing seven-day window, from merged day states."""
    return metrics.active_users_range(_rollup(spark, folder), days=7)


def run_category_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per day and category, with each category's share of the day's users."""
    return metrics.category_daily_users(_rollup(spark, folder))


def run_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per day across categories, and their share of the day's users."""
    return metrics.daily_buyers(_rollup(spark, folder))


def run_dau_estimate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the rollup's daily active users stray from the exact distinct count."""
    facts = read_fact_table(spark, folder)
    return metrics.dau_estimate_audit(facts, build_rollup(facts))


def run_reconcile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, fact rows against the rollup's counter total; days on both sides only."""
    facts = read_fact_table(spark, folder)
    return quality.reconcile(facts, build_rollup(facts), how="inner")


def run_fact_events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per loaded day, to confirm a reload kept the day whole."""
    return quality.events_per_day(read_fact_table(spark, folder))


def run_fact_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded day, event ids found more than once and the rows beyond one per id."""
    return quality.fact_duplicate_ids(read_fact_table(spark, folder))


# The same reports in DuckDB SQL over a view ``fact_events`` of the raw facts.

ROLLUP_DAY_CATEGORY_SQL = """
SELECT event_date, category,
       count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
FROM fact_events GROUP BY event_date, category ORDER BY event_date, category
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(DISTINCT user_id)::BIGINT AS dau
FROM fact_events GROUP BY event_date ORDER BY event_date
"""

_DAILY_TOTALS = """
WITH d AS (
  SELECT event_date,
         count(DISTINCT user_id)::BIGINT AS dau,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
         coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
  FROM fact_events GROUP BY event_date)
"""

DAILY_FUNNEL_SQL = _DAILY_TOTALS + """
SELECT event_date, views AS total_views, carts AS total_carts, purchases AS total_purchases,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct
FROM d ORDER BY event_date
"""

CATEGORY_FUNNEL_SQL = """
WITH c AS (
  SELECT event_date, category,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM fact_events GROUP BY event_date, category)
SELECT event_date, category, views, carts, purchases,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct
FROM c ORDER BY event_date, category
"""

DAILY_SUMMARY_SQL = _DAILY_TOTALS + """
SELECT event_date, dau, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d ORDER BY event_date
"""

ONE_DAY_SUMMARY_SQL = """
WITH days(event_date) AS (VALUES (DATE '2026-09-12'), (DATE '2026-09-15')),
d AS (
  SELECT days.event_date,
         count(DISTINCT f.user_id)::BIGINT AS dau,
         count(f.event_type) FILTER (WHERE f.event_type = 'view')::BIGINT AS views,
         count(f.event_type) FILTER (WHERE f.event_type = 'add_to_cart')::BIGINT AS carts,
         count(f.event_type) FILTER (WHERE f.event_type = 'purchase')::BIGINT AS purchases,
         coalesce(sum(f.price) FILTER (WHERE f.event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
  FROM days LEFT JOIN fact_events f ON f.event_date = days.event_date
  GROUP BY days.event_date)
SELECT event_date, dau, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d ORDER BY event_date
"""

CATEGORY_REVENUE_SQL = """
SELECT event_date, category,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS total_revenue,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_buyers,
       round_even(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE
                  / nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) * 100, 0) / 100 AS avg_check
FROM fact_events GROUP BY event_date, category
ORDER BY event_date, total_revenue DESC, category
"""

CATEGORY_PERIOD_REVENUE_SQL = """
WITH c AS (
  SELECT category,
         coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS total_revenue,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_buyers
  FROM fact_events GROUP BY category)
SELECT category, total_revenue, total_purchases, total_buyers,
       round_even(total_revenue::DOUBLE / nullif(total_purchases, 0) * 100, 0) / 100 AS avg_check,
       (row_number() OVER (ORDER BY total_revenue DESC, category))::INTEGER AS rank
FROM c ORDER BY rank
"""

OVERALL_FUNNEL_SQL = """
WITH t AS (
  SELECT count(DISTINCT event_date)::BIGINT AS days,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
         coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38,2) AS revenue
  FROM fact_events)
SELECT days, views, carts, purchases, revenue,
       round_even(100.0 * carts / nullif(views, 0) * 10, 0) / 10 AS view_to_cart_pct,
       round_even(100.0 * purchases / nullif(carts, 0) * 10, 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM t
"""

ACTIVE_USERS_RANGE_SQL = """
WITH days AS (SELECT DISTINCT event_date FROM fact_events)
SELECT d.event_date,
       count(DISTINCT f.user_id)::BIGINT AS active_7d,
       count(DISTINCT f.event_date)::BIGINT AS days_with_data
FROM days d JOIN fact_events f
  ON f.event_date BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date
GROUP BY d.event_date ORDER BY d.event_date
"""

CATEGORY_DAILY_USERS_SQL = """
WITH c AS (SELECT event_date, category, count(DISTINCT user_id)::BIGINT AS users
           FROM fact_events GROUP BY event_date, category),
     d AS (SELECT event_date, count(DISTINCT user_id)::BIGINT AS dau FROM fact_events GROUP BY event_date)
SELECT c.event_date, c.category, c.users, d.dau,
       round_even(100.0 * c.users / nullif(d.dau, 0) * 10, 0) / 10 AS share_pct
FROM c JOIN d USING (event_date) ORDER BY c.event_date, c.category
"""

DAILY_BUYERS_SQL = _DAILY_TOTALS + """
SELECT event_date, buyers, dau,
       round_even(100.0 * buyers / nullif(dau, 0) * 10, 0) / 10 AS buyer_pct
FROM d ORDER BY event_date
"""

DAU_ESTIMATE_AUDIT_SQL = """
SELECT event_date, count(DISTINCT user_id)::BIGINT AS dau_exact,
       count(DISTINCT user_id)::BIGINT AS dau_estimate, 0.0::DOUBLE AS rel_error
FROM fact_events GROUP BY event_date ORDER BY event_date
"""

RECONCILE_DAILY_SQL = """
SELECT event_date, count(*)::BIGINT AS raw_events,
       (count(*) FILTER (WHERE event_type IN ('view', 'add_to_cart', 'purchase')))::BIGINT AS agg_events,
       count(*) = count(*) FILTER (WHERE event_type IN ('view', 'add_to_cart', 'purchase')) AS ok
FROM fact_events GROUP BY event_date ORDER BY event_date
"""

FACT_EVENTS_PER_DAY_SQL = """
SELECT event_date, count(*)::BIGINT AS events FROM fact_events GROUP BY event_date ORDER BY event_date
"""

FACT_DUPLICATE_IDS_SQL = """
WITH i AS (SELECT event_date, event_id, count(*) AS n FROM fact_events GROUP BY event_date, event_id)
SELECT event_date, (count(*) FILTER (WHERE n > 1))::BIGINT AS duplicated_events,
       (sum(n) - count(*))::BIGINT AS extra_rows
FROM i GROUP BY event_date ORDER BY event_date
"""
