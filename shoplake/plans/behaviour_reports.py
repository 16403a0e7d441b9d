"""Reports on users' behaviour over a folder of shop tables, and the same in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import behaviour
from shoplake.sources.tables import read_lake_table


def run_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every user, separated by more than 30 minutes without an event."""
    return behaviour.user_sessions(read_lake_table(spark, folder))


def run_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many users come back one, two or more days after the day they were first seen."""
    return behaviour.retention_cohorts(read_lake_table(spark, folder))


def run_ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users put in the cart after viewing them, and bought after that."""
    return behaviour.ordered_funnel(read_lake_table(spark, folder))


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought by the same users, and how much more often than by chance."""
    return behaviour.bought_together(read_lake_table(spark, folder))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM lake_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*)::BIGINT AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS buyers_both, any_value(sx.n) AS buyers_a, any_value(sy.n) AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (any_value(sx.n) * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id < y.product_id
JOIN s sx ON sx.product_id = x.product_id JOIN s sy ON sy.product_id = y.product_id
GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, event_ts, event_type,
                  event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
           FROM lake_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
     s AS (SELECT *, sum(CASE WHEN pause <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                     OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM s GROUP BY user_id, visit
"""

RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, event_date FROM lake_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
     c AS (SELECT user_id, min(event_date) AS cohort_date FROM d GROUP BY user_id),
     n AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY cohort_date)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_after, any_value(cohort_users)::BIGINT AS cohort_users,
       count(*)::BIGINT AS active_users, round_even(1000.0 * count(*) / any_value(cohort_users), 0) / 10 AS retention_pct
FROM d JOIN c USING (user_id) JOIN n USING (cohort_date) GROUP BY 1, 2 ORDER BY 1, 2
"""

ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT * FROM lake_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
     v AS (SELECT user_id, product_id, min(event_ts) AS viewed_at FROM e WHERE event_type = 'view' GROUP BY ALL),
     c AS (SELECT user_id, product_id, viewed_at,
                  (SELECT min(event_ts) FROM e WHERE e.user_id = v.user_id AND e.product_id = v.product_id
                   AND event_type = 'add_to_cart' AND event_ts >= viewed_at) AS carted_at FROM v),
     b AS (SELECT *, EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
                             AND event_type = 'purchase' AND event_ts >= carted_at) AS bought FROM c),
     n AS (SELECT (viewed_at AT TIME ZONE 'UTC')::DATE AS first_view_date, count(*)::BIGINT AS viewed,
                  count(carted_at)::BIGINT AS carted, count(*) FILTER (WHERE bought)::BIGINT AS bought FROM b GROUP BY 1)
SELECT *, round_even(1000.0 * carted / viewed, 0) / 10 AS view_to_cart_pct,
       round_even(1000.0 * bought / nullif(carted, 0), 0) / 10 AS cart_to_purchase_pct
FROM n ORDER BY first_view_date
"""
