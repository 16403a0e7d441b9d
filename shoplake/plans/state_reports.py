"""Reports read from stored states, and searches in stored facts.

Each ``run_*`` function first stores what the report reads, from the facts of a
table folder, as a load would. The report itself doesn't read the facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.session import run_folder
from shoplake.operators import sales_states
from shoplake.operators.rollup import build_rollup
from shoplake.operators.span_states import active_users, all_spans, store_span_states, stored_days, read_span_states
from shoplake.sources.enquiries import look_up, write_enquiry_facts
from shoplake.sources.tables import read_fact_table
from shoplake.sources.warehouse import read_rollup, write_rollup


def run_active_users_any_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of every span between two days with data."""
    base = run_folder(spark, "active_users_any_span")
    write_rollup(build_rollup(read_fact_table(spark, folder)), f"{base}/rollup")
    store_span_states(read_rollup(spark, f"{base}/rollup"), f"{base}/spans")
    states = read_span_states(spark, f"{base}/spans")
    return active_users(states, all_spans(stored_days(states))).orderBy("first_date", "last_date")


def run_purchase_value_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of purchase prices per category, for each day and the whole period."""
    path = f"{run_folder(spark, 'purchase_value_spread')}/values"
    sales_states.value_states(read_fact_table(spark, folder)).write.parquet(path)
    return sales_states.purchase_value_spread(spark.read.parquet(path))


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products of each day and of the whole period."""
    path = f"{run_folder(spark, 'top_products')}/products"
    sales_states.product_states(read_fact_table(spark, folder)).write.parquet(path)
    return sales_states.top_products(spark.read.parquet(path))


def run_fact_lookup(spark: SparkSession, folder: str, user_id: int = 7) -> DataFrame:
    """All facts of one very active user, and of the product with the fewest facts."""
    path = f"{run_folder(spark, 'fact_lookup')}/enquiries"
    facts = read_fact_table(spark, folder)
    write_enquiry_facts(facts, path)
    rarest = facts.groupBy("product_id").count().orderBy("count", "product_id").first()
    found = look_up(spark, path, "user_id", user_id).select(F.lit("user").alias("enquiry"), "*")
    if rarest is None:
        return found
    return found.unionByName(look_up(spark, path, "product_id", rarest.product_id).select(F.lit("product").alias("enquiry"), "*"))


ACTIVE_USERS_ANY_SPAN_SQL = """
WITH d AS (SELECT DISTINCT event_date FROM fact_events)
SELECT a.event_date AS first_date, b.event_date AS last_date, count(DISTINCT f.user_id)::BIGINT AS active_users,
       count(DISTINCT f.event_date)::BIGINT AS days_with_data
FROM d a JOIN d b ON a.event_date <= b.event_date JOIN fact_events f ON f.event_date BETWEEN a.event_date AND b.event_date
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Exact where a day or the whole period has fewer purchases than the states hold exactly.
PURCHASE_VALUE_SPREAD_SQL = """
SELECT event_date, category, count(*)::BIGINT AS purchases, quantile_disc(price, 0.5) AS median_price, quantile_disc(price, 0.9) AS p90_price
FROM fact_events WHERE event_type = 'purchase' GROUP BY GROUPING SETS ((event_date, category), (category))
"""

TOP_PRODUCTS_SQL = """
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY purchases DESC, product_id)::INTEGER AS rank, product_id, purchases
FROM (SELECT event_date, product_id, count(*)::BIGINT AS purchases FROM fact_events WHERE event_type = 'purchase'
      GROUP BY GROUPING SETS ((event_date, product_id), (product_id)))
QUALIFY rank <= 10
"""

FACT_LOOKUP_SQL = """
SELECT 'user' AS enquiry, * FROM fact_events WHERE user_id = 7
UNION ALL
SELECT 'product', * FROM fact_events
WHERE product_id = (SELECT product_id FROM fact_events GROUP BY product_id ORDER BY count(*), product_id LIMIT 1)
"""
