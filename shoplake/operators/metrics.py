"""Metrics read from the rollup.

Every metric re-aggregates the rollup it is given, so partial, repeated-batch
and compacted rollups answer alike.  Distinct users always come from merging
sketches, never from adding per-category counts.  Ratios are NULL when their
divisor is 0 and are rounded half to even: percentages to 1 decimal, average
checks to 2.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import percent, ratio
from shoplake.functions.schemas import LG_NOM_ENTRIES, REVENUE_TYPE
from shoplake.operators.rollup import COUNTERS, estimate, merged_states

SUMMARY_SCHEMA = (
    "event_date date, dau bigint, views bigint, carts bigint, purchases bigint, revenue decimal(38,2), "
    "view_to_cart_pct double, cart_to_purchase_pct double, avg_check double"
)
SUMMARY_COLUMNS = [
    "event_date", "dau", "views", "carts", "purchases", "revenue",
    "view_to_cart_pct", "cart_to_purchase_pct", "avg_check",
]


def _daily(rollup: DataFrame) -> DataFrame:
    return merged_states(rollup, ["event_date"])


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumn("view_to_cart_pct", percent(F.col("carts"), F.col("views"))).withColumn(
        "cart_to_purchase_pct", percent(F.col("purchases"), F.col("carts"))
    ).withColumn("avg_check", ratio(F.col("revenue"), F.col("purchases")))


def daily_active_users(rollup: DataFrame) -> DataFrame:
    """Distinct users per day; a user active in several categories counts once."""
    return _daily(rollup).select("event_date", estimate("users").alias("dau")).orderBy("event_date")


def daily_funnel(rollup: DataFrame) -> DataFrame:
    """Step totals per day with view-to-cart and cart-to-purchase percentages (not capped)."""
    d = _daily(rollup)
    return d.select(
        "event_date",
        F.col("views").alias("total_views"),
        F.col("carts").alias("total_carts"),
        F.col("purchases").alias("total_purchases"),
        percent(F.col("carts"), F.col("views")).alias("view_to_cart_pct"),
        percent(F.col("purchases"), F.col("carts")).alias("cart_to_purchase_pct"),
    ).orderBy("event_date")


def category_funnel(rollup: DataFrame) -> DataFrame:
    """Step totals and conversion percentages per day and category."""
    m = merged_states(rollup, ["event_date", "category"])
    return m.select(
        "event_date", "category", *COUNTERS,
        percent(F.col("carts"), F.col("views")).alias("view_to_cart_pct"),
        percent(F.col("purchases"), F.col("carts")).alias("cart_to_purchase_pct"),
    ).orderBy("event_date", "category")


def daily_summary(rollup: DataFrame) -> DataFrame:
    """The day report: active users, funnel counts, revenue, conversions and average check."""
    d = _daily(rollup).select("event_date", estimate("users").alias("dau"), *COUNTERS, "revenue")
    return _with_ratios(d).select(*SUMMARY_COLUMNS).orderBy("event_date")


def one_day_summary(rollup: DataFrame, day: date) -> DataFrame:
    """The day report for one day; a day without data gives zeros and NULL ratios."""
    d = rollup.where(F.col("event_date") == F.lit(day)).agg(
        F.theta_union_agg("users", LG_NOM_ENTRIES).alias("users"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )
    d = d.select(F.lit(day).cast("date").alias("event_date"), estimate("users").alias("dau"), *COUNTERS, "revenue")
    return _with_ratios(d).select(*SUMMARY_COLUMNS)


def category_revenue(rollup: DataFrame) -> DataFrame:
    """Revenue, purchases, distinct buyers and average check per day and category."""
    m = merged_states(rollup, ["event_date", "category"])
    return m.select(
        "event_date", "category",
        F.col("revenue").alias("total_revenue"),
        F.col("purchases").alias("total_purchases"),
        estimate("buyers").alias("total_buyers"),
        ratio(F.col("revenue"), F.col("purchases")).alias("avg_check"),
    ).orderBy("event_date", F.desc("total_revenue"), "category")


def category_period_revenue(rollup: DataFrame) -> DataFrame:
    """Revenue, purchases, distinct buyers and average check per category over all days, ranked.

    The ranking window runs over one row per category.
    """
    m = merged_states(rollup, ["category"])
    out = m.select(
        "category",
        F.col("revenue").alias("total_revenue"),
        F.col("purchases").alias("total_purchases"),
        estimate("buyers").alias("total_buyers"),
        ratio(F.col("revenue"), F.col("purchases")).alias("avg_check"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("category")))
    return out.withColumn("rank", rank.cast("int")).orderBy("rank")


def overall_funnel(rollup: DataFrame) -> DataFrame:
    """Whole-period funnel, revenue and average check in one row."""
    d = rollup.agg(
        F.count_distinct("event_date").alias("days"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )
    return _with_ratios(d).select(
        "days", *COUNTERS, "revenue", "view_to_cart_pct", "cart_to_purchase_pct", "avg_check"
    )


def category_daily_users(rollup: DataFrame) -> DataFrame:
    """Distinct users per day and category, and the category's share of the day's users."""
    m = merged_states(rollup, ["event_date", "category"])
    day_users = F.theta_sketch_estimate(
        F.theta_union_agg("users", LG_NOM_ENTRIES).over(Window.partitionBy("event_date"))
    )
    out = m.select("event_date", "category", estimate("users").alias("users"), day_users.cast("long").alias("dau"))
    return out.withColumn("share_pct", percent(F.col("users"), F.col("dau"))).orderBy("event_date", "category")


def daily_buyers(rollup: DataFrame) -> DataFrame:
    """Distinct buyers per day across categories and their share of the day's users."""
    d = _daily(rollup).select("event_date", estimate("buyers").alias("buyers"), estimate("users").alias("dau"))
    return d.withColumn("buyer_pct", percent(F.col("buyers"), F.col("dau"))).orderBy("event_date")


def active_users_range(rollup: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users over each trailing window of ``days`` days ending on a day with data.

    Each day's merged user state is sent to the ``days`` window ends it belongs
    to and the states are merged again per window end, so the work is spread
    over window ends instead of one ordered pass over all days.
    """
    per_day = merged_states(rollup, ["event_date"]).select("event_date", "users")
    spread = per_day.select(
        F.col("event_date").alias("source_date"), "users",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("lag"),
    ).withColumn("window_end", F.date_add(F.col("source_date"), F.col("lag")))
    windows = spread.groupBy("window_end").agg(
        F.theta_union_agg("users", LG_NOM_ENTRIES).alias("users"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.max(F.col("lag") == 0).alias("has_data"),
    )
    return windows.where(F.col("has_data")).select(
        F.col("window_end").alias("event_date"),
        estimate("users").alias("active_7d"),
        F.col("days_with_data").cast("long").alias("days_with_data"),
    ).orderBy("event_date")


def dau_estimate_audit(facts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Exact daily distinct users next to the rollup's estimate, with the relative error."""
    exact = facts.groupBy("event_date").agg(F.count_distinct("user_id").cast("long").alias("dau_exact"))
    est = daily_active_users(rollup).withColumnRenamed("dau", "dau_estimate")
    joined = exact.join(est, "event_date", "inner")
    rel = F.abs(F.col("dau_estimate") - F.col("dau_exact")).cast("double") / F.col("dau_exact")
    return joined.select("event_date", "dau_exact", "dau_estimate", rel.alias("rel_error")).orderBy("event_date")
