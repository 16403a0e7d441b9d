"""What users do over time: visits, return after days, and the steps from view to purchase.

A very active user's events are combined before any of them is put in order, so
no task holds all events of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import is_cart, is_purchase, is_view, percent, utc_day_of

PAUSE_SECONDS = 30 * 60


def user_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: a user's events with pauses of at most 30 minutes between them.

    Events in one half-hour of the clock always share a visit, so they are summed
    first. Only these half-hours are then ordered and joined; a user has at most
    48 a day.
    """
    micros = F.unix_micros("event_ts")
    halves = events.where("user_id IS NOT NULL AND event_ts IS NOT NULL").groupBy(
        "user_id", F.floor(micros / F.lit(PAUSE_SECONDS * 1_000_000)).alias("half_hour")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(is_view()).alias("views"), F.count_if(is_cart()).alias("carts"), F.count_if(is_purchase()).alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.coalesce((pause > PAUSE_SECONDS * 1_000_000).cast("int"), F.lit(1))
    visits = halves.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *(F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases"))).drop("visit")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per day on which users were first seen and number of days after it: how many of them were active again."""
    days = events.where("user_id IS NOT NULL AND event_date IS NOT NULL").select("user_id", "event_date").distinct()
    users = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"), F.collect_set("event_date").alias("days"))
    after = users.select("cohort_date", F.explode("days").alias("day")).groupBy(
        "cohort_date", F.date_diff("day", "cohort_date").alias("days_after")).agg(F.count(F.lit(1)).alias("active_users"))
    # All of a cohort are active on day 0; the window runs over one row per day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return after.withColumn("cohort_users", size).select(
        "cohort_date", "days_after", "cohort_users", "active_users",
        percent(F.col("active_users"), F.col("cohort_users")).alias("retention_pct")).orderBy("cohort_date", "days_after")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Per day of first views: pairs of user and product viewed, then put in the cart, then bought."""
    pair = ["user_id", "product_id"]
    steps = events.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL")
    pairs = steps.groupBy(*pair).agg(F.min(F.when(is_view(), F.col("event_ts"))).alias("viewed_at"),
                                     F.max(F.when(is_purchase(), F.col("event_ts"))).alias("last_purchase")).where("viewed_at IS NOT NULL")
    carts = steps.where(is_cart()).select(*pair, "event_ts").distinct()
    carted = pairs.join(carts, pair, "left").groupBy(*pair).agg(
        F.min("viewed_at").alias("viewed_at"), F.min("last_purchase").alias("last_purchase"),
        F.min(F.when(F.col("event_ts") >= F.col("viewed_at"), F.col("event_ts"))).alias("carted_at"))
    counts = carted.groupBy(utc_day_of(F.col("viewed_at")).alias("first_view_date")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("carted_at").alias("carted"),
        F.count_if(F.col("last_purchase") >= F.col("carted_at")).alias("bought"))
    return counts.select("*", percent(F.col("carted"), F.col("viewed")).alias("view_to_cart_pct"),
                         percent(F.col("bought"), F.col("carted")).alias("cart_to_purchase_pct")).orderBy("first_view_date")


def bought_together(events: DataFrame) -> DataFrame:
    """Per pair of products with a common buyer: buyers of both and of each, and how far that is above chance (lift).

    How often and when a user bought a product doesn't matter. A very active
    user adds at most one row for each pair of products, and such rows are
    counted where they arise.
    """
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    bought = events.where(is_purchase() & known).select("user_id", "product_id").distinct()
    buyers = bought.agg(F.count_distinct("user_id")).first()[0]
    of = lambda name: bought.select("user_id", F.col("product_id").alias(name))
    pairs = of("product_a").join(of("product_b"), "user_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("buyers_both"))
    for name in ("a", "b"):
        sizes = bought.groupBy(F.col("product_id").alias(f"product_{name}")).agg(F.count(F.lit(1)).alias(f"buyers_{name}"))
        pairs = pairs.join(sizes, f"product_{name}")
    lift = F.col("buyers_both").cast("double") * buyers / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift"))
