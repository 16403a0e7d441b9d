"""The day-by-category rollup and its merge.

A rollup row holds, for one (event_date, category), theta sketches of the
distinct users and of the distinct buyers, the view, cart and purchase counts
and the purchase revenue.  Several partial rows may share a key: every reader
merges them (sketch union, sums), so any split of the facts into batches gives
the same metrics, and a compaction that merges rows changes none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import is_cart, is_purchase, is_view
from shoplake.functions.schemas import LG_NOM_ENTRIES, REVENUE_TYPE, ROLLUP_COLUMNS

KEYS = ["event_date", "category"]
COUNTERS = ["views", "carts", "purchases"]


def build_rollup(facts: DataFrame) -> DataFrame:
    """Partial rollup rows of a batch of facts, one per (event_date, category).

    Users are counted over all event types, unknown ones included; buyers over
    purchases only.  Counters match event types exactly.  Aggregation is partial
    per task before the shuffle, so a very active user or day costs one row per
    task, not one row per event.
    """
    user = F.col("user_id").cast("long")
    return facts.groupBy(*KEYS).agg(
        F.theta_sketch_agg(user, LG_NOM_ENTRIES).alias("users"),
        F.theta_sketch_agg(F.when(is_purchase(), user), LG_NOM_ENTRIES).alias("buyers"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_cart()).alias("carts"),
        F.count_if(is_purchase()).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(), F.col("price"))), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    ).select(*ROLLUP_COLUMNS)


def merged_states(rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rollup rows per ``keys``: sketches by union, counters and revenue by sum.

    The result keeps sketch columns, so it is itself a valid (coarser) rollup.
    """
    return rollup.groupBy(*keys).agg(
        F.theta_union_agg("users", LG_NOM_ENTRIES).alias("users"),
        F.theta_union_agg("buyers", LG_NOM_ENTRIES).alias("buyers"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )


def compact_rollup(rollup: DataFrame) -> DataFrame:
    """One row per (event_date, category), still holding mergeable sketches."""
    return merged_states(rollup, KEYS).select(*ROLLUP_COLUMNS)


def estimate(sketch_col: str) -> F.Column:
    """Distinct count held by a theta sketch column; 0 for a missing sketch."""
    return F.coalesce(F.theta_sketch_estimate(F.col(sketch_col)), F.lit(0)).cast("long")


def rollup_counts(rollup: DataFrame) -> DataFrame:
    """The rollup merged per (event_date, category), sketches read out as counts."""
    merged = merged_states(rollup, KEYS)
    return merged.select(
        *KEYS, estimate("users").alias("users"), estimate("buyers").alias("buyers"),
        *COUNTERS, "revenue",
    )
