"""Mergeable states of purchases, kept beside the rollup: values per category, and the best-selling products.

Both are sketches. Partial rows may share a key, as in the rollup, and merging
them changes no report beyond the sketches' bounds: VALUE_ACCURACY keeps ranks
within about 0.3 % of the purchases, and exact up to so many; TRACKED_PRODUCTS
keeps counts within 0.1 % of them, and exact up to three quarters as many
products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import is_purchase

VALUE_ACCURACY = 1000
TRACKED_PRODUCTS = 8192


def value_states(facts: DataFrame) -> DataFrame:
    """(event_date, category, prices): a quantile state of purchase prices in cents per day and category."""
    cents = (F.col("price") * 100).cast("long")
    return facts.where(is_purchase()).groupBy("event_date", "category").agg(F.kll_sketch_agg_bigint(cents, VALUE_ACCURACY).alias("prices"))


def merge_value_states(states: DataFrame, keys: list[str]) -> DataFrame:
    return states.groupBy(*keys).agg(F.kll_merge_agg_bigint("prices", VALUE_ACCURACY).alias("prices"))


def purchase_value_spread(states: DataFrame) -> DataFrame:
    """Purchases, median and 90th percentile of their prices per day and category, and per category over all days (NULL day)."""
    whole = merge_value_states(states, ["category"]).withColumn("event_date", F.lit(None).cast("date"))
    rows = merge_value_states(states, ["event_date", "category"]).unionByName(whole)
    price = lambda share: (F.kll_sketch_get_quantile_bigint("prices", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return rows.select("event_date", "category", F.kll_sketch_get_n_bigint("prices").alias("purchases"),
                       price(0.5).alias("median_price"), price(0.9).alias("p90_price")).orderBy(F.asc_nulls_last("event_date"), "category")


def product_states(facts: DataFrame) -> DataFrame:
    """(event_date, products): a state of each day's most frequent products among its purchases."""
    return facts.where(is_purchase()).groupBy("event_date").agg(F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias("products"))


def top_products(states: DataFrame, most: int = 10) -> DataFrame:
    """The best-selling products of each day, and of all days together (NULL day), by purchases."""
    merge = F.expr(f"approx_top_k_combine(products, {TRACKED_PRODUCTS})").alias("products")
    rows = states.groupBy("event_date").agg(merge).unionByName(states.agg(merge).select(F.lit(None).cast("date").alias("event_date"), "products"))
    # Equal counts are put in order here, so all tracked products are read out, at most TRACKED_PRODUCTS a day.
    found = rows.select("event_date", F.explode(F.expr(f"approx_top_k_estimate(products, {TRACKED_PRODUCTS})")).alias("one")).select(
        "event_date", F.col("one.item").alias("product_id"), F.col("one.count").alias("purchases"))
    order = Window.partitionBy("event_date").orderBy(F.desc("purchases"), "product_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("event_date", "rank", "product_id", "purchases")
