"""Seeded synthetic shop events generated on the executors.

Each row comes from ``spark.range``; every field is a hash of (seed, row id,
field), so the same call always gives the same events, in any partitioning.
Fields are drawn independently: a product has no fixed category or price.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import uuid_text

# Categories of the generated catalogue.
CATEGORIES = ["electronics", "clothing", "books", "home", "sport"]
# Event types and their weights in percent: 70 views, 20 cart additions, 10 purchases.
EVENT_TYPE_WEIGHTS = [("view", 70), ("add_to_cart", 20), ("purchase", 10)]
# Users 1..1000, products 1..200, prices 100.00..5000.00, events up to 3 days old.
MAX_USER = 1000
MAX_PRODUCT = 200
MIN_PRICE, MAX_PRICE = 100.0, 5000.0
MAX_AGE_SECONDS = 3 * 24 * 60 * 60


def _draw(seed: int, field: str, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def generate_events(spark: SparkSession, n: int, as_of: datetime, seed: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """``n`` events with the event schema, timestamped up to three days before ``as_of``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return events_from_ids(ids, as_of, seed)


def generate_event_stream(spark: SparkSession, rows_per_batch: int, as_of: datetime, seed: int = 0) -> DataFrame:
    """An endless stream of generated events, ``rows_per_batch`` per micro-batch.

    Uses the ``rate-micro-batch`` source, whose row numbers are fixed per batch,
    so a replayed batch regenerates the same events.
    """
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .load()
        .select(F.col("value").alias("id"))
    )
    return events_from_ids(rate, as_of, seed)


def events_from_ids(ids: DataFrame, as_of: datetime, seed: int = 0) -> DataFrame:
    """Generated events for a DataFrame of row ids in column ``id``."""
    pct = _draw(seed, "type", 100)
    bound = 0
    branches = []
    for name, weight in EVENT_TYPE_WEIGHTS:
        bound += weight
        branches.append((bound, name))
    event_type = F.when(pct < branches[0][0], branches[0][1])
    for b, name in branches[1:]:
        event_type = event_type.when(pct < b, name)
    cents = int((MAX_PRICE - MIN_PRICE) * 100) + 1
    age = _draw(seed, "age", MAX_AGE_SECONDS + 1)
    ts = F.timestamp_seconds(F.lit(int(as_of.timestamp())) - age)
    return ids.select(
        uuid_text(F.md5(F.concat_ws("|", F.lit(seed), F.lit("id"), F.col("id").cast("string")))).alias("event_id"),
        (_draw(seed, "user", MAX_USER) + 1).cast("int").alias("user_id"),
        (_draw(seed, "product", MAX_PRODUCT) + 1).cast("int").alias("product_id"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), (_draw(seed, "category", len(CATEGORIES)) + 1).cast("int")).alias("category"),
        ((F.lit(int(MIN_PRICE * 100)) + _draw(seed, "price", cents)) / F.lit(100.0)).alias("price"),
        event_type.alias("event_type"),
        ts.alias("event_ts"),
    )
