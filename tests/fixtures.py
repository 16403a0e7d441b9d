"""A small hand-checkable set of shop events (made up for the tests).

Nine events over three days, with a user active in two categories, a tie that
rounds to even, and a day without purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.schemas import LAKE_SCHEMA

GOLDEN = [
    ("e01", 1, 10, "books", 100.00, "view", "2026-10-05T00:00:00"),
    ("e02", 1, 11, "sport", 200.00, "view", "2026-10-05T09:00:00"),
    ("e03", 2, 10, "books", 100.00, "view", "2026-10-05T10:00:00"),
    ("e04", 1, 10, "books", 100.00, "add_to_cart", "2026-10-05T11:00:00"),
    ("e05", 1, 10, "books", 100.10, "purchase", "2026-10-05T12:00:00"),
    ("e06", 1, 12, "books", 100.15, "purchase", "2026-10-05T13:00:00"),
    ("e07", 3, 11, "sport", 5000.00, "purchase", "2026-10-05T23:59:59"),
    ("e08", 2, 20, "home", 300.00, "add_to_cart", "2026-10-06T00:00:00"),
    ("e09", 1000, 21, "home", 400.00, "view", "2026-10-07T08:00:00"),
]


def lake_rows(spark: SparkSession, rows=GOLDEN, partition: int = 0) -> DataFrame:
    """Lake rows for the given events, offsets 0, 1, 2, ... on one partition."""
    data = []
    for i, (eid, user, product, category, price, etype, ts) in enumerate(rows):
        t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        data.append((eid, user, product, category, price, etype, t, partition, i, t.date()))
    return spark.createDataFrame(data, LAKE_SCHEMA)


def golden_facts(spark: SparkSession, rows=GOLDEN) -> DataFrame:
    from shoplake.operators.facts import to_facts

    return to_facts(lake_rows(spark, rows), loaded_at=dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def as_dicts(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def col_values(df: DataFrame, name: str) -> list:
    return [r[0] for r in df.select(F.col(name)).collect()]
