"""Projection of lake rows onto the fact table's typed columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_COLUMNS, PRICE_TYPE


def to_facts(events: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Fact rows: ids widened to bigint, decimal price, whole-second time, load time.

    ``price`` is rounded half up to cents and is NULL when it does not fit
    ``decimal(10,2)``.  ``loaded_at`` is one value for the whole run; pass it
    explicitly to keep retries and re-reads consistent.
    """
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.date_trunc("second", F.current_timestamp())
    return events.select(
        F.col("event_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("category"),
        F.col("price").try_cast(PRICE_TYPE).alias("price"),
        F.col("event_type"),
        F.date_trunc("second", F.col("event_ts")).alias("event_ts"),
        F.col("event_date"),
        stamp.alias("loaded_at"),
    ).select(*FACT_COLUMNS)
