"""Data-quality audits over topic records, lake rows and facts.

Audits report problems; none of them removes rows.  Each is an aggregation with
partial (map-side) combining, so hot keys -- a very active user, an empty event
id shared by many rows, one busy day -- collapse to one row per task before any
shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import is_known_type
from shoplake.functions.schemas import LAKE_SCHEMA
from shoplake.operators.messages import decode_records, rows_where

# Largest absolute price that still fits decimal(10,2) after rounding to cents.
PRICE_LIMIT = 99999999.995


def event_count(events: DataFrame) -> DataFrame:
    """Number of rows, repeats and undated rows included."""
    return events.agg(F.count(F.lit(1)).alias("events"))


def events_per_day(events: DataFrame) -> DataFrame:
    """Rows per event day, repeats included; undated rows form a NULL day listed first."""
    return events.groupBy("event_date").agg(F.count(F.lit(1)).alias("events")).orderBy(
        F.asc_nulls_first("event_date")
    )


def event_type_mix(events: DataFrame) -> DataFrame:
    """Rows per event type as stored, and their share of all rows (1 decimal, half up).

    The total comes from a window over the per-type rows, one row per distinct type.
    """
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return counts.withColumn("pct", F.round(F.lit(100.0) * F.col("events") / total, 1)).orderBy(
        F.desc("events"), F.asc_nulls_first("event_type")
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Number of event ids found in two or more rows (ids, not surplus rows)."""
    per_id = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.count_if(F.col("n") > 1).cast("long").alias("duplicated_events"))


def fact_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Per day: ids in two or more rows, and rows beyond one per distinct id."""
    per_id = facts.groupBy("event_date", "event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("event_date").agg(
        F.count_if(F.col("n") > 1).cast("long").alias("duplicated_events"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
    ).orderBy("event_date")


def replayed_offsets(lake: DataFrame) -> DataFrame:
    """Per day: records (partition, offset) written more than once, and the surplus rows."""
    per_record = lake.groupBy("event_date", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_record.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if(F.col("n") > 1).cast("long").alias("replayed_records"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
    ).orderBy(F.asc_nulls_first("event_date"))


def bad_price(price: str = "price") -> F.Column:
    """A price that does not fit decimal(10,2) after rounding to cents."""
    p = F.col(price)
    return p.isNotNull() & ((F.abs(p) >= F.lit(PRICE_LIMIT)) | F.isnan(p))


def load_readiness(lake: DataFrame) -> DataFrame:
    """Per dated lake day, counts of rows that make a day load refuse, and whether it can load.

    Unknown event types are counted but do not block a load.
    """
    dated = lake.where(F.col("event_date").isNotNull())
    out = dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("event_type").isNull()).alias("null_type"),
        F.count_if(F.col("event_ts").isNull()).alias("null_time"),
        F.count_if((F.col("user_id") < 0) | (F.col("product_id") < 0)).alias("negative_id"),
        F.count_if(bad_price()).alias("bad_price"),
        F.count_if(F.col("event_type").isNotNull() & ~is_known_type()).alias("unknown_type"),
    )
    blocking = ["null_user", "null_product", "null_category", "null_price", "null_type", "null_time", "negative_id", "bad_price"]
    loadable = F.lit(True)
    for c in blocking:
        loadable = loadable & (F.col(c) == 0)
    return out.withColumn("loadable", loadable).orderBy("event_date")


def reconcile(facts: DataFrame, rollup: DataFrame, how: str = "inner") -> DataFrame:
    """Per day, fact rows against the rollup's counter total; ``ok`` when they agree.

    ``how="inner"`` keeps days present on both sides; ``how="full"`` also
    reports days missing on one side, with 0 for that side.
    """
    raw = facts.groupBy("event_date").agg(F.count(F.lit(1)).alias("raw_events"))
    agg = rollup.groupBy("event_date").agg(
        (F.sum("views") + F.sum("carts") + F.sum("purchases")).cast("long").alias("agg_events")
    )
    if how == "inner":
        joined = raw.join(agg, "event_date", "inner")
    elif how == "full":
        joined = raw.join(agg, "event_date", "full").select(
            "event_date",
            F.coalesce("raw_events", F.lit(0)).cast("long").alias("raw_events"),
            F.coalesce("agg_events", F.lit(0)).cast("long").alias("agg_events"),
        )
    else:
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    return joined.select(
        "event_date", "raw_events", "agg_events",
        (F.col("raw_events") == F.col("agg_events")).alias("ok"),
    ).orderBy("event_date")


def ingest_reconciliation(records: DataFrame) -> DataFrame:
    """Per topic partition: records, kept and dropped by ingestion, kept rows without a time."""
    d = decode_records(records)
    return d.groupBy(F.col("kafka_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ingested")).alias("kept"),
        F.count_if(~F.col("ingested")).alias("dropped"),
        F.count_if(F.col("ingested") & F.col("event_ts").isNull()).alias("null_time"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    ).orderBy("partition")


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per event day: kept records, those arriving after the day ended, after 72 h more, max delay."""
    decoded = decode_records(records, keep=("timestamp",))
    d = rows_where(decoded, F.col("ingested") & F.col("event_date").isNotNull(),
                   ["event_date", "event_ts", "timestamp"])
    next_midnight = F.timestamp_seconds((F.unix_date(F.col("event_date")).cast("long") + 1) * 86400)
    late_72h = F.timestamp_seconds((F.unix_date(F.col("event_date")).cast("long") + 4) * 86400)
    delay_hours = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_ts"))) / F.lit(3_600_000_000.0)
    return d.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("timestamp") >= next_midnight).alias("late"),
        F.count_if(F.col("timestamp") >= late_72h).alias("late_72h"),
        F.max(delay_hours).alias("max_delay_hours"),
    ).orderBy("event_date")


def stale_fact_days(lake: DataFrame, facts: DataFrame, multiplier: int = 10) -> DataFrame:
    """Per day in the lake or facts: whether the loaded facts still match the lake.

    status is 'missing' (lake rows, no facts), 'stale' (both, facts != lake*m),
    'orphan' (facts, no lake rows) or 'current'.
    """
    m = multiplier if multiplier > 1 else 1
    lake_days = lake.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lake_rows")
    )
    fact_days = facts.groupBy("event_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    j = lake_days.join(fact_days, "event_date", "full").select(
        "event_date",
        F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
    ).withColumn("expected", F.col("lake_rows") * F.lit(m))
    status = (
        F.when((F.col("fact_rows") == 0) & (F.col("lake_rows") > 0), "missing")
        .when((F.col("lake_rows") > 0) & (F.col("fact_rows") != F.col("expected")), "stale")
        .when((F.col("lake_rows") == 0) & (F.col("fact_rows") > 0), "orphan")
        .otherwise("current")
    )
    return j.withColumn("status", status).orderBy("event_date")


def day_availability(lake: DataFrame, start: date, end: date) -> DataFrame:
    """Each calendar day of [start, end] with its lake row count and whether it has data."""
    spark = lake.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("event_date")
    )
    counts = lake.where(F.col("event_date").between(F.lit(start), F.lit(end))).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events")
    )
    return days.join(counts, "event_date", "left").select(
        "event_date",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        (F.coalesce("events", F.lit(0)) > 0).alias("has_data"),
    ).orderBy("event_date")


def amplify_user_overlap(lake: DataFrame, multiplier: int = 10, user_step: int = 1000) -> DataFrame:
    """Per day: whether shifting users by k*user_step keeps the copies' users apart.

    Each distinct (day, user) is expanded to its ``multiplier`` shifted ids and
    counted per shifted id; a day's sources are the total count divided by the
    multiplier, its amplified users the number of shifted ids.
    """
    m = max(multiplier, 1)
    users = lake.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull()).select(
        "event_date", F.col("user_id").cast("long").alias("user_id")
    ).distinct()
    copies = users.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    shifted = copies.groupBy(
        "event_date", (F.col("user_id") + F.col("k").cast("long") * F.lit(user_step)).alias("amplified_user")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_day = shifted.groupBy("event_date").agg(
        (F.sum("n") / F.lit(m)).cast("long").alias("source_users"),
        F.count(F.lit(1)).cast("long").alias("amplified_users"),
    )
    return per_day.select(
        "event_date", "source_users", "amplified_users",
        (F.col("source_users") * F.lit(m)).cast("long").alias("expected_users"),
    ).withColumn("shared", F.col("expected_users") - F.col("amplified_users")).withColumn(
        "separate", F.col("shared") == 0
    ).orderBy("event_date")


def lake_schema_check(lake: DataFrame) -> DataFrame:
    """One row per expected lake column: present, right type, and the count of extra columns."""
    spark = lake.sparkSession
    actual = {f.name: f.dataType for f in lake.schema.fields}
    expected = [f.name for f in LAKE_SCHEMA.fields]
    extra = sum(1 for name in actual if name not in expected)
    rows = [
        (f.name, f.dataType.simpleString(), f.name in actual,
         f.name in actual and actual[f.name] == f.dataType, extra, i)
        for i, f in enumerate(LAKE_SCHEMA.fields)
    ]
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("type_ok", T.BooleanType()),
        T.StructField("extra_columns", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema).orderBy("position").drop("position")
