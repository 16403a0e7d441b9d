"""Declared schemas of the shop's tables.

Topic records carry JSON event payloads; the lake holds decoded events
partitioned by event day; the fact table holds loaded (typed) events; the rollup
holds mergeable day-by-category partial aggregates.
"""

from pyspark.sql import types as T

# Theta sketch size (log2 of nominal entries) used for every distinct-user state.
# Sketches are exact up to 65,536 distinct ids per state and about 0.4% off
# beyond; states built and merged with different sizes must not be mixed.
LG_NOM_ENTRIES = 16

# Event types counted by the funnel.  Matching is exact: case and spaces matter.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Decimal type of fact prices and the largest price it can hold.
PRICE_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(38,2)"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Fields of the JSON payload.  event_ts stays text here and is parsed afterwards.
EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.StringType()),
])

LAKE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("event_date", T.DateType()),
])
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

FACT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

ROLLUP_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("buyers", T.BinaryType()),
    T.StructField("views", T.LongType()),
    T.StructField("carts", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]
