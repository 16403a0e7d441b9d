"""Decoding topic records into lake rows, and encoding events as records.

Decoding keeps a record exactly when its payload, read as UTF-8, is a JSON
object with a non-null ``event_id``.  Fields of the wrong JSON type become NULL
and the row survives; category and event type are kept as sent; event times are
ISO-8601 texts with an optional fraction and zone, zone-less texts meaning UTC.
Nothing is de-duplicated: a redelivered record gives another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from shoplake.functions.columns import utc_day_of
from shoplake.functions.schemas import EVENT_JSON_SCHEMA, LAKE_COLUMNS

PAYLOAD_FIELDS = ["event_id", "user_id", "product_id", "category", "price", "event_type"]


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_payload(value: str | Column = "value", schema: StructType = EVENT_JSON_SCHEMA) -> Column:
    """The payload parsed against the event schema (a struct, fields NULL when absent); NULL unless it is one JSON object.

    Spark's parser stops after the first value of a text.  The payload is
    therefore parsed as the only element of a list with another entry after it:
    text left over or missing breaks the list, the entry or their number.
    """
    col = F.col(value) if isinstance(value, str) else value
    text = F.concat(F.lit('{"payload":['), col.cast("string"), F.lit('],"end":[]}'))
    lists = F.from_json(text, MapType(StringType(), ArrayType(schema)), STRICT_JSON)
    alone = lambda x: (F.size(x) == 2) & (F.size(x["end"]) == 0) & (F.size(x["payload"]) == 1)
    # A lambda over a list of one names the parsed text, so that it is parsed once.
    return F.transform(F.array(lists), lambda x: F.when(alone(x), x["payload"][0]))[0]


_ISO_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; NULL unless the whole text is a date and a time in seconds.

    A fraction and a zone (Z or +HH:MM) may follow; text without a zone is read
    as UTC whatever the session time zone.
    """
    zoned = F.when(text.rlike(_ISO_TIME + _ZONE), text).when(text.rlike(_ISO_TIME + r"\z"), F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its decoded fields and an ``ingested`` flag.

    ``keep`` names record columns carried along (for example ``timestamp``).
    """
    payload = parsed_payload("value")
    extra = [F.col(c) for c in keep]
    return (
        records.select(payload.alias("e"), F.col("partition"), F.col("offset"), *extra)
        .select(
            *[F.col(f"e.{name}").alias(name) for name in PAYLOAD_FIELDS],
            parse_event_time(F.col("e.event_ts")).alias("event_ts"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            *[F.col(c) for c in keep],
        )
        .withColumn("event_date", utc_day_of(F.col("event_ts")))
        .withColumn("ingested", F.col("event_id").isNotNull())
    )


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` where ``condition`` holds, tested on computed values.

    A plain ``where`` on a field of the parsed payload is pushed below the
    projection that parses it, so Spark would parse every payload twice (once
    for the test, once for the fields).  Selecting through a generator keeps the
    test on the already parsed row: one parse per record.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lake rows for the records that ingestion keeps, in the lake's column order."""
    decoded = decode_records(records, keep)
    return rows_where(decoded, F.col("ingested"), [*LAKE_COLUMNS, *keep])


def with_sent_texts(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The records with further payload fields as columns: their text as sent, NULL if a field is missing, null or no text."""
    payload = F.try_parse_json(F.col("value").cast("string"))

    def text(field: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(payload, f"$.{field}", "variant")) == "STRING"
        return F.when(is_text, F.try_variant_get(payload, f"$.{field}", "string"))

    return records.withColumns({field: text(field) for field in fields})


def dropped_records(records: DataFrame) -> DataFrame:
    """Records that ingestion drops, with their payload as text for inspection."""
    payload = parsed_payload("value")
    return records.where(payload.getField("event_id").isNull()).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("payload")
    )


def message_view(records: DataFrame) -> DataFrame:
    """Each record's payload as text, with its partition and offset."""
    return records.select(F.col("value").cast("string").alias("json"), "partition", "offset")


def event_time_text(ts: Column) -> Column:
    """Event time as UTC ISO text in whole seconds, without a zone (yyyy-MM-ddTHH:mm:ss).

    Built from epoch seconds, so the text is the same whatever the session time zone.
    """
    secs = F.unix_seconds(ts)
    day = F.floor(secs / F.lit(86400)).cast("int")
    sod = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.pmod(F.floor(sod / 60), F.lit(60))), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic messages for events: key = user id as decimal text, value = JSON payload.

    NULL fields are written as JSON null, so a decoder sees every field.
    ``keep`` names event columns carried along.
    """
    payload = F.struct(
        *[F.col(name) for name in PAYLOAD_FIELDS],
        event_time_text(F.col("event_ts")).alias("event_ts"),
    )
    return events.select(
        F.col("user_id").cast("string").cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        *keep,
    )


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add consecutive numbers 0, 1, 2, ... to the rows of ``df``.

    Rows are numbered per input partition and each partition is offset by the
    sizes of the partitions before it; only the per-partition counts (one row
    per partition) are brought together, so no task ever holds all rows.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + position).cast("long"))
        .drop("_part", "_mono", "_start")
    )


def as_records(messages: DataFrame, partition: int = 0, topic: str = "shop_events") -> DataFrame:
    """Give encoded messages record columns: one partition, offsets 0, 1, 2, ..."""
    numbered = with_row_number(messages, "offset")
    return numbered.select(
        "key", "value", F.lit(topic).alias("topic"), F.lit(partition).alias("partition"),
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
    )
