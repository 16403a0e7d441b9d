"""The event topic: bounded and streaming reads, and publishing.

The topic holds one record per event, keyed by user id, with a UTF-8 JSON
payload.  Reads return Spark's record columns (key, value, topic, partition,
offset, timestamp, timestampType renamed to timestamp_type), so any source with
that shape -- a Kafka topic or a Parquet dump of its records -- feeds the same
decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _records(df: DataFrame) -> DataFrame:
    return df.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               min_partitions: int | None = None) -> DataFrame:
    """Bounded read of the whole topic, from the earliest to the latest offset.

    ``min_partitions`` splits large topic partitions into several Spark tasks;
    records are keyed by user, so a very active user makes its topic partition
    much larger than the others.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return _records(reader.load())


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None,
                      starting_offsets: str = "earliest",
                      min_partitions: int | None = None) -> DataFrame:
    """The topic as a stream; ``starting_offsets`` applies only to the first start.

    Later starts resume from the checkpoint of the query that consumes the
    stream (after a lake rebuild, that is the rebuild's checkpoint).
    ``max_offsets_per_trigger`` bounds a micro-batch after an outage;
    ``min_partitions`` splits a hot topic partition over several tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return _records(reader.load())


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write messages (key, value and, if there, headers) to the topic.

    Every write waits for all in-sync replicas and runs the producer in
    idempotent mode, so a producer retry never stores a message twice.  A retried
    Spark task re-sends its whole partition; ``publish_once`` rules that out.
    """
    columns = [c for c in ("key", "value", "headers") if c in messages.columns]
    (
        messages.select(*columns)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("includeHeaders", "true")
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("kafka.max.in.flight.requests.per.connection", "5")
        .option("kafka.linger.ms", "50")
        .save()
    )


SOURCE_HEADER = "source-record"


def source_record(partition: str = "kafka_partition", offset: str = "kafka_offset") -> Column:
    """Names the record that an event came from: the identity of its message when it is published again."""
    return F.concat_ws("-", partition, offset)


def pending_messages(messages: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Messages (key, value, source) still to publish, each source record once, with the source as a header.

    Events of different records stay apart even if their payloads are equal.
    ``published`` holds the sources already on the topic.  Only the short source
    names are compared.
    """
    if published is not None:
        messages = messages.join(published.select("source"), "source", "left_anti")
    header = F.struct(F.lit(SOURCE_HEADER).alias("key"), F.col("source").cast("binary").alias("value"))
    return messages.dropDuplicates(["source"]).select("key", "value", F.array(header).alias("headers"))


def published_sources(records: DataFrame) -> DataFrame:
    """The source records named in the headers of topic records."""
    named = F.filter("headers", lambda h: h["key"] == SOURCE_HEADER)
    return records.where(F.size(named) > 0).select(named[0]["value"].cast("string").alias("source"))


def require_single_attempts(spark: SparkSession) -> None:
    """Raise if Spark may run a task twice, since each run sends the task's messages."""
    conf = spark.sparkContext.getConf()
    if conf.get("spark.task.maxFailures", "4") != "1" or conf.get("spark.speculation", "false") == "true":
        raise RuntimeError("publishing once needs spark.task.maxFailures=1 and spark.speculation=false; run the job again after a failure")


def publish_once(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the messages (key, value, source) not yet on the topic, each once.

    A failed job is simply run again: it sends what is missing.
    """
    spark = messages.sparkSession
    require_single_attempts(spark)
    records = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("includeHeaders", "true")
        .load()
    )
    publish(pending_messages(messages, published_sources(records)), bootstrap_servers, topic)
