"""Incremental rollup: each micro-batch of facts appends its own partial rollup rows.

A batch is written as one file under ``batches/stream=<id>/batch_id=<id>/``, which
appears whole when its write commits. ``foreachBatch`` is at-least-once: a batch
that is delivered again finds its file and is not written twice. The stream id is
derived from the checkpoint location, because batch ids restart at 0 under a new
checkpoint.

Compaction merges the rows of all committed batches with those it merged before,
into a new folder under ``merged/``. A version then names this folder and, for each
stream, the last batch that is in it. Readers take the merged rows and the batches
after it, so they see each batch once at any moment, while the stream goes on.
Merged batches are never read again; ``retired_folders`` lists them for the
storage's owner, who may remove them.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.schemas import ROLLUP_COLUMNS, ROLLUP_SCHEMA
from shoplake.operators.rollup import build_rollup, compact_rollup
from shoplake.sources.versions import current_version, files_at, publish_version
from shoplake.sources.warehouse import read_rollup, replace_rollup
from shoplake.streaming.triggers import DEFAULT_TRIGGER, with_trigger

PARTIAL_SCHEMA = T.StructType(
    ROLLUP_SCHEMA.fields + [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())]
)
MERGED = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("stream", T.StringType()), T.StructField("through_batch", T.LongType()),
])


def stream_id(checkpoint: str) -> str:
    """A short, stable id for the stream that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def append_partial_rollup(facts: DataFrame, store: str, batch_id: int, stream: str = "batch") -> None:
    """Write the partial rollup of one batch of facts as (stream, batch_id), unless it is there already."""
    folder = f"{store}/batches/stream={stream}/batch_id={batch_id}"
    if not files_at(facts.sparkSession, folder):
        # One row per day and category of the batch: one file holds them, and so commits them together.
        build_rollup(facts).repartition(1).write.mode("overwrite").parquet(folder)


def newer_batches(spark: SparkSession, store: str, merged: list) -> DataFrame:
    """The partial rows of the committed batches that are not merged yet; the folders of the others are not read."""
    batches = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{store}/batches")
    covered = [(F.col("stream") == row.stream) & (F.col("batch_id") <= row.through_batch) for row in merged]
    return batches.where(~reduce(lambda a, b: a | b, covered, F.lit(False)))


def read_partial_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The rollup as it is now, in the rollup's columns: merged rows and those of the batches after them."""
    _, merged = current_version(spark, f"{store}/versions", MERGED)
    rows = newer_batches(spark, store, merged).select(*ROLLUP_COLUMNS)
    return read_rollup(spark, merged[0].folder).unionByName(rows) if merged else rows


def start_rollup_stream(facts: DataFrame, store: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start appending one partial rollup per micro-batch of a fact stream."""

    owner = stream_id(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_partial_rollup(batch, store, batch_id, owner)

    writer = facts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def summary_input(lake_rows: DataFrame) -> DataFrame:
    """Decoded lake rows shaped for the rollup without a load: dated rows, prices in cents.

    Prices are rounded to cents per row and kept even when they exceed the fact
    table's decimal(10,2); NULL prices add nothing to revenue.
    """
    return lake_rows.where(F.col("event_date").isNotNull()).select(
        "event_date", "category", F.col("user_id").cast("long").alias("user_id"),
        "event_type", F.col("price").try_cast("decimal(28,2)").alias("price"),
    )


def compact_partials(spark: SparkSession, store: str) -> int:
    """Merge all committed batches into one row per (event_date, category); returns how many batches were merged.

    Only batches since the last compaction and its merged rows are read. A batch
    is complete once it can be listed, and batches run one after another, so all
    up to the last one listed are covered. Streams may append meanwhile. Without
    new batches nothing changes.
    """
    _, merged = current_version(spark, f"{store}/versions", MERGED)
    batches = newer_batches(spark, store, merged)
    # The listing made for these rows is the one they are counted and merged from.
    found = batches.select("stream", "batch_id").distinct().groupBy("stream").agg(F.max("batch_id"), F.count("*")).collect()
    if not found:
        return 0
    rows = batches.select(*ROLLUP_COLUMNS)
    folder = f"{store}/merged/{uuid.uuid4().hex}"
    replace_rollup(compact_rollup(read_rollup(spark, merged[0].folder).unionByName(rows) if merged else rows), folder)
    through = {row.stream: row.through_batch for row in merged} | {stream: last for stream, last, _ in found}
    publish_version(spark, f"{store}/versions", MERGED, [(folder, *item) for item in through.items()])
    return sum(count for *_, count in found)


def retired_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders of merged batches and of older merges, which no reader of the current version opens."""
    _, merged = current_version(spark, f"{store}/versions", MERGED)
    through = {row.stream: row.through_batch for row in merged}
    retired = set()
    for path in files_at(spark, f"{store}/batches"):
        folder = path.rsplit("/", 1)[0]
        stream, batch_id = (part.split("=", 1)[1] for part in folder.rsplit("/", 2)[1:])
        if int(batch_id) <= through.get(stream, -1):
            retired.add(folder)
    merges = {path.split("/event_date=")[0] for path in files_at(spark, f"{store}/merged")}
    return sorted(retired | {folder for folder in merges if not merged or not merged[0].folder.endswith(folder.rsplit("/", 1)[1])})
