"""Exact duplicates by sorting documents on their content.

White space is normalised, then Spark samples splitters, range-partitions the
texts and sorts each partition, spilling to disk where needed. Equal texts come
to lie side by side, so comparing each text in full with the one before it
finds them all. Texts are ordered by their first characters, then by a hash, so
the splitters stay short however long the texts are. The doc_id takes part in
the order: a text with very many copies is split over partitions like any other
rows, and the runs that touch a partition's ends are then joined by comparing
their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import read_table, stored

LEADING_CHARACTERS = 32

RUN_SCHEMA = pa.schema({
    "doc_id": pa.int64(), "keep_id": pa.int64(), "group_size": pa.int64(), "first": pa.bool_(),
    "text_sha256": pa.string(), "edge": pa.int64(), "edge_text": pa.string(),
})
RUN_COLUMNS = "doc_id long, keep_id long, group_size long, first boolean, text_sha256 string, edge long, edge_text string"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


class Run:
    """Adjacent rows with equal texts. Only their ids are held, not their texts."""

    def __init__(self, text: pa.StringScalar) -> None:
        self.text, self.ids = text, []

    def rows(self, edge: int | None = None) -> pa.RecordBatch:
        ids = pa.concat_arrays(self.ids)
        n, text = len(ids), self.text.as_py()
        first = np.zeros(n, bool)
        first[0] = True
        repeat = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
        edge_text = [None if edge is None else text] + [None] * (n - 1)
        digest = hashlib.sha256(text.encode()).hexdigest()
        return pa.record_batch([
            ids, repeat(ids[0].as_py(), pa.int64()), repeat(n, pa.int64()), pa.array(first), repeat(digest, pa.string()),
            repeat(edge, pa.int64()), pa.array(edge_text, pa.string()),
        ], schema=RUN_SCHEMA)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """RUN_SCHEMA rows of a partition of (doc_id, text) in which equal texts are neighbours, by doc_id."""
    partition = TaskContext.get().partitionId()
    run, at_start = None, True
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        if not len(texts):
            continue
        changes = np.flatnonzero(~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        done = []
        for start, end in zip([0, *changes], [*changes, len(texts)]):
            if run is None or start or not run.text.equals(texts[0]):
                if run is not None:
                    done.append(run.rows(2 * partition if at_start else None))
                    at_start = False
                run = Run(texts[int(start)])
            run.ids.append(ids[int(start) : int(end)])
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if run is not None:
        yield run.rows(2 * partition + (not at_start))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are identical after white space is normalised; a
    null text equals an empty one. keep_id is the smallest doc_id of the equal
    texts, and its row alone is kept: of rows that also share their doc_id, one.
    A null doc_id comes last. text_sha256 is that of the normalised text. An
    empty table gives an empty result, and other columns are not looked at.
    """
    leading = [F.substring("text", 1, LEADING_CHARACTERS), F.xxhash64("text")]
    by_id = F.col("doc_id").asc_nulls_last()
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    runs = texts.repartitionByRange(*leading, by_id).sortWithinPartitions(*leading, "text", by_id).mapInArrow(compare_neighbours, RUN_COLUMNS)
    runs = stored(runs, "text_runs")

    edges = runs.where("edge_text IS NOT NULL").select("edge", "edge_text", "keep_id", "group_size")
    joined = edges.groupBy("edge_text").agg(
        F.min("edge").alias("first_edge"), F.min_by("keep_id", "edge").alias("whole_id"), F.sum("group_size").alias("whole_size"))
    joined = edges.select("edge", "edge_text").join(joined, "edge_text").drop("edge_text")
    # At most two rows for each partition of the sort.
    whole = runs.join(F.broadcast(joined), "edge", "left")
    return whole.select(
        "doc_id", F.when(F.col("edge").isNull(), F.col("keep_id")).otherwise(F.col("whole_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("edge") == F.col("first_edge"), F.lit(True))).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that exact_duplicates keeps, with all their columns."""
    kept = exact_duplicates(documents, id_column, text_column).where("kept").select(
        F.col("doc_id").alias("__kept_id"), F.col("text_sha256").alias("__kept_digest"))
    marked = documents.withColumn("__digest", F.sha2(normalised(F.col(text_column)), 256))
    same = F.col(id_column).cast("long").eqNullSafe(F.col("__kept_id")) & (F.col("__digest") == F.col("__kept_digest"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_column, "__digest"]).drop("__digest")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a table folder, which equal document stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
