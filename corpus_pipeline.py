"""From raw documents to training sequences.

The stages run in this order, each on all that the one before it kept:

1. quality: documents that the classifier rejects go;
2. exact duplicates: of equal texts the one with the smallest doc_id stays;
3. near duplicates: of each group of similar texts one document stays;
4. repeated text: passages that an earlier document has already go;
5. packing: what is left becomes token sequences of fixed length.

The first four return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.byte_pairs import read_definition
from shoplake.llm.exact_duplicates import drop_exact_duplicates
from shoplake.llm.near_duplicates import drop_near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import drop_low_quality, fit_quality
from shoplake.llm.repeated_text import drop_repeated_text
from shoplake.llm.storage import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, read_definition())


STAGES = [
    ("quality", keep_good_documents),
    ("exact_duplicates", keep_distinct_texts),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_text", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table of a folder; each earlier stage is stored on the way."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
