"""Document quality by a factorisation machine over words and structure.

The features of a text are its hashed words, weighted by frequency, and its
structure: length, shares of capitals, digits, symbols and line ends, word
length and repetition, each as one of 16 levels. The machine adds a learned
interaction for every pair of features, as the product of two short vectors.
The sum over all pairs equals half of (the square of the summed vectors less
the sum of their squares), so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import U64, chunks, counted, hashed_words, text_bytes
from shoplake.llm.sampling import class_sample, remainder
from shoplake.llm.storage import read_table

ROWS_PER_CLASS = 4000
"""The model is fitted on at most about this many labelled documents of each class."""
THRESHOLD = 0.3
WORD_FEATURES, LEVELS, FACTORS = 1 << 15, 16, 8
SCORED_AT_ONCE = 500
EPOCHS, BATCH, RATE = 6, 64, 0.1


def byte_group(*ranges: tuple[int, int]) -> np.ndarray:
    return np.isin(np.arange(256), [b for low, high in ranges for b in range(low, high + 1)])


CAPITALS, LETTERS = byte_group((65, 90)), byte_group((65, 90), (97, 122), (128, 255))
DIGITS, LINE_ENDS = byte_group((48, 57)), byte_group((10, 10))
SYMBOLS = byte_group((33, 47), (58, 64), (91, 96), (123, 126))
STRUCTURE = 8


@dataclass
class Features:
    """Sparse rows: feature numbers and values of all texts, and where each text begins."""

    index: np.ndarray
    value: np.ndarray
    start: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        ends = np.append(self.start[1:], len(self.index))
        parts = [slice(self.start[i], ends[i]) for i in chosen]
        lengths = [p.stop - p.start for p in parts]
        return Features(np.concatenate([self.index[p] for p in parts]), np.concatenate([self.value[p] for p in parts]),
                        np.cumsum([0, *lengths[:-1]]))


def features(texts: pa.Array) -> Features:
    """The features of each text; a null or empty text has structure features only."""
    index, value, lengths = [], [], []
    for first, last in chunks(texts):
        data, offsets = text_bytes(texts[first:last])
        words, at = hashed_words(data, offsets)
        words = (words % U64(WORD_FEATURES)).astype(np.int64)
        count = lambda group: counted(group, data, offsets)
        size, letters, n_words = np.diff(offsets), count(LETTERS), np.diff(at)
        share = lambda part, whole: part / np.maximum(whole, 1)
        distinct, top = np.zeros(last - first), np.zeros(last - first)
        found = []
        for i in range(last - first):
            own, times = np.unique(words[at[i] : at[i + 1]], return_counts=True)
            found.append((own, times / np.sqrt((times * times).sum())))
            if len(own):
                distinct[i], top[i] = len(own), times.max()
        levels = np.sqrt(np.stack([
            np.log2(size + 1) / 24, share(count(CAPITALS), letters), share(count(DIGITS), size), share(count(SYMBOLS), size),
            share(count(LINE_ENDS), n_words), share(size, n_words) / 64, share(distinct, n_words), share(top, n_words),
        ], axis=1))
        levels = np.minimum(levels * LEVELS, LEVELS - 1).astype(np.int64)
        structure = WORD_FEATURES + np.arange(STRUCTURE) * LEVELS + levels
        for (own, weight), other in zip(found, structure):
            index += (own, other)
            value += (weight, np.ones(STRUCTURE))
            lengths.append(len(own) + STRUCTURE)
    if not index:
        return Features(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    return Features(np.concatenate(index), np.concatenate(value), np.cumsum([0, *lengths[:-1]]))


class FactorisationMachine:
    """A logistic model with an intercept, a weight and a vector of FACTORS numbers for each feature."""

    def __init__(self, table: np.ndarray | None = None) -> None:
        size = WORD_FEATURES + STRUCTURE * LEVELS + 1
        if table is None:
            table = np.random.default_rng(0).normal(0, 0.01, (size, FACTORS + 1)).astype(np.float32)
            table[:, 0] = 0
        self.table = table

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scores before the logistic function, the weighted rows of the table, and their sums."""
        weighted = self.table[x.index] * x.value[:, None]
        sums = np.add.reduceat(weighted, x.start)
        squares = np.add.reduceat(weighted[:, 1:] ** 2, x.start)
        return self.table[-1, 0] + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2, weighted, sums

    def scores(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each row."""
        parts = np.array_split(np.arange(len(x.start)), len(x.start) // SCORED_AT_ONCE + 1)
        raw = np.concatenate([self.parts(x.rows(part))[0] if len(part) else np.zeros(0) for part in parts])
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, x: Features, labels: np.ndarray) -> None:
        """Minimise the logistic loss, each class weighing the same, by adaptive gradient steps."""
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        rng, seen = np.random.default_rng(1), np.full(self.table.shape, 1e-6)
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for chosen in np.split(order, range(BATCH, len(order), BATCH)):
                part = x.rows(chosen)
                raw, weighted, sums = self.parts(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
                row = np.repeat(np.arange(len(chosen)), np.diff(np.append(part.start, len(part.index))))
                slope = sums[row] - weighted
                slope[:, 0] = 1
                slope *= (error[row] * part.value)[:, None]
                gradient = np.zeros_like(self.table)
                np.add.at(gradient, part.index, slope.astype(np.float32))
                gradient[-1, 0] = error.sum()
                seen += gradient**2
                self.table -= (RATE * gradient / np.sqrt(seen)).astype(np.float32)


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fitted table as one binary value, from all rows of (text, label)."""
    machine, parts, labels = FactorisationMachine(), [], []
    for batch in batches:
        if len(batch):
            parts.append(features(batch.column("text")))
            labels.append(batch.column("label").to_numpy())
    if parts:
        sizes = np.cumsum([0, *(len(p.index) for p in parts[:-1])])
        whole = Features(np.concatenate([p.index for p in parts]), np.concatenate([p.value for p in parts]),
                         np.concatenate([p.start + n for p, n in zip(parts, sizes)]))
        machine.fit(whole, np.concatenate(labels))
    yield pa.record_batch({"table": pa.array([machine.table.tobytes()], pa.binary())})


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> FactorisationMachine:
    """A machine fitted on a bounded sample of the labelled documents outside the held-out fifth.

    labels has doc_id and quality, 0 or 1; rows with another or no quality are
    ignored. The sample is fetched by a broadcast of its ids, about two times
    ROWS_PER_CLASS, and fitted in one task. Without labels every score is near 0.5.
    """
    labels = labels.where("quality IN (0, 1)").where(remainder("doc_id", 5) != 0)
    chosen = class_sample(labels, "doc_id", "quality", ROWS_PER_CLASS)
    chosen = chosen.select(F.col("doc_id").alias("__id"), F.col("quality").cast("double").alias("label"))
    texts = documents.select(F.col(id_column).alias("__id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "__id").select("text", "label")
    table = rows.repartition(1).mapInArrow(fit_batches, "table binary").first()
    return FactorisationMachine(np.frombuffer(table[0], np.float32).reshape(-1, FACTORS + 1).copy() if table else None)


def quality_score(text: Column, machine: FactorisationMachine) -> Column:
    """The probability, 0 to 1, that a text is of label 1; null and empty texts are scored too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(features(texts)), pa.float64())

    return score(text.cast("string"))


def drop_low_quality(documents: DataFrame, machine: FactorisationMachine, text_column: str = "text") -> DataFrame:
    """The rows whose text scores at least THRESHOLD, with all their columns."""
    return documents.where(quality_score(F.col(text_column), machine) >= THRESHOLD)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document of a table folder."""
    documents = read_table(spark, folder, "documents")
    machine = fit_quality(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", quality_score(F.col("text"), machine).alias("score"))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
