"""Toxic documents, found by their likeness to labelled examples.

A bounded sample of labelled documents are the examples. The words that are
clearly more common under one label than under the other span the space of
comparison; there, each document has a TF-IDF vector, whose document frequencies
are counted over the whole corpus. A document is compared by cosine with the
examples, and the nearest ones vote, the nearer the more. How often such votes
were right among the examples themselves turns a vote into a probability. The
neighbours are returned as evidence.

The nearest examples are found exactly by an inverted index in blocks. For every
word and block it knows the largest weight, which bounds the similarity of all
examples of a block; blocks that cannot hold a neighbour are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shoplake.llm.hashing import U64, chunks, contained, hashed_words, ranges, text_bytes
from shoplake.llm.sampling import class_sample, remainder
from shoplake.llm.storage import read_table, stored

EXAMPLES_PER_LABEL = 2000
NEIGHBOURS = 10
THRESHOLD = 0.7
LEAST_EXAMPLES, LEAST_DIFFERENCE = 5, 5.0
"""A word counts if so many examples hold it, and if its share differs between the labels by more than so many standard errors."""
BLOCK = 64
VOTE_POWER, PRIOR_WEIGHT = 4, 0.5
"""The nearest example's vote weighs its similarity, and the weight of the others falls with this power of theirs; the
general share of toxic documents weighs PRIOR_WEIGHT."""

SCORED_BY_A_TASK = 10_000

NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
FOUND = StructType().add("words", ArrayType(IntegerType())).add("times", ArrayType(IntegerType()))
NEIGHBOUR = StructType().add("doc_id", "long").add("similarity", "double").add("toxic", "integer")
SCORED = StructType().add("score", "double").add("evidence", ArrayType(NEIGHBOUR))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, runs of letters in any case, and the number of the text that each is in."""
    words, text = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    for first, last in chunks(texts):
        found, at = hashed_words(*text_bytes(texts[first:last]), separators=NOT_LETTERS)
        words.append(found)
        text.append(np.repeat(np.arange(first, last), np.diff(at)))
    return np.concatenate(words), np.concatenate(text)


def counted_words(text: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, ...]:
    """The distinct pairs of text and word number, in order, and how often each occurs."""
    pairs, times = np.unique(text * max(n_words, 1) + word, return_counts=True)
    return *np.divmod(pairs, max(n_words, 1)), times


def lists(text: np.ndarray, values: np.ndarray, n_texts: int) -> pa.Array:
    """One list of values for each text, from values in the order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)), pa.array(values))


def choose_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All examples (doc_id, text, toxic) with the words, and their frequencies, that tell the labels apart."""
    rows = pa.Table.from_batches(list(batches), pa.schema({"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()})).combine_chunks()
    if not len(rows):
        return
    hashes, text = words_of(rows["text"].chunk(0))
    distinct, word = np.unique(hashes, return_inverse=True)
    text, word, times = counted_words(text, word, len(distinct))
    toxic = rows["toxic"].to_numpy() == 1
    share = np.bincount(word, minlength=len(distinct)) / len(rows)
    among_toxic = np.bincount(word, toxic[text], minlength=len(distinct))
    error = np.sqrt(share * (1 - share) * toxic.sum() * (1 - toxic.mean()))
    telling = (np.abs(among_toxic - share * toxic.sum()) > LEAST_DIFFERENCE * error) & (share * len(rows) > LEAST_EXAMPLES - 0.5)
    own = telling[word]
    yield pa.record_batch({
        "doc_id": rows["doc_id"].chunk(0), "toxic": rows["toxic"].chunk(0), "words": lists(text[own], distinct[word[own]].view(np.int64), len(rows)),
        "times": lists(text[own], times[own].astype(np.int32), len(rows))})


def found_words(text: Column, vocabulary: np.ndarray) -> Column:
    """The numbers and frequencies of a text's words that are in a sorted vocabulary of hashes."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        hashes, owner = words_of(texts)
        known = contained(hashes, vocabulary)
        owner, word, times = counted_words(owner[known], np.searchsorted(vocabulary, hashes[known]), len(vocabulary))
        return pa.StructArray.from_arrays(
            [lists(owner, word.astype(np.int32), len(texts)), lists(owner, times.astype(np.int32), len(texts))], ["words", "times"])

    return find(text)


def document_frequency(found: DataFrame, n_words: int) -> np.ndarray:
    """In how many rows of found_words each word of the vocabulary is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_words, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("words").flatten().to_numpy(), minlength=n_words)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"word": held, "count": counts[held]})

    # One row for each word of the vocabulary, which the bounded examples limit.
    rows = found.select("found.words").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count")).collect()
    frequency = np.zeros(n_words)
    for word, total in rows:
        frequency[word] = total
    return frequency


def rising(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct x in order and, for each, the mean of y under the best fit that never falls."""
    x, group = np.unique(x, return_inverse=True)
    runs: list[list[float]] = []
    for total, size in zip(np.bincount(group, y * weight), np.bincount(group, weight)):
        runs.append([total, size, 1])
        while len(runs) > 1 and runs[-2][0] * runs[-1][1] >= runs[-1][0] * runs[-2][1]:
            last = runs.pop()
            runs[-1] = [a + b for a, b in zip(runs[-1], last)]
    return x, np.repeat([total / size for total, size, _ in runs], [int(n) for *_, n in runs])


class Examples:
    """The labelled examples in an inverted index of blocks.

    rows are (doc_id, toxic, words, times) with words as numbers. frequency
    counts the documents of the corpus with each word, n_documents all of them.
    share is that of toxic documents among all labelled ones.
    """

    def __init__(self, rows: list[tuple], frequency: np.ndarray, n_documents: int, share: float) -> None:
        self.rarity, self.share = np.log((1 + n_documents) / (1 + frequency)), share
        vectors = [(np.asarray(words, np.int64), self.weights(words, times)) for *_, words, times in rows]
        # Examples with the same weightiest word lie together, so the bounds of their blocks are close.
        first = [words[weight.argmax()] if len(words) else -1 for words, weight in vectors]
        order = sorted(range(len(rows)), key=lambda i: (first[i], rows[i][:2]))
        vectors = [vectors[i] for i in order]
        self.doc_id = np.array([rows[i][0] for i in order], np.int64)
        self.toxic = np.array([rows[i][1] for i in order], np.int64)

        self.blocks = -(-len(rows) // BLOCK)
        example = np.repeat(np.arange(len(rows)), [len(words) for words, _ in vectors])
        word, weight = (np.concatenate([np.zeros(0, kind), *(v[i] for v in vectors)]) for i, kind in enumerate((np.int64, float)))
        by_word = np.lexsort((example, word))
        self.example, self.weight = example[by_word], weight[by_word]
        cell = word[by_word] * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(frequency) * self.blocks + 1))
        largest = np.zeros(len(frequency) * self.blocks)
        np.maximum.at(largest, cell, self.weight)
        self.largest = largest.reshape(len(frequency), self.blocks)
        self.votes, self.chances = self.calibrated(vectors)

    def weights(self, words: list[int] | np.ndarray, times: list[int] | np.ndarray) -> np.ndarray:
        """The TF-IDF weights of a document's words, as a vector of length 1."""
        weight = (1 + np.log(np.asarray(times, float))) * self.rarity[np.asarray(words, np.int64)]
        return weight / max(np.sqrt((weight * weight).sum()), 1e-12)

    def nearest(self, words: np.ndarray, weight: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest cosine above 0, and these cosines; of equally near ones the smallest doc_ids."""
        bounds = weight @ self.largest[words]
        blocks = np.argsort(-bounds, kind="stable")
        similarity = np.zeros(self.blocks * BLOCK)
        least, opened, step = 1e-9, 0, 1
        while opened < len(blocks) and bounds[blocks[opened]] >= least - 1e-9 and bounds[blocks[opened]] > 1e-9:
            chosen = blocks[opened : opened + step]
            cells = (words[:, None] * self.blocks + chosen).ravel()
            lengths = self.starts[cells + 1] - self.starts[cells]
            at = ranges(self.starts[cells], lengths)
            product = np.repeat(np.repeat(weight, len(chosen)), lengths) * self.weight[at]
            similarity += np.bincount(self.example[at], product, len(similarity))
            opened, step = opened + step, 2 * step
            least = max(1e-9, np.partition(similarity, -min(count, len(similarity)))[-min(count, len(similarity))])
        found = np.flatnonzero(similarity >= least - 1e-9)
        found = found[similarity[found] > 1e-9]
        near = np.round(similarity[found], 9)
        order = np.lexsort((self.doc_id[found], -near))[:count]
        return found[order], near[order]

    def vote(self, near: np.ndarray, similarity: np.ndarray) -> float:
        nearest = similarity.max(initial=1e-9)
        weight = nearest * (similarity / nearest) ** VOTE_POWER
        return (weight @ self.toxic[near] + PRIOR_WEIGHT * self.share) / (weight.sum() + PRIOR_WEIGHT)

    def calibrated(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Votes of the other examples on each example, and how often such a vote means a toxic document."""
        if not vectors:
            return np.zeros(1), np.full(1, self.share)
        votes = []
        for i, vector in enumerate(vectors):
            near, similarity = self.nearest(*vector, NEIGHBOURS + 1)
            others = np.flatnonzero(near != i)[:NEIGHBOURS]
            votes.append(self.vote(near[others], similarity[others]))
        n_toxic = self.toxic.sum()
        weight = np.where(self.toxic == 1, self.share / max(n_toxic, 1), (1 - self.share) / max(len(votes) - n_toxic, 1))
        return rising(np.array(votes), self.toxic, np.maximum(weight, 1e-12))

    def score(self, words: np.ndarray, times: np.ndarray) -> dict:
        """The probability that a document with these words is toxic, and its neighbours."""
        near, similarity = self.nearest(words, self.weights(words, times)) if len(words) else (np.zeros(0, np.int64), np.zeros(0))
        evidence = zip(self.doc_id[near].tolist(), similarity.tolist(), self.toxic[near].tolist())
        return {"score": float(np.interp(self.vote(near, similarity), self.votes, self.chances)),
                "evidence": [dict(zip(NEIGHBOUR.names, one)) for one in evidence]}


def scored(found: Column, examples: Examples) -> Column:
    """The score and the evidence for the result of found_words."""
    neighbour = pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()})

    @F.arrow_udf(SCORED)
    def score(found: pa.Array) -> pa.Array:
        words, times = found.field("words"), found.field("times")
        offsets, words, times = words.offsets.to_numpy(), words.values.to_numpy().astype(np.int64), times.values.to_numpy()
        alike: dict[bytes, dict] = {}
        rows = []
        for a, b in zip(offsets, offsets[1:]):
            key = words[a:b].tobytes() + times[a:b].tobytes()
            if key not in alike:
                alike[key] = examples.score(words[a:b], times[a:b])
            rows.append(alike[key])
        return pa.array(rows, pa.struct({"score": pa.float64(), "evidence": pa.list_(neighbour)}))

    return score(found)


def labelled_examples(texts: DataFrame, labels: DataFrame) -> list[Row]:
    """(doc_id, toxic, words, times) of a bounded sample of labelled documents, with their telling words as hashes."""
    chosen = F.broadcast(class_sample(labels, "doc_id", "toxic", EXAMPLES_PER_LABEL).select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    examples = texts.join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    return examples.repartition(1).sortWithinPartitions("doc_id").mapInArrow(choose_words, "doc_id long, toxic int, words array<long>, times array<int>").collect()


def judge_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score, evidence) for every row.

    score is the probability, 0 to 1, that the text is toxic. evidence lists the
    nearest labelled examples: doc_id, similarity (0 to 1) and label.

    labels has doc_id and toxic, 0 or 1; rows with another or no value are
    ignored, and so is a third of the ids, held out for measuring. The examples
    are at most about EXAMPLES_PER_LABEL documents of each label; of rows that
    share a doc_id the smallest text is one. A null or empty text, or one
    without telling words, has no neighbours and the score of such texts among
    the examples. Without labels every score is 0. An empty table gives an empty
    result, and other columns are not looked at.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    labels = labels.where("toxic IN (0, 1)").where(remainder("doc_id", 3) != 1)
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    rows = labelled_examples(texts, labels)
    hashes = [np.array(row.words, np.int64).view(U64) for row in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(0, U64), *hashes]))

    found = stored(texts.select("doc_id", found_words(F.col("text"), vocabulary).alias("found")), "telling_words")
    frequency, n_documents = document_frequency(found, len(vocabulary)), found.count()
    numbered = [(row.doc_id, row.toxic, np.searchsorted(vocabulary, words), row.times) for row, words in zip(rows, hashes)]
    examples = Examples(numbered, frequency, n_documents, share)
    # The stored words are small: left as read, few tasks would compare very many documents.
    found = found.repartition(n_documents // SCORED_BY_A_TASK + 1)
    return found.select("doc_id", scored(F.col("found"), examples).alias("made")).select("doc_id", "made.*")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, evidence) of every document of a table folder."""
    judged = judge_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
