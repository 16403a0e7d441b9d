"""Token counts of documents under a unigram model, for budgeting before tokenization.

The best split of a word into pieces is the one with the highest total log
probability. It is found from left to right: the best score of each prefix
follows from those of shorter ones. Words that begin alike share these forward
scores, so the distinct words of a batch are walked as a trie, each prefix is
scored once, and the count of its best split is stored where a word ends.

Piece probabilities follow Zipf's law over the order of a published vocabulary.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import read_table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
COUNT_COLUMNS = "doc_id long, n_words long, n_tokens long, log_probability double"


class Pieces:
    """Log probabilities of the vocabulary's pieces; a character outside it costs a token per byte."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        words = [processor.id_to_piece(i) for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        total = math.log(sum(1 / rank for rank in range(1, len(words) + 2)))
        self.score = {piece: -math.log(rank) - total for rank, piece in enumerate(words, 1)}
        self.byte_score = -math.log(len(words) + 1) - total
        self.longest = max(map(len, words))

    def split_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word, the token count and log probability of its best split.

        Of equally probable splits the one with fewer tokens counts.
        """
        counts, scores = np.zeros(len(words), np.int64), np.zeros(len(words))
        path: list[tuple[float, int]] = [(0.0, 0)]  # from the trie's root: score and negated token count
        last = ""
        for number in sorted(range(len(words)), key=words.__getitem__):
            word = WORD_START + words[number]
            shared = len(os.path.commonprefix((last, word)))
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode(errors="surrogatepass"))
                best = (path[end - 1][0] + size * self.byte_score, path[end - 1][1] - size)
                for start in range(max(0, end - self.longest), end):
                    score = self.score.get(word[start:end])
                    if score is not None:
                        before = path[start]
                        best = max(best, (before[0] + score, before[1] - 1))
                path.append(best)
            scores[number], counts[number] = path[-1][0], -path[-1][1]
            last = word
        return counts, scores


@lru_cache(1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A piece vocabulary of the given folder, or of that which TOKENIZER_DIR names, to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """COUNT_COLUMNS for every row: its words, and the tokens and log probability of their best splits.

    Words are separated by white space, which itself costs nothing. A null or
    empty text has no words. An empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            found = [np.fromiter(map(numbers.__getitem__, (text.as_py() or "").split()), np.int32) for text in batch.column("text")]
            counts, scores = pieces(model).split_words(list(numbers))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(map(len, found), pa.int64()),
                "n_tokens": pa.array([int(counts[x].sum()) for x in found], pa.int64()),
                "log_probability": pa.array([float(scores[x].sum()) for x in found], pa.float64()),
            })

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, COUNT_COLUMNS)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and expected tokens of every document of a table folder."""
    return count_tokens(read_table(spark, folder, "documents"), read_model())
