"""Language identification by a linear-chain conditional random field over words.

Every word gets a label, so that text which switches between languages is
judged in parts. A word is described by its n-grams of letters, with marks for
its beginning and end so that they include its affixes, and by itself as a
lexicon entry. Learned transitions tie neighbouring words together, and the
forward-backward algorithm gives each word's probabilities. A document has the
language with the largest expected share of its words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.byte_pairs import characters
from shoplake.llm.hashing import SHINGLE_FACTORS, U64, mix, ranges
from shoplake.llm.sampling import class_sample, remainder
from shoplake.llm.storage import read_table

ROWS_PER_LANGUAGE = 300
"""The model is fitted on about this many documents of each language, or fewer if there are very many languages."""
UNKNOWN = "und"
FEATURES = 1 << 16
LONGEST_NGRAM = 4
WORDS_AT_ONCE = 2_000_000
"""Words that are judged together with four languages or fewer; with more languages it is less."""
LANGUAGES_AT_ONCE = 64
FEATURED_AT_ONCE = 200_000
BLOCK_WORDS = 2048
"""Longer texts are judged in blocks of this length that advance together."""
EPOCHS, SEQUENCES, SEQUENCE_WORDS, RATE = 4, 512, 32, 0.2


@lru_cache(1)
def letters() -> re.Pattern:
    return re.compile(f"[{characters('L')}]+")


def numbered_words(texts: pa.Array, at_once: float) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Groups of whole texts: their distinct words, each text's words by number, and where each text begins."""
    numbers, found, size = defaultdict(), [], 0
    numbers.default_factory = numbers.__len__

    def group() -> tuple[list[str], np.ndarray, np.ndarray]:
        return list(numbers), np.concatenate([np.zeros(0, np.int32), *found]), np.cumsum([0, *map(len, found)])

    for text in texts:
        found.append(np.fromiter(map(numbers.__getitem__, letters().findall((text.as_py() or "").lower())), np.int32))
        size += len(found[-1])
        if size > at_once:
            yield group()
            numbers, found, size = defaultdict(), [], 0
            numbers.default_factory = numbers.__len__
    if found:
        yield group()


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all words in one array, and where each word's begin."""
    parts = [features_of(words[i : i + FEATURED_AT_ONCE]) for i in range(0, max(len(words), 1), FEATURED_AT_ONCE)]
    before = np.cumsum([0, *(len(index) for index, _ in parts)])
    return np.concatenate([index for index, _ in parts]), np.concatenate([starts + n for (_, starts), n in zip(parts, before)])


def features_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """word_features for a bounded number of words."""
    signs = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32).astype(U64) + U64(1)
    lengths = np.array([len(word) + 2 for word in words])
    ends = np.cumsum(lengths)
    owner, left = np.repeat(np.arange(len(words)), lengths), np.repeat(ends, lengths) - np.arange(len(signs))
    hashes, owners, ngram = [], [], np.zeros(len(signs), U64)
    for n in range(1, LONGEST_NGRAM + 1):
        ngram = ngram[: len(signs) - n + 1] + signs[n - 1 :] * SHINGLE_FACTORS[n]
        if n > 1:
            whole = left[: len(ngram)] >= n
            hashes.append(mix(ngram[whole] + U64(n)))
            owners.append(owner[: len(ngram)][whole])
    place = np.arange(len(signs)) - np.repeat(ends - lengths, lengths)
    entry = np.add.reduceat(mix(signs + (place.astype(U64) << U64(32))), ends - lengths)
    hashes, owners = np.concatenate([*hashes, mix(entry)]), np.concatenate([*owners, np.arange(len(words))])
    order = np.argsort(owners, kind="stable")
    return (hashes[order] % U64(FEATURES)).astype(np.int32), np.searchsorted(owners[order], np.arange(len(words)))


@dataclass
class LanguageField:
    """Languages, a weight per feature and language, and a score per pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        index, starts = word_features(words)
        return self.summed(index, starts) if words else np.zeros((0, len(self.languages)), np.float32)

    def summed(self, index: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The sum of each word's weights, for a bounded number of words at once."""
        bounds, step = np.append(starts, len(index)), max(1, WORDS_AT_ONCE // len(self.languages))
        parts = [bounds[i : i + step + 1] for i in range(0, len(starts), step)]
        return np.concatenate([np.add.reduceat(self.weights[index[at[0] : at[-1]]], at[:-1] - at[0]) for at in parts])

    def factors(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a word and a transition multiply the likelihood of a labelling by, up to a constant."""
        return np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(self.transitions - self.transitions.max())

    def probabilities(self, scores: np.ndarray, starts: np.ndarray, before: np.ndarray | None = None,
                      after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language for every word, and the expected number of each transition.

        All sequences advance together, the longest first; those that have ended drop out.
        before and after weigh the languages of each sequence's first and last word by what lies outside it.
        """
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = starts[:-1][order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        emit, move = self.factors(scores)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        if after is not None:
            backward[starts[1:] - 1] = after
        for t, n in enumerate(alive):
            at = first[:n] + t
            now = emit[at] * (forward[at - 1] @ move if t else 1 if before is None else before[order[:n]])
            forward[at] = now / now.sum(axis=1, keepdims=True)
        moves = np.zeros_like(move)
        for t in range(len(alive) - 1, 0, -1):
            at = first[: alive[t]] + t
            later = emit[at] * backward[at]
            now = later @ move.T
            scale = (forward[at - 1] * now).sum(axis=1, keepdims=True)
            moves += (forward[at - 1] / scale).T @ later
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), moves * move

    def in_blocks(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of each language for every word, the same as from probabilities, also of very long texts.

        How a block of words carries the likelihoods from one end to the other
        is a small matrix. These come from all blocks at once; then one pass over
        the blocks tells each what lies before and after it.
        """
        if np.diff(starts).max(initial=0) <= BLOCK_WORDS:
            return self.probabilities(scores, starts)[0]
        cuts = np.unique(np.concatenate([starts, np.arange(0, len(scores), BLOCK_WORDS)]))
        opens, lengths = np.isin(cuts[:-1], starts), np.diff(cuts)
        emit, move = self.factors(scores)
        same = np.eye(len(self.languages))
        through = np.repeat(same[None], len(lengths), axis=0)
        for t in range(lengths.max()):
            own = np.flatnonzero(lengths > t)
            moved = through[own] @ move
            if not t:
                moved[opens] = same
            moved *= emit[cuts[own] + t][:, None]
            through[own] = moved / moved.sum(axis=(1, 2), keepdims=True)
        before, after = np.ones((2, len(lengths), len(self.languages)))
        reached = np.ones(len(self.languages))
        for i, matrix in enumerate(through):
            if not opens[i]:
                before[i] = reached @ move
            reached = (np.ones(len(reached)) if opens[i] else reached) @ matrix
            reached = reached / reached.sum()
        for i in range(len(through) - 1, 0, -1):
            if not opens[i]:
                after[i - 1] = through[i] @ after[i]
                after[i - 1] /= after[i - 1].sum()
        return self.probabilities(scores, cuts, before, after)[0]

    def predict(self, texts: pa.Array) -> pa.Array:
        """{lang, score} of each text; UNKNOWN with 0 for a text without letters."""
        names, values = [], []
        for words, numbers, starts in numbered_words(texts, WORDS_AT_ONCE * 4 // max(len(self.languages), 4)):
            share = np.zeros((len(starts) - 1, max(len(self.languages), 1)))
            if self.languages and len(numbers):
                found = self.in_blocks(self.word_scores(words)[numbers], starts)
                total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)])
                share = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(np.diff(starts), 1)[:, None]
            best = share.argmax(axis=1)
            known = share.max(axis=1) > 0
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            values += np.clip(share.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.float64())], ["lang", "score"])

    def fit(self, words: list[str], numbers: np.ndarray, labels: np.ndarray) -> None:
        """Raise the likelihood of the labels of a stream of words, in sequences of fixed length."""
        index, starts = word_features(words)
        ends = np.append(starts[1:], len(index))
        size = len(self.languages)
        seen, seen_moves = np.full(self.weights.shape, 1e-3, np.float32), np.full((size, size), 1e-3)
        rng = np.random.default_rng(1)
        sequences = np.arange(0, len(numbers), SEQUENCE_WORDS)
        for _ in range(EPOCHS):
            for chosen in np.array_split(rng.permutation(sequences), len(sequences) // SEQUENCES + 1):
                at = [np.arange(s, min(s + SEQUENCE_WORDS, len(numbers))) for s in chosen]
                bounds, at = np.cumsum([0, *map(len, at)]), np.concatenate(at)
                kinds, word = np.unique(numbers[at], return_inverse=True)
                lengths = ends[kinds] - starts[kinds]
                own = np.concatenate([index[starts[k] : ends[k]] for k in kinds])
                scores = self.summed(own, np.cumsum(lengths) - lengths)[word]
                found, moves = self.probabilities(scores, bounds)
                truth = np.eye(size)[labels[at]]
                inner = np.setdiff1d(np.arange(1, len(at)), bounds)
                moves = moves - truth[inner - 1].T @ truth[inner]
                error = np.zeros((len(kinds), size))
                np.add.at(error, word, found - truth)
                for first in range(0, size, LANGUAGES_AT_ONCE):
                    part = slice(first, first + LANGUAGES_AT_ONCE)
                    slope = np.stack([np.bincount(own, np.repeat(e, lengths), FEATURES) for e in error.T[part]], axis=1) / len(at)
                    seen[:, part] += slope**2
                    self.weights[:, part] -= (RATE * slope / np.sqrt(seen[:, part])).astype(np.float32)
                seen_moves += (moves / len(at)) ** 2
                self.transitions -= RATE * moves / len(at) / np.sqrt(seen_moves)


def code_switched(numbers: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts as one stream that changes between texts every few words, with the label of each word."""
    rng = np.random.default_rng(0)
    cuts = np.unique(np.concatenate([starts, rng.integers(0, len(numbers) + 1, len(numbers) // 12)]))
    order = rng.permutation(len(cuts) - 1)
    at = ranges(cuts[:-1][order], np.diff(cuts)[order])
    return numbers[at], np.repeat(labels, np.diff(starts))[at]


MODEL_COLUMNS = "languages array<string>, weights binary, transitions binary"


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fitted field as one row of MODEL_COLUMNS, from all rows of (text, lang)."""
    rows = pa.Table.from_batches(list(batches), pa.schema({"text": pa.string(), "lang": pa.string()})).sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks()
    languages, labels = np.unique(np.array(rows["lang"].to_pylist(), object).astype(str), return_inverse=True)
    field = LanguageField(languages.tolist(), np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    # One group: languages are only told apart if they are fitted together.
    for words, numbers, starts in numbered_words(rows["text"].chunk(0), np.inf) if len(rows) else ():
        if len(numbers):
            field.fit(words, *code_switched(numbers, starts, labels))
    yield pa.record_batch({"languages": pa.array([field.languages], pa.list_(pa.string())),
                           "weights": pa.array([field.weights.tobytes()]), "transitions": pa.array([field.transitions.tobytes()])})


def fit_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageField:
    """A field fitted on a bounded sample of the documents with a language, outside the held-out quarter.

    The fit runs in one task, on about ROWS_PER_LANGUAGE texts of each language.
    The model has 0.25 MB for each language and passes through the driver, so
    this suits up to some hundreds of languages.
    Without labelled texts every prediction is UNKNOWN.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                            F.col(lang_column).cast("string").alias("lang")).where(remainder("doc_id", 4) != 2)
    chosen = class_sample(rows, "doc_id", "lang", ROWS_PER_LANGUAGE).select("text", "lang")
    model = chosen.repartition(1).mapInArrow(fit_batches, MODEL_COLUMNS).first()
    if not model:
        return LanguageField([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    size = len(model["languages"])
    return LanguageField(list(model["languages"]), np.frombuffer(model["weights"], np.float32).reshape(FEATURES, size),
                         np.frombuffer(model["transitions"]).reshape(size, size))


def language(text: Column, field: LanguageField) -> Column:
    """struct(lang, score): the language of a text and its expected share of the words."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return field.predict(texts)

    return predict(text.cast("string"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document of a table folder."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", language(F.col("text"), fit_languages(documents)).alias("found"))
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
