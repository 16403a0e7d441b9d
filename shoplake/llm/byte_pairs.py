"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Texts are split into words by the vocabulary's pattern, and each distinct word
of a batch is encoded once. All words are merged together: an index maps every
pair of neighbouring symbols to all its positions in the batch. The pairs that
occur are applied in ascending rank, each at all its positions at once, and
only the pairs next to a merged symbol are entered anew. That gives the same
tokens as merging word by word, with array operations instead of a loop.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplake.llm.hashing import chunks, ranges
from shoplake.llm.storage import read_table

ENCODED_AT_ONCE = 8 << 20
"""Bytes of text whose words are merged together; it bounds the memory of a task."""
VOCABULARY = "byte_bpe_50k.json"


def characters(group: str) -> str:
    """All characters whose Unicode category begins with `group`, as ranges for a character class."""
    codes = (i for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i))[0] == group)
    runs = ([i for _, i in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0]))
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@lru_cache(1)
def word_pattern() -> re.Pattern:
    """English contractions, then runs of letters, of digits or of other signs with the space before them, then white space."""
    letters, digits = characters("L"), characters("N")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+|[{space}]+(?![^{space}])|[{space}]+")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary in JSON."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        ids, letters = content["model"]["vocab"], byte_letters()
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.first = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.left, self.right = (np.array([ids[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        pairs = self.left << 32 | self.right
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 for pairs that never merge."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.rank[at], -1)

    def words(self, text: str) -> Iterator[str]:
        """The words of a text, special tokens among them."""
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                yield part
            else:
                yield from word_pattern().findall(part)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one array, and the offset of each word's among them."""
        content = [b"" if word in self.special else word.encode() for word in words]
        offsets = np.append(0, np.cumsum([max(len(x), 1) for x in content]))
        symbol = np.zeros(offsets[-1], np.int32)
        last = np.zeros(len(symbol), bool)
        last[offsets[1:] - 1] = True
        whole = np.array([not x for x in content], bool)
        inside = np.ones(len(symbol), bool)
        inside[offsets[:-1][whole]] = False
        symbol[inside] = self.first[np.frombuffer(b"".join(content), np.uint8)]
        symbol[~inside] = [self.special.get(words[i], 0) for i in np.flatnonzero(whole)]
        alive = self.merge(symbol, last)
        return symbol[alive], np.append(0, np.cumsum(alive))[offsets]

    def merge(self, symbol: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply the merges to the symbols of all words in place; tells which symbols are left.

        last marks the final symbol of each word.
        """
        n = len(symbol)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        ends = np.flatnonzero(last)
        after[ends] = n
        before[np.minimum(ends + 1, n)] = -1
        symbol_or_none = np.append(symbol, -1)
        alive = np.ones(n, bool)
        positions: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Put the pairs that begin at these positions into the index."""
            rank = self.ranks(symbol_or_none[at], symbol_or_none[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
            for r, part in zip(rank[starts].tolist(), np.split(at, starts[1:])):
                if r not in positions:
                    heapq.heappush(active, r)
                positions[r].append(part)

        enter(np.flatnonzero(~last))
        while active:
            r = heapq.heappop(active)
            at = np.unique(np.concatenate(positions.pop(r)))
            at = at[alive[at] & (symbol_or_none[at] == self.left[r]) & (symbol_or_none[after[at]] == self.right[r])]
            if not len(at):
                continue
            if self.left[r] == self.right[r] and len(at) > 1:
                # In a run of one symbol the pairs overlap: take every other one from the left.
                chained = np.append(False, after[at[:-1]] == at[1:])
                run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            gone = after[at]
            alive[gone] = False
            symbol_or_none[at] = self.made[r]
            after[at] = after[gone]
            follows = after[at] < n
            before[after[at][follows]] = at[follows]
            left = before[at]
            enter(np.concatenate([at[follows], left[left >= 0]]))
        symbol[:] = symbol_or_none[:n]
        return alive

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; null counts as empty."""
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        found = [np.fromiter(map(numbers.__getitem__, self.words(text.as_py() or "")), np.int32) for text in texts]
        ids, offsets = self.encode_words(list(numbers))
        size = np.diff(offsets)
        parts = [ids[ranges(offsets[words], size[words])] for words in found]
        ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for; bytes that are not UTF-8 become replacement signs."""
        texts = (b"".join(map(self.tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None for row in ids)
        return pa.array([None if text is None else text.decode(errors="replace") for text in texts], pa.string())


@lru_cache(2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file of the given folder, or of that which TOKENIZER_DIR names, to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
                     decode: bool = False) -> DataFrame:
    """(doc_id, token_ids) for every row; a null or empty text has no tokens.

    With `decode` a third column, decoded_text, has the text that the ids stand
    for. That checks an encoding without sending the ids to another task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(definition)
        for batch in batches:
            for start, end in chunks(batch.column("text"), ENCODED_AT_ONCE):
                part = batch.slice(start, end - start)
                columns = {"doc_id": part.column("doc_id"), "token_ids": known.encode(part.column("text"))}
                if decode:
                    columns["decoded_text"] = known.decode(columns["token_ids"])
                yield pa.record_batch(columns)

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = rows.select("doc_id").schema.add("token_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(encode, schema.add("decoded_text", "string") if decode else schema)


def decoded_text(token_ids: Column, definition: str) -> Column:
    """The text that a column of token ids stands for; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary(definition).decode(ids)

    return decode(token_ids)


def run_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document of a table folder."""
    definition = read_definition()
    encoded = encode_documents(read_table(spark, folder, "documents"), definition, decode=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded_text", 256).alias("decoded_sha256"))
