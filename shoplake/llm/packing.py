"""Packing of tokenized documents into training sequences of fixed length.

Overlong documents are first cut into full windows. The rest of each document
is packed by best-fit decreasing: the longest piece comes first, and each goes
into the open window with the least room that still holds it. A segment tree
over the remaining capacities finds that window in logarithmic time.

Every task packs its own rows, so nothing is shuffled and a document stays with
its neighbours. Pieces are packed in lots of bounded size; each lot leaves about
one window partly filled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.byte_pairs import read_definition, vocabulary
from shoplake.llm.storage import read_table

WINDOW = 1024
PIECES_AT_ONCE = 16_384
END_OF_DOCUMENT = 0
PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_SPACE = 500_000
"""White space in a row, in characters, that the compiled encoder takes; it fails at about a million."""
PIECE_COLUMNS = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(1)
def encoding(definition: str) -> tiktoken.Encoding:
    """A compiled encoder for a byte-level vocabulary whose ids are in merge order."""
    known = vocabulary(definition)
    ranks = {token: i for i, token in known.tokens.items() if i not in known.special.values()}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=known.special)


def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function that gives the tokens of a text, special tokens among them."""
    compiled, known = encoding(definition), vocabulary(definition)

    def encode(text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and any(x.end() - x.start() > LONGEST_SPACE for x in re.finditer(r"\s+", text)):
            return known.encode(pa.array([text])).values.to_pylist()
        return compiled.encode(text, allowed_special="all")

    return encode


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that tells which capacities occur."""

    def __init__(self) -> None:
        self.size = 2 * WINDOW
        self.tree = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(WINDOW + 1)]

    def count(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self.count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least capacity of at least `length`, with that capacity."""
        node = length + self.size
        while not self.tree[node]:
            while node & 1:  # the last child: go up to where a later one exists
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not self.tree[node]
        capacity = node - self.size
        self.count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: list[int]) -> tuple[list[int], list[int], int]:
    """For each piece its window and its offset there, and the number of windows."""
    windows, offsets, used, still_open = [0] * len(lengths), [0] * len(lengths), 0, OpenWindows()
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, capacity = still_open.take(lengths[i]) or (used, WINDOW)
        used = max(used, window + 1)
        windows[i], offsets[i] = window, WINDOW - capacity
        if capacity > lengths[i]:
            still_open.put(window, capacity - lengths[i])
    return windows, offsets, used


class Packer:
    """Turns documents into rows of PIECE_COLUMNS, numbering sequences from `first` on."""

    def __init__(self, first: int) -> None:
        self.next, self.waiting = first, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Full windows of a document at once; its rest waits to be packed."""
        whole = len(ids) // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            yield doc_id, start, WINDOW, ids[start : start + WINDOW].tobytes(), len(ids), self.next, 0
            self.next += 1
        if whole < len(ids):
            self.waiting.append((doc_id, whole, ids[whole:], len(ids)))

    def pack(self) -> Iterator[tuple]:
        """The waiting pieces, packed."""
        windows, offsets, used = best_fit([len(piece[2]) for piece in self.waiting])
        for (doc_id, start, ids, total), window, offset in zip(self.waiting, windows, offsets):
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next + window, offset
        self.next, self.waiting = self.next + used, []


def pack_documents(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """PIECE_COLUMNS: the pieces of all documents and their places in sequences of at most WINDOW tokens.

    A document is its tokens and one END_OF_DOCUMENT; a null or empty text is
    that alone. start counts the document's tokens before the piece and offset
    the sequence's; tokens holds little-endian unsigned 32-bit ids. An empty
    table gives an empty result; rows that repeat a doc_id are packed each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(TaskContext.get().partitionId() << 40), encoder(definition)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                rows.extend(packer.add(doc_id, np.array([*ids, END_OF_DOCUMENT], "<u4")))
                if len(packer.waiting) >= PIECES_AT_ONCE:
                    rows.extend(packer.pack())
            if rows:
                yield table(rows)
        if packer.waiting:
            yield table(list(packer.pack()))

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECE_COLUMNS)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document of a table folder lies, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
