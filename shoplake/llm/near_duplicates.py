"""Near-duplicate documents by similarity sketches, banding and exact verification.

Documents are compared by their sets of five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of at least 0.75, and linked
documents form groups.

The sketch of a set has 128 coordinates. In each round every shingle is thrown
into one hashed coordinate, and the smallest hash of the earliest round wins.
Once as many rounds as coordinates have passed, every shingle enters each
coordinate that is still empty, so all of them fill. Two sets agree in a
coordinate with a probability equal to their similarity, concentrated as if
the coordinates were drawn independently, at a cost near one hash per shingle.

Bands of four coordinates bring candidates together: at a similarity of 0.75
a pair shares none of the 32 bands with a probability below one in 100,000.
Candidates are confirmed on their full shingle sets, in two passes that avoid
comparing all pairs of a large group:

1. In every band bucket, the smallest document is compared with the others.
2. Where the other documents of a bucket then still lie in several groups, each
   one outside the largest of these groups is compared with those of the others.

Pairs that share a bucket and are compared in neither pass are in one group
already, so no pass can lose a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.hashing import U64, chunks, hashed_words, mix, shingles, text_bytes
from shoplake.llm.storage import read_table, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
CENTRES_PER_BLOCK, MEMBERS_PER_BLOCK = 256, 1024
"""Texts compared in one go; a larger group is compared in several blocks, in different tasks."""

SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=U64))
ROW_FACTORS = mix(np.arange(1000, 1000 + BAND_ROWS, dtype=U64)) | U64(1)
BAND_SEEDS = mix(np.arange(2000, 2000 + COORDINATES // BAND_ROWS, dtype=U64))
COORDINATE_BITS, ROUND_BITS = 7, 7


def similarity_sketch(items: np.ndarray) -> np.ndarray:
    """COORDINATES hashes of a non-empty set of 64-bit items; equal sets give equal sketches."""
    sketch = np.zeros(COORDINATES, U64)
    filled = np.zeros(COORDINATES, bool)
    at_once = max(1, min(COORDINATES, 1024 // len(items)))
    for start in range(0, COORDINATES, at_once):
        rounds = np.arange(start, min(start + at_once, COORDINATES))
        hashes = mix(items ^ SEEDS[rounds][:, None])
        coordinate = hashes & U64(COORDINATES - 1)
        keys = coordinate << U64(64 - COORDINATE_BITS)
        keys |= rounds.astype(U64)[:, None] << U64(64 - COORDINATE_BITS - ROUND_BITS)
        keys |= hashes >> U64(COORDINATE_BITS + ROUND_BITS)
        keys = np.sort(keys, axis=None)
        coordinate = (keys >> U64(64 - COORDINATE_BITS)).astype(np.intp)
        first = np.flatnonzero(np.diff(coordinate, prepend=-1))
        first = first[~filled[coordinate[first]]]
        sketch[coordinate[first]] = keys[first]
        filled[coordinate[first]] = True
        if filled.all():
            return sketch
    empty = np.flatnonzero(~filled)
    sketch[empty] = mix(items ^ SEEDS[COORDINATES + empty][:, None]).min(axis=1)
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band of BAND_ROWS coordinates."""
    return mix((mix(sketch).reshape(-1, BAND_ROWS) * ROW_FACTORS).sum(axis=1, dtype=U64) ^ BAND_SEEDS)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order."""
    for start, end in chunks(texts):
        words, offsets = hashed_words(*text_bytes(texts[start:end]))
        for i in range(end - start):
            yield shingles(words[offsets[i] : offsets[i + 1]], SHINGLE_WORDS)


SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_high long, set_low long, bands array<long>"


def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set digest and band keys of each document of (doc_id, text_hash, text)."""
    for batch in batches:
        sizes, digests, bands = [], [], []
        for items in shingle_sets(batch.column("text")):
            sizes.append(len(items))
            digests.append((mix(items).sum(dtype=U64), mix(items ^ SEEDS[0]).sum(dtype=U64)))
            bands.append(band_keys(similarity_sketch(items)) if len(items) else np.zeros(0, U64))
        high, low = np.array(digests, U64).reshape(-1, 2).T
        offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        keys = np.concatenate([*bands, np.zeros(0, U64)]).view(np.int64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()),
            "set_high": pa.array(high.copy().view(np.int64)), "set_low": pa.array(low.copy().view(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
        })


def signatures(documents: DataFrame) -> DataFrame:
    """SIGNATURE_SCHEMA for each row of (doc_id, text_hash, text)."""
    return documents.mapInArrow(sign_batches, SIGNATURE_SCHEMA)


class Centres:
    """An inverted index of the shingle sets of some documents."""

    def __init__(self, ids: list[int], groups: list[int], sets: list[np.ndarray]) -> None:
        self.ids, self.groups, self.sizes = np.array(ids), np.array(groups), np.array([len(x) for x in sets])
        items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(items, kind="stable")
        self.owners = owners[order]
        self.items, self.starts = np.unique(items[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(items))

    def linked(self, items: np.ndarray) -> np.ndarray:
        """Positions of the documents whose similarity with the given set is high enough."""
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        at = at[self.items[at] == items]
        lengths = self.ends[at] - self.starts[at]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(self.owners[np.repeat(self.starts[at], lengths) + inside], minlength=len(self.ids))
        return np.flatnonzero(100 * shared >= SIMILARITY_PERCENT * (self.sizes + len(items) - shared))


def confirm_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between members and centres of different groups, from rows sorted by block, centres first.

    A member gets one link to each group that it touches, so the links stay in
    proportion to the rows even where two large groups meet.
    """
    block, pending, centres = None, [], None
    for batch in batches:
        a, b = [], []
        rows = zip(*(batch.column(c).to_pylist() for c in ("block", "is_member", "doc_id", "component")))
        for (here, is_member, doc_id, component), items in zip(rows, shingle_sets(batch.column("text"))):
            if here != block:
                block, pending, centres = here, [], None
            if not is_member:
                pending.append((doc_id, component, items))
                continue
            if centres is None:
                centres = Centres(*zip(*pending))
            linked = centres.linked(items)
            groups, first = np.unique(centres.groups[linked], return_index=True)
            found = centres.ids[linked[first[groups != component]]].tolist()
            a += found
            b += [doc_id] * len(found)
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) found by comparing the centres of each group with its members on full shingle sets.

    groups has (key, doc_id, component, is_centre, is_member); a document can be both.
    """
    count = lambda c, most: F.ceil(F.count_if(c) / most).cast("int")
    blocks = groups.groupBy("key").agg(count("is_centre", CENTRES_PER_BLOCK).alias("rows"),
                                       count("is_member", MEMBERS_PER_BLOCK).alias("columns"))
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    block = lambda row, column: F.struct(F.col("key"), row.alias("row"), column.alias("column"))
    placed = groups.join(blocks, "key")
    centres = placed.where("is_centre").select("*", F.explode(every("columns")).alias("at")).select(
        F.xxhash64(block(spread("rows"), F.col("at"))).alias("block"), F.lit(False).alias("is_member"), "doc_id", "component")
    members = placed.where("is_member").select("*", F.explode(every("rows")).alias("at")).select(
        F.xxhash64(block(F.col("at"), spread("columns"))).alias("block"), F.lit(True).alias("is_member"), "doc_id", "component")
    rows = centres.unionByName(members).join(texts, "doc_id").repartition("block")
    return rows.sortWithinPartitions("block", "is_member").mapInArrow(confirm_batches, "a long, b long")


def undecided(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Buckets whose documents, but for the centre, lie in several groups: input of the second pass."""
    grouped = shared.where("doc_id <> centre").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = grouped.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("digest"))
    buckets = sizes.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                       F.sum("digest").alias("digest"), F.count("*").alias("groups")).where("groups > 1")
    alike = buckets.groupBy("digest").agg(F.min(F.struct("key", "largest")).alias("one")).select("one.*")
    return grouped.join(alike, "key").select("key", "doc_id", "component", (F.col("component") != F.col("largest")).alias("is_centre"),
                                             F.lit(True).alias("is_member"))


def with_text_hash(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("string")
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_hash) for every row: its set size, its group and whether it stays.

    Words are runs of characters other than white space, with A-Z folded to a-z.
    A text of fewer than five words counts as one shingle. A null or empty text
    has none, is linked with nothing and stays. component_id is the smallest
    doc_id of the group, and only that document is kept. Rows that repeat a
    doc_id with another text are grouped by their own texts, and text_hash tells
    them apart; those in one group are kept or dropped together. A row without a doc_id has no group and stays. An empty table
    gives an empty result, and other columns of the input are not looked at.
    """
    documents = with_text_hash(documents, id_column, text_column)
    signed = stored(signatures(documents), "signatures")
    same_set = ["set_high", "set_low", "n_shingles"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same_set).agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("first"))
    # Texts with equal shingle sets are one node. Its number is drawn once, when the classes are stored.
    classes = stored(classes.select(*same_set, "first.*", F.monotonically_increasing_id().alias("node")), "shingle_classes")

    bands = classes.select(F.col("node").alias("doc_id"), F.explode("bands").alias("key"))
    centres = bands.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    shared = stored(bands.join(centres.drop("last"), "key"), "shared_bands")
    candidates = classes.join(shared.select(F.col("doc_id").alias("node")).distinct(), "node").select("node", "doc_id", "text_hash")
    texts = documents.join(candidates, ["doc_id", "text_hash"]).select(F.col("node").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    texts = stored(texts, "candidate_texts")

    pairs = shared.where("doc_id <> centre").select(F.col("centre").alias("key"), "doc_id", F.lit(True).alias("is_member")).distinct()
    pairs = pairs.unionByName(pairs.select("key", F.col("key").alias("doc_id"), F.lit(False).alias("is_member")).distinct())
    pairs = pairs.withColumns({"component": F.col("doc_id"), "is_centre": ~F.col("is_member")})
    links = stored(confirmed(pairs, texts), "links")
    more = confirmed(undecided(shared, connected_components(links)), texts)
    components = connected_components(links.unionByName(more))

    found = classes.select(*same_set, "doc_id", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = found.join(smallest, "component").select(*same_set, "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.drop("bands").join(found, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, with all its columns."""
    dropped = near_duplicates(documents, id_column, text_column).where("NOT kept").select(
        F.col("doc_id").alias("__dropped"), F.col("text_hash").alias("__dropped_text")).distinct()
    same = (F.col(id_column).cast("long") == F.col("__dropped")) & (F.xxhash64(F.col(text_column).cast("string")) == F.col("__dropped_text"))
    return documents.join(dropped, same, "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a table folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
