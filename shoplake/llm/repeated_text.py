"""Removal of byte strings that repeat across documents, by sorting suffixes.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller doc_id. Sorting all suffixes of a corpus would move fifty times
its size, so only those that can matter take part:

1. The anchor of a 50-byte string is its 20-byte piece with the smallest hash.
   Equal strings have equal anchors, and neighbouring strings mostly share one.
   Anchors found in a single document are set aside: nothing there repeats.
2. For the others, the text around the anchor is sent to a bucket. Splitters
   sampled from the corpus cut the order of the anchors' leading bytes into
   ranges. All strings with one anchor lie in the same range, so no comparison
   across the boundaries of buckets is left over.
3. A bucket sorts the suffixes by their first 50 bytes with a multikey sort:
   by the first eight bytes, then only ties by the next eight, and so on. The
   smallest doc_id of each run of equals decides for all its members.

An anchor with very many different surroundings would fill one bucket. Its
50-byte strings are sent one by one instead, each to a bucket by its own hash.

Documents travel in blocks. A string that occurs in several documents of a
block is sent once, so a passage in very many documents costs a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import BASE, BYTE_CODES, POWERS, SLICE_BYTES, U64, contained, mix, parts, ranges, text_bytes
from shoplake.llm.storage import read_table

LENGTH = 50
ANCHOR = 20
STARTS = LENGTH - ANCHOR + 1
"""Places in a string of LENGTH bytes where its anchor can begin."""
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20
SAMPLED_DOCUMENTS = 2000
STRINGS_AT_ONCE = 200_000
MOST_SEGMENTS = 50_000
"""Different segments around one anchor that are compared in one go; with more, its strings are spread."""

KNOWN = np.uint32(1)
"""Lowest bit of an anchor's code: set if two documents of a block hold it; on the way back, clear if its strings are spread."""


class Segments:
    """Runs of neighbouring 50-byte strings with one anchor, over all documents of a block.

    text numbers the document, start is the first string's place in the block's
    bytes, count the number of strings (they start one byte apart), anchor the
    hash and place the position of the anchor.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = text_bytes(texts)
        parts = [self.between(a, b) for a, b in self.slices()]
        joined = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, U64)]
        self.start, self.count, self.place, self.anchor = joined
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1

    def slices(self) -> Iterator[tuple[int, int]]:
        """Short stretches of bytes, each with the strings that start in it."""
        for a in range(0, len(self.data) - LENGTH + 1, SLICE_BYTES):
            yield a, min(a + SLICE_BYTES, len(self.data) - LENGTH + 1)

    def between(self, a: int, b: int) -> tuple[np.ndarray, ...]:
        data = self.data[a : b + LENGTH - 1]
        n = len(data) - ANCHOR + 1
        up, down = POWERS.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
        hashes = mix((sums[ANCHOR:] - sums[:n]) * down[:n])
        least, width = hashes, 1
        while width < STARTS:
            step = min(width, STARTS - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        text = self.owner(a, b)
        whole = self.offsets[text] - np.arange(a, b) >= LENGTH
        begins = np.ones(b - a, bool)
        begins[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        begins &= whole
        start = np.flatnonzero(begins)
        if not len(start):
            return start, start, start, np.zeros(0, U64)
        ends = np.flatnonzero(whole & np.append(begins[1:] | ~whole[1:], True)) + 1
        place = start + (hashes[start[:, None] + np.arange(STARTS)] == least[start][:, None]).argmax(axis=1)
        return start + a, ends - start, place + a, least[start]

    def owner(self, a: int, b: int) -> np.ndarray:
        """For each byte, the number of the offset where its document ends."""
        first, last = np.searchsorted(self.offsets, [a, b - 1], "right")
        cuts = np.clip(np.append(self.offsets[first:last], b), a, b)
        return np.repeat(np.arange(first, last + 1), np.diff(np.append(a, cuts)))

    def bytes_of(self, start: np.ndarray, count: np.ndarray) -> pa.Array:
        """The text of segments, from the first byte of their first string to the last of their last."""
        lengths = count + LENGTH - 1
        offsets = np.append(0, np.cumsum(lengths))
        copied = np.empty(offsets[-1], np.uint8)
        for a, b in parts(offsets, SLICE_BYTES):
            copied[offsets[a] : offsets[b]] = self.data[ranges(start[a:b], lengths[a:b])]
        return binary_array(copied, offsets)

    def string_hashes(self, start: np.ndarray) -> np.ndarray:
        """A hash of each 50-byte string that begins at these places."""
        total = np.zeros(len(start), U64)
        for i in range(LENGTH):
            total = total * BASE + BYTE_CODES[self.data[start + i]]
        return mix(total)

    def leading(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The first seven bytes of the chosen segments' anchors as a number that sorts like them."""
        place = self.place[chosen]
        return sum(self.data[place + i].astype(np.int64) << (48 - 8 * i) for i in range(7)) if len(place) else place

    def hash_places(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each anchor in the range of hashes, and a 32-bit code for it there.

        The anchors of a bucket are bounded, so two of them rarely share a code;
        where they do, some text is compared for nothing.
        """
        return hash_range(self.anchor, buckets), self.anchor.astype(np.uint32) | KNOWN


def hash_range(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Which of so many equal ranges each hash lies in."""
    return ((hashes >> U64(40)) * U64(buckets) >> U64(24)).astype(np.int64)


def in_order(block: pa.Table) -> pa.Table:
    """The rows of a block in an order that depends on their ids and texts alone."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def texts_of(block: pa.Table) -> pa.Array:
    column = block.column("text")
    return column.chunk(0) if column.num_chunks else pa.array([], pa.string())


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted keys, and the offsets of their runs."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.append(starts, len(keys))


def offer_anchors(buckets: int):
    """From a block, its distinct anchors' codes and numbers of different segments, for each bucket of the hash range."""

    def offer(block: pa.Table) -> pa.Table:
        found = Segments(texts_of(in_order(block)))
        bucket, code = found.hash_places(buckets)
        keys = bucket << 32 | code
        order = np.argsort(keys, kind="stable")
        keys, runs = grouped(keys[order])
        text = found.text[order]
        single = text[runs[:-1]] == text[runs[1:] - 1]
        size = np.diff(runs)
        segments = np.ones(len(keys), np.int64)
        several = order[np.repeat(size > 1, size)]
        content = found.bytes_of(found.start[several], found.count[several]).dictionary_encode().indices.to_numpy()
        first = np.append(-1, np.maximum.accumulate(content))[:-1] < content
        segments[size > 1] = np.bincount(np.repeat(np.arange((size > 1).sum()), size[size > 1])[first], minlength=(size > 1).sum())
        bucket, offsets = grouped(keys >> 32)
        codes = keys.astype(np.uint32) ^ single.astype(np.uint32)
        return pa.table({"bucket": bucket, "block": np.full(len(bucket), block["block"][0].as_py()),
                         "codes": lists(codes.view(np.int32), offsets), "segments": lists(segments.astype(np.int32), offsets)})

    return offer


def repeated_anchors(most: int):
    """From a bucket of codes, those of each block whose anchors occur in two documents or more.

    KNOWN is clear in the codes of anchors with more than `most` segments.
    """

    def repeated_codes(bucket: pa.Table) -> pa.Table:
        rows = [row.values.to_numpy().view(np.uint32) for row in bucket["codes"]]
        codes = np.concatenate(rows)
        known = np.sort(codes[codes & KNOWN == KNOWN])
        segments = np.concatenate([row.values.to_numpy() for row in bucket["segments"]]).astype(U64)
        counted = np.sort((codes | KNOWN).astype(U64) << U64(32) | segments)
        codes, runs = grouped((counted >> U64(32)).astype(np.uint32))
        repeated = np.union1d(codes[np.diff(runs) > 1], known)
        spread = codes[np.add.reduceat(counted & U64(0xFFFFFFFF), runs[:-1]) > most]
        kept = [(row | KNOWN)[contained(row | KNOWN, repeated)] for row in rows]
        kept = [row ^ contained(row, spread).astype(np.uint32) for row in kept]
        offsets = np.cumsum([0, *map(len, kept)])
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "codes": lists(np.concatenate(kept).view(np.int32), offsets)})

    return repeated_codes


SEGMENT_COLUMNS = """bucket long, block long, anchor array<long>, doc_id array<long>, text array<int>, start array<int>,
    count array<int>, bytes binary"""


def send_segments(buckets: int, splitters: np.ndarray):
    """From a block and its repeated anchors, the segments to compare for each range of leading bytes.

    Of equal segments only the one with the smallest doc_id needs comparing; the
    strings of the others repeat it. These travel without bytes, as decided, and
    to any bucket. Where an anchor's strings are spread, each is a segment with
    its own hash in place of the anchor's.
    """

    def send(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = in_order(block)
        found = Segments(texts_of(block))
        replied = [b << 32 | row.values.to_numpy().view(np.uint32).astype(np.int64)
                   for b, row in zip(replies["bucket"].to_pylist(), replies["codes"])]
        replied = np.sort(np.concatenate([np.zeros(0, np.int64), *replied]))
        own, code = found.hash_places(buckets)
        keys = own << 32 | code
        together, spread = np.flatnonzero(contained(keys, replied)), np.flatnonzero(contained(keys ^ 1, replied))
        single = ranges(found.start[spread], found.count[spread])
        hashes = found.string_hashes(single)
        bucket = np.append(np.searchsorted(splitters, found.leading(together), "right"), hash_range(hashes, buckets))
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        start = np.append(found.start[together], single)[order]
        count = np.append(found.count[together], np.ones(len(single), np.int64))[order]
        text = np.append(found.text[together], np.repeat(found.text[spread], found.count[spread]))[order]
        anchor = np.append(found.anchor[together], hashes)[order]
        data = found.bytes_of(start, count)
        doc_id = pc.fill_null(block["doc_id"], np.iinfo(np.int64).max).to_numpy()[text]
        code = data.dictionary_encode().indices.to_numpy()
        least = np.full(len(code), np.iinfo(np.int64).max)
        np.minimum.at(least, code, doc_id)
        decided = doc_id > least[code]
        number = block["block"][0].as_py() if len(block) else 0
        bucket[decided] = number % buckets
        tables = []
        for part, is_decided in ((~decided, False), (decided, True)):
            key, offsets = grouped(bucket[part])
            content = [None] * len(key)
            if not is_decided:
                whole, at = binary_bytes(data.filter(pa.array(part)))
                content = [pa.compress(whole[at[i] : at[j]].tobytes(), "zstd", asbytes=True) for i, j in zip(offsets, offsets[1:])]
            tables.append(pa.table({
                "bucket": key, "block": np.full(len(key), number),
                "anchor": lists(anchor[part].view(np.int64), offsets), "doc_id": lists(doc_id[part], offsets),
                "text": lists(text[part].astype(np.int32), offsets),
                "start": lists((start - found.offsets[text])[part].astype(np.int32), offsets),
                "count": lists(count[part].astype(np.int32), offsets), "bytes": pa.array(content, pa.binary()),
            }))
        return pa.concat_tables(tables)

    return send


def multikey_sort(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the 50-byte strings that begin at these places, and where in it each run of equal strings begins.

    Strings are sorted by their first eight bytes; only those that tie are then
    sorted by the next eight, within their run, and so on.
    """
    padded = np.append(data, np.zeros(8, np.uint8)).astype(U64)
    eight = sum(padded[i : len(data) + i] << U64(56 - 8 * i) for i in range(8))
    order = np.argsort(eight[starts], kind="stable")
    begins = np.append(True, np.diff(eight[starts[order]]) != 0)
    for depth in range(8, LENGTH, 8):
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True)))
        if not len(tied):
            break
        run = np.cumsum(begins)[tied]
        unused = U64(8 * max(0, depth + 8 - LENGTH))
        values = eight[starts[order[tied]] + depth] >> unused
        within = np.lexsort((values, run))
        order[tied] = order[tied[within]]
        values = values[within]
        begins[tied] |= np.append(True, (values[1:] != values[:-1]) | (run[1:] != run[:-1]))
    return order, np.flatnonzero(begins)


def smallest_documents(segments: pa.Array, doc_id: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For every 50-byte string of the segments, in order, the smallest doc_id that holds it."""
    encoded = segments.dictionary_encode()
    code, distinct = encoded.indices.to_numpy(), encoded.dictionary
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, code, doc_id)
    data, offsets = binary_bytes(distinct)
    counts = np.diff(offsets) - LENGTH + 1
    order, runs = multikey_sort(data, ranges(offsets[:-1], counts))
    owner = np.repeat(least, counts)
    smallest = np.empty(len(order), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(owner[order], runs), np.diff(np.append(runs, len(order))))
    first = np.cumsum(counts) - counts
    return smallest[ranges(first[code], count)]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array and the offsets of each among them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def compare_segments(bucket: pa.Table) -> pa.Table:
    """From a bucket of segments, the covered stretches (text, start, end) of each block."""

    def flat(rows: pa.Table) -> tuple[np.ndarray, ...]:
        columns = (pc.list_flatten(rows[c]).to_numpy() for c in ("anchor", "doc_id", "text", "start", "count"))
        return np.repeat(rows["block"].to_numpy(), pc.list_value_length(rows["text"]).to_numpy()), *columns

    sent = pc.is_valid(bucket["bytes"])
    block, _, _, text, start, count = flat(bucket.filter(pc.invert(sent)))
    found = [(block, text, start, start + count + LENGTH - 1)]
    bucket = bucket.filter(sent)
    block, anchor, doc_id, text, start, count = flat(bucket)
    sizes = [int(x.values.to_numpy().sum()) + len(x) * (LENGTH - 1) for x in bucket["count"]]
    data = b"".join(pa.decompress(x.as_py(), n, "zstd", asbytes=True) for x, n in zip(bucket["bytes"], sizes))
    segments = binary_array(np.frombuffer(data, np.uint8), np.append(0, np.cumsum(count.astype(np.int64) + LENGTH - 1)))
    order = np.argsort(anchor, kind="stable")
    _, groups = grouped(anchor[order])
    size = np.append(0, np.cumsum(count[order], dtype=np.int64))
    first = 0
    while first < len(groups) - 1:
        last = max(first + 1, int(np.searchsorted(size[groups], size[groups[first]] + STRINGS_AT_ONCE, "right")) - 1)
        own = order[groups[first] : groups[last]]
        first = last
        strings = count[own].astype(np.int64)
        smallest = smallest_documents(segments.take(pa.array(own)), doc_id[own], strings)
        row = np.repeat(np.arange(len(own)), strings)
        hit = smallest < doc_id[own][row]
        new_row = np.append(np.append(True, row[1:] != row[:-1]), True)
        starts = np.flatnonzero(hit & (new_row[:-1] | ~np.append(False, hit[:-1])))
        ends = np.flatnonzero(hit & (new_row[1:] | ~np.append(hit[1:], False)))
        at = start[own][row] + ranges(np.zeros(len(own), np.int64), strings)
        found.append((block[own][row[starts]], text[own][row[starts]], at[starts], at[ends] + LENGTH))
    block, text, start, end = map(np.concatenate, zip(*found))
    order = np.argsort(block, kind="stable")
    key, offsets = grouped(block[order])
    return pa.table({"block": key} | {name: lists(values[order].astype(np.int32), offsets)
                                      for name, values in (("text", text), ("start", start), ("end", end))})


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of stretches as disjoint ones that do not touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.append(True, start[1:] > reach[:-1])
    return start[opens], reach[np.append(opens[1:], True)]


def cut_repeats(schema: pa.Schema, whole_characters: bool):
    """From a block and its covered stretches, the documents without them."""

    def cut(block: pa.Table, covered: pa.Table) -> pa.Table:
        block = in_order(block)
        data, offsets = text_bytes(texts_of(block))
        flat = lambda name: np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in covered[name])]).astype(np.int64)
        base = offsets[:-1][flat("text")]
        # A place of its own between texts keeps the stretches of neighbours apart.
        apart = flat("text")
        start, end = flat("start") + base + apart, flat("end") + base + apart
        if len(start):
            start, end = merged(start, end)
        text = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
        start, end = start - text, end - text
        if whole_characters:
            follows = lambda at: (at < offsets[text + 1]) & (data[np.minimum(at, len(data) - 1)] & 0xC0 == 0x80)
            for _ in range(3):
                start = start + follows(start)
                end = end - follows(end)
        steps = np.zeros(len(data) + 1, np.int32)
        np.add.at(steps, start, 1)
        np.add.at(steps, end, -1)
        stays = np.cumsum(steps[:-1]) == 0
        left = np.append(0, np.cumsum(stays))[offsets]
        kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[stays])])
        n_bytes = np.diff(offsets)
        added = {"kept": kept, "n_bytes": pa.array(n_bytes), "n_removed": pa.array(n_bytes - np.diff(left)),
                 "n_spans": pa.array(np.bincount(text, minlength=len(block)).astype(np.int64))}
        return pa.table([added.get(name, block[name] if name in block.schema.names else None) for name in schema.names], schema.names)

    return cut


def cut_repeated_text(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """The rows of (doc_id, text, ...) with kept (the remaining bytes), n_bytes, n_removed and n_spans.

    With whole_characters a character that is only partly covered stays whole.
    A null text counts as empty; texts under 50 bytes lose nothing. A null
    doc_id counts as the largest. Rows that share a doc_id never remove each
    other's text. Columns named like the added ones are replaced. An empty table
    gives an empty result.
    """
    spark, added = documents.sparkSession, ("kept", "n_bytes", "n_removed", "n_spans", "block")
    documents = documents.drop(*added)
    size, rows = documents.select(F.sum(F.octet_length("text")), F.count("*")).first()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, blocks = (max(least, (size or 0) // share + 1) for share in (BUCKET_BYTES, BLOCK_BYTES))
    splitters = sampled_splitters(documents, rows, buckets)
    placed = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    texts = placed.groupBy("block")

    offered = texts.applyInArrow(offer_anchors(buckets), "bucket long, block long, codes array<int>, segments array<int>")
    repeated = offered.groupBy("bucket").applyInArrow(repeated_anchors(MOST_SEGMENTS), "block long, bucket long, codes array<int>")
    segments = texts.cogroup(repeated.groupBy("block")).applyInArrow(send_segments(buckets, splitters), SEGMENT_COLUMNS)
    covered = segments.groupBy("bucket").applyInArrow(
        compare_segments, "block long, text array<int>, start array<int>, end array<int>")
    schema = documents.schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return texts.cogroup(covered.groupBy("block")).applyInArrow(cut_repeats(schema, whole_characters), schema)


def sampled_splitters(documents: DataFrame, rows: int, buckets: int) -> np.ndarray:
    """Leading bytes that cut the anchors of a sample of documents into ranges of about equal size."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"leading": Segments(batch.column("text")).leading()})

    draw = F.pmod(F.xxhash64(F.lit("splitters"), "doc_id"), F.lit(1 << 30)) < (1 << 30) * SAMPLED_DOCUMENTS // max(rows, SAMPLED_DOCUMENTS)
    sample = documents.where(draw).select("text").mapInArrow(leading, "leading long")
    cuts = sample.select(F.percentile_approx("leading", [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets)).first()[0]
    return np.unique(np.array(cuts or [], np.int64))


def drop_repeated_text(documents: DataFrame) -> DataFrame:
    """The documents without the passages that smaller doc_ids have, in whole characters; n_chars, if there, follows."""
    others = [c for c in documents.columns if c != "text"]
    cut = cut_repeated_text(documents.select("doc_id", "text", F.struct(*others).alias("row")), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.char_length(text).cast(dict(documents.dtypes).get("n_chars", "long"))}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns))


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of a table folder loses to documents with smaller ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeated_text(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
