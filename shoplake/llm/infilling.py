"""Fill-in-the-middle training texts, cut out of compressed frames.

A document is cut at two places chosen by its id, and its parts are written in
another order between markers, so that a model learns to fill a gap. Where to
cut depends on the document's length in units (words with the white space before
them), so each text is first stored as independent Zstandard frames with running
counts of units and characters. The cuts are then found by opening the frames
they fall in; all others go to the result as they are. Digests read the frames
one after the other. No step holds a whole text uncompressed besides its input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from shoplake.llm.hashing import SPACE, text_bytes
from shoplake.llm.storage import read_table, stored

SEED, CUT_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80
"""Of a hundred documents so many are cut, and of a hundred cut ones so many begin with the suffix."""
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 1 << 16

FRAME = pa.struct({"units": pa.int64(), "chars": pa.int64(), "size": pa.int64(), "data": pa.binary()})
FRAMES = ArrayType(StructType().add("units", "long").add("chars", "long").add("size", "long").add("data", "binary"))
REARRANGED = StructType().add("prefix_chars", "long").add("middle_chars", "long").add("output", ArrayType(BinaryType()))


def unit_ends(data: np.ndarray, at_end: bool) -> np.ndarray:
    """Where units end within bytes; the last byte of a text always ends one."""
    space = SPACE[data]
    ends = np.append(~space[:-1] & space[1:], at_end)
    return np.flatnonzero(ends) + 1


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def framed(data: np.ndarray, compress) -> Iterator[dict]:
    """The frames of a text: running counts of units, characters and bytes, and the compressed bytes."""
    a = units = chars = 0
    while a < len(data):
        b = min(a + FRAME_BYTES, len(data))
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b += 1
        at_end = b == len(data) or bool(SPACE[data[b]] and not SPACE[data[b - 1]])
        units += len(unit_ends(data[a:b], at_end))
        chars += characters(data[a:b])
        yield {"units": units, "chars": chars, "size": b, "data": compress(data[a:b].tobytes())}
        a = b


@F.arrow_udf(FRAMES)
def text_frames(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    data, offsets = text_bytes(texts)
    return pa.array([list(framed(data[a:b], compress)) for a, b in zip(offsets, offsets[1:])], pa.list_(FRAME))


def cut_place(frames: list[dict], units: int, opened) -> tuple[int, int]:
    """The place in bytes and in characters after so many units; it opens one frame at most."""
    before = {"units": 0, "chars": 0, "size": 0}
    for number, frame in enumerate(frames):
        if units == before["units"]:
            break
        if units <= frame["units"]:
            data = np.frombuffer(opened(number), np.uint8)
            ends = np.append(unit_ends(data, False), len(data))
            place = ends[units - before["units"] - 1]
            return before["size"] + int(place), before["chars"] + characters(data[:place])
        before = frame
    return before["size"], before["chars"]


def part_frames(frames: list[dict], start: int, end: int, opened, compress) -> Iterator[bytes]:
    """The bytes from start to end as frames: those that lie within as they are, the others cut."""
    a = 0
    for number, frame in enumerate(frames):
        b = frame["size"]
        if start <= a and b <= end:
            yield frame["data"]
        elif max(a, start) < min(b, end):
            yield compress(opened(number)[max(start - a, 0) : end - a])
        a = b


@F.arrow_udf(REARRANGED)
def rearranged(frames: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The text with its parts in the order of its form, as frames, and the lengths of its prefix and middle."""
    compress, decompress = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
    marks = {mark: compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    rows = []
    for row, kind, *cuts in zip(frames, form.to_pylist(), first.to_pylist(), second.to_pylist()):
        row = row.as_py()
        if kind == "plain":
            rows.append({"output": [frame["data"] for frame in row]})
            continue
        kept: dict[int, bytes] = {}

        def opened(number: int) -> bytes:
            if number not in kept:
                kept.clear()
                kept[number] = decompress(row[number]["data"])
            return kept[number]

        (x, prefix_chars), (y, cut_chars) = (cut_place(row, cut, opened) for cut in cuts)
        places = {PREFIX: (0, x), MIDDLE: (x, y), SUFFIX: (y, row[-1]["size"])}
        order = (PREFIX, SUFFIX, MIDDLE) if kind == "psm" else (SUFFIX, PREFIX, MIDDLE)
        output = [piece for mark in order for piece in (marks[mark], *part_frames(row, *places[mark], opened, compress))]
        rows.append({"prefix_chars": prefix_chars, "middle_chars": cut_chars - prefix_chars, "output": output})
    return pa.array(rows, pa.struct({"prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.list_(pa.binary())}))


def opened_frames(frames: Iterable[bytes]) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(frame) for frame in frames)


def restored_parts(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text from the frames of an output, piece by piece: the parts between the markers in their first order."""
    if form == "plain":
        yield from opened_frames(frames)
        return
    starts, size, tail = {}, 0, b""
    for piece in opened_frames(frames):
        seen = tail + piece
        for mark in (PREFIX, SUFFIX, MIDDLE):
            if mark not in starts and (at := seen.find(mark)) >= 0:
                starts[mark] = size - len(tail) + at
        size, tail = size + len(piece), seen[-2:]
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start = starts[mark] + len(mark)
        end = min([size, *(at for at in starts.values() if at >= start)])
        a = 0
        for piece in opened_frames(frames):
            if a < end and start < a + len(piece):
                yield piece[max(start - a, 0) : end - a]
            a += len(piece)


def digest(pieces: Iterable[bytes]) -> str:
    whole = hashlib.sha256()
    for piece in pieces:
        whole.update(piece)
    return whole.hexdigest()


@F.arrow_udf(StructType().add("output_sha256", "string").add("restored_sha256", "string"))
def output_digests(output: pa.Array, form: pa.Array) -> pa.Array:
    """Digests of an output's text and of the text rebuilt from it."""
    rows = zip(output.to_pylist(), form.to_pylist())
    return pa.array([{"output_sha256": digest(opened_frames(frames)), "restored_sha256": digest(restored_parts(frames, kind))} for frames, kind in rows],
                    pa.struct({"output_sha256": pa.string(), "restored_sha256": pa.string()}))


@F.arrow_udf(StringType())
def output_text(output: pa.Array) -> pa.Array:
    """The text of an output."""
    return pa.array([b"".join(opened_frames(frames)).decode() for frames in output.to_pylist()], pa.string())


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row.

    n is the text's number of units. form is "psm" (prefix, suffix, middle),
    "spm" (suffix first) or "plain" for a text left as it is; then both lengths
    are null. output holds the new text as Zstandard frames: output_text and
    output_digests read them, and joined they are one valid compressed file.

    A text that is null, empty or holds a marker stays plain, so the original
    can always be rebuilt. Rows are treated one by one: repeated rows give equal
    results, a null doc_id has draws of its own, other columns are not looked
    at, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    marked = text.contains(PREFIX.decode()) | text.contains(SUFFIX.decode()) | text.contains(MIDDLE.decode())
    frames = stored(documents.select(F.col(id_column).alias("doc_id"), marked.alias("marked"), text_frames(text).alias("frames")), "text_frames")
    first, second, cut, order = draws(F.col("doc_id"), seed)
    n = F.coalesce(F.try_element_at("frames", F.lit(-1))["units"], F.lit(0))
    form = F.when((F.col("n") == 0) | F.col("marked") | (cut % 100 >= CUT_PERCENT), "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    places = first % (F.col("n") + 1), second % (F.col("n") + 1)
    rows = frames.withColumn("n", n).withColumn("form", form)
    rows = rows.withColumn("made", rearranged(F.col("frames"), F.col("form"), F.least(*places), F.greatest(*places)))
    return rows.select("doc_id", "n", "form", "made.*")


def run_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document of a table folder, as digests of the new and the rebuilt text."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    made = made.withColumn("digests", output_digests(F.col("output"), F.col("form")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")
