"""Vectorised word hashing for batches of texts held in Arrow arrays.

The functions run inside Spark tasks. They read the UTF-8 bytes of a batch in
place and hash every word with array operations, so no Python string is made
per word. Hashes depend only on the bytes: they are the same in every task and
every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
"""Texts are taken in chunks of about this many bytes, which bounds the memory of a task."""
SLICE_BYTES = 1 << 19
"""Bytes are hashed in slices of this length, however long a text is."""

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Bytes that separate words: space and the control characters from tab to carriage return."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * BASE)
LOWER_CODES = BYTE_CODES[LOWER]


class Powers:
    """Powers of the hash base and of its inverse, as many as one slice needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 100)
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(size, base, U64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the offsets where each text begins; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its length says, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def parts(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items with about `size` bytes each; a longer item is a range of its own."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `size` bytes each; a longer text is a range of its own."""
    return parts(text_bytes(texts)[1], size)


def counted(group: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text belong to a group, given as 256 flags."""
    before, total = np.zeros(len(offsets), np.int64), 0
    for a in range(0, len(data), SLICE_BYTES):
        sums = np.cumsum(group[data[a : a + SLICE_BYTES]])
        first, last = np.searchsorted(offsets, [a, a + len(sums)], "right")
        before[first:last] = total + sums[offsets[first:last] - a - 1]
        total += sums[-1]
    return np.diff(before)


def word_pieces(data: np.ndarray, offsets: np.ndarray, a: int, b: int, codes: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length and hash sum of each word, or part of one, within the bytes from a to b."""
    inside = ~separators[data[a:b]]
    edge = np.zeros(b - a + 1, bool)
    first, last = np.searchsorted(offsets, [a, b])
    edge[offsets[first:last] - a] = True
    edge[[0, -1]] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    up, down = POWERS.upto(b - a + 1)
    sums = np.zeros(b - a + 1, U64)
    np.cumsum(codes[data[a:b]] * up[:-1], out=sums[1:])
    return starts + a, ends - starts, (sums[ends] - sums[starts]) * down[starts]


def hashed_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, in text order, and the offsets of each text's words among them.

    Words are maximal runs of bytes other than the separators; with fold_case
    the letters A-Z count as a-z. A word that goes on in the next slice is put
    together from its pieces.
    """
    codes = LOWER_CODES if fold_case else BYTE_CODES
    found = [word_pieces(data, offsets, a, min(a + SLICE_BYTES, len(data)), codes, separators) for a in range(0, len(data), SLICE_BYTES)]
    if not found:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    starts, lengths, sums = map(np.concatenate, zip(*found))
    at_edge = np.flatnonzero((starts % SLICE_BYTES == 0) & (starts > 0))
    continued = [i for i in at_edge if i and starts[i - 1] + lengths[i - 1] == starts[i] and starts[i] not in offsets]
    whole = np.ones(len(starts), bool)
    whole[continued] = False
    for i in continued:
        word = i - 1 if whole[i - 1] else word
        sums[[word]] += U64(pow(int(BASE), int(lengths[word]), 1 << 64)) * sums[[i]]
        lengths[word] += lengths[i]
    starts = starts[whole]
    return mix(sums[whole] + lengths[whole].astype(U64)), np.searchsorted(starts, offsets)


SHINGLE_FACTORS = mix(np.arange(1, 65, dtype=U64)) | U64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `size` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = words[:count] * SHINGLE_FACTORS[0]
    for i in range(1, size):
        total = total + words[i : i + count] * SHINGLE_FACTORS[i]
    return np.unique(mix(total + U64(size)))
