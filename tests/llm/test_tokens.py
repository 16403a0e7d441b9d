"""Encoding, packing and counting of tokens against the tokenizers library and exhaustive search."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.byte_pairs import VOCABULARY, decoded_text, encode_documents, read_definition, vocabulary
from shoplake.llm.packing import WINDOW, best_fit, pack_documents
from shoplake.llm.token_counts import WORD_START, Pieces, count_tokens, read_model
from tests.llm.conftest import sentence

ODD = [
    None, "", " ", "aaaaaaa aaa", " <|endoftext|>x<|endoftext|>", "it's we'll 'S  \n\n x  \t", "\x1c\x85\xa0\u2003x", "½Ⅷ²٣ é 日本語 🙂🙂\U0010ffff",
    "abab" * 20_000, " " * 500 + "a", "_a_ __ 12ab", sentence(3, 900), sentence(3, 900), "".join(map(chr, range(0x300, 0xD00))),
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_vocabulary_and_decode_to_the_text(documents, reference):
    definition = read_definition()
    encoded = encode_documents(documents(ODD), definition).select("*", decoded_text(F.col("token_ids"), definition).alias("back"))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].token_ids for i in range(len(ODD))] == [reference(t) for t in ODD]
    assert [rows[i].back for i in range(len(ODD))] == [t or "" for t in ODD]
    assert encode_documents(documents([]), definition).count() == 0


def test_words_merge_alike_together_and_alone():
    known, rng = vocabulary(read_definition()), random.Random(0)
    words = ["".join(rng.choice("aabthein ") for _ in range(rng.randint(1, 30))) for _ in range(300)]
    ids, offsets = known.encode_words(words)
    for i, word in enumerate(words):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == known.encode_words([word])[0].tolist()


def test_each_piece_goes_to_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, WINDOW - 1) for _ in range(700)]
    windows, offsets, used = best_fit(lengths)
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        left = min(fits) if fits else WINDOW
        if fits:
            room.remove(left)
        room.append(left - length)
    assert used == len(room) and best_fit([]) == ([], [], 0)
    filled = [0] * used
    for window, offset, length in sorted(zip(windows, offsets, lengths)):
        assert offset == filled[window]
        filled[window] += length
    assert sorted(WINDOW - f for f in filled) == sorted(room)


def test_packed_sequences_hold_every_token_once(documents, reference):
    pieces = pack_documents(documents(ODD), read_definition()).toPandas()
    for i, text in enumerate(ODD):
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == [*reference(text), 0]
        assert set(own.doc_tokens) == {own.length.sum()}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= WINDOW
    assert zlib.crc32(pieces.tokens[0]) and pack_documents(documents([]), read_definition()).count() == 0


def test_very_long_white_space_is_packed_like_any_text(documents, reference):
    texts = ["a  b" + " " * 2_000_000 + "c<|endoftext|> d", "x" + "\n" * 1_100_000, "plain words"]
    pieces = pack_documents(documents(texts), read_definition()).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert np.array_equal(np.frombuffer(b"".join(own.tokens), "<u4"), [*reference(text), 0])


def best_split(pieces: Pieces, word: str) -> tuple[float, int]:
    """Score and negated token count of the best of all splits of a word."""
    word, found = WORD_START + word, []
    for cuts in product((False, True), repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        whole = [[(pieces.score[p], -1)] if p in pieces.score else [] for p in parts]
        in_bytes = [[(len(p.encode()) * pieces.byte_score, -len(p.encode()))] if len(p) == 1 else [] for p in parts]
        options = [a + b for a, b in zip(whole, in_bytes)]
        if all(options):
            best = [max(o) for o in options]
            found.append((sum(b[0] for b in best), sum(b[1] for b in best)))
    return max(found)


def test_shared_prefixes_give_the_best_split_of_every_word():
    pieces = Pieces(read_model())
    words = ["the", "then", "thenar", "th", "a", "é🙂b", "unbreak", "unbroken", "zzzzqq", "日本"]
    counts, scores = pieces.split_words(words)
    for word, count, score in zip(words, counts, scores):
        want = best_split(pieces, word)
        assert abs(score - want[0]) < 1e-9 and count == -want[1]


def test_document_counts_are_the_sums_over_their_words(documents):
    texts = [None, "", " \n", "then the then", sentence(1), sentence(1)]
    rows = {r.doc_id: r for r in count_tokens(documents(texts), read_model()).collect()}
    pieces = Pieces(read_model())
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert rows[i].n_words == len(words)
        assert rows[i].n_tokens == sum(int(pieces.split_words([w])[0][0]) for w in words)
    assert count_tokens(documents([]), read_model()).count() == 0
