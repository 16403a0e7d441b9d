"""Exact and near duplicates and repeated text, against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplake.llm import repeated_text
from shoplake.llm.components import connected_components
from shoplake.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from shoplake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from shoplake.llm.repeated_text import cut_repeated_text, drop_repeated_text
from tests.llm.conftest import sentence

ODD = [None, "", " ", "  \n", "one", "One", "one ", "é ü", "a b", "a\t\n b", "x" * 70_000, "x" * 70_000]


def exact_by_hand(rows):
    """(doc_id, keep_id, group_size, text_sha256) of (doc_id, text) rows."""
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)


def test_exact_duplicates_of_odd_and_very_common_texts(spark, documents):
    texts = ODD + ["same text"] * 300 + [sentence(i) for i in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_duplicates(documents(texts)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == exact_by_hand(enumerate(texts))
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_row_of_equal_texts_stays_whole(documents):
    table = documents([(3, "a  b"), (1, "a b"), (1, "a b"), (None, "c"), (2, "a b c")]).withColumn("kept", F.lit("x"))
    left = drop_exact_duplicates(table)
    assert left.columns == table.columns
    assert sorted((r.doc_id or -1, r.text, r.kept) for r in left.collect()) == [(-1, "c", "x"), (1, "a b", "x"), (2, "a b c", "x")]
    assert drop_exact_duplicates(table.limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_by_hand(texts):
    """(doc_id, set size, component) by comparing all pairs."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_match_a_comparison_of_all_pairs(documents):
    base = sentence(1, 120).split()
    chain = [" ".join(base[: 120 - 3 * i] + sentence(5, 3 * i).split()) for i in range(14)]
    edits = [" ".join(w if (i * 37 + k) % 40 else f"new{k}" for i, w in enumerate(base)) for k in range(12)]
    texts = [None, "", " \n", "one two", "ONE  two", "two one", *chain, *edits, *(sentence(i) for i in range(20, 40)), sentence(20) + " end"]
    got = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == near_by_hand(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_leave_rows_without_id_and_keep_columns(documents):
    table = documents([(5, sentence(1)), (4, sentence(1) + " x"), (None, sentence(1)), (None, None)]).withColumn("kept", F.lit(1))
    left = drop_near_duplicates(table)
    assert left.columns == table.columns and {r.doc_id for r in left.collect()} == {4, None} and left.count() == 3
    assert near_duplicates(table.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_the_links_of_each_text(documents):
    table = documents([(7, sentence(1)), (7, sentence(2)), (3, sentence(1) + " x"), (9, sentence(2) + " y"), (8, sentence(3))])
    groups = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(table).collect()}
    assert groups == {(7, 3, False), (3, 3, True), (7, 7, True), (9, 7, False), (8, 8, True)}
    assert sorted((r.doc_id, r.text == sentence(2)) for r in drop_near_duplicates(table).collect()) == [(3, False), (7, True), (8, False)]


def test_components_of_a_long_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 203)}


def repeats_by_hand(texts):
    """(bytes, removed, spans, what is left) of each text, in order of doc_id."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                covered[i : i + 50] = b"\1" * 50
        seen.update(strings)
        found.append((len(data), sum(covered), len(re.findall(b"\1+", covered)), bytes(b for b, c in zip(data, covered) if not c)))
    return found


def test_repeated_text_matches_a_search_of_all_strings(documents):
    shared, line = sentence(90, 30), "The very same line of text stands in many documents here.\n"
    texts = [None, "", "short", shared, f"a {shared} b", f"{shared[:49]}|{shared[20:70]}|{shared[60:109]}", "é" * 60, "xé" + "é" * 30, "é" * 25,
             *(f"{i}{line}{sentence(i, 12)}" for i in range(40)), "ab " * 50, "b ab " * 20, shared, "x" * 3000, "x" * 70]
    got = cut_repeated_text(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == repeats_by_hand(texts)


def test_strings_around_a_very_common_anchor_are_spread(documents, monkeypatch):
    footer = "All rights to this page are reserved by its owners."
    texts = [f"{sentence(i, 8)} {i * i} {footer}{i % 7} {sentence(i + 500, 8)}" for i in range(200)]
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", 20)
    groups = Counter()
    blocks = [pa.table({"doc_id": range(b, 200, 4), "text": texts[b::4], "block": [b] * 50}) for b in range(4)]
    offered = pa.concat_tables(map(repeated_text.offer_anchors(1), blocks))
    replies = repeated_text.repeated_anchors(repeated_text.MOST_SEGMENTS)(offered)
    for b, block in enumerate(blocks):
        sent = repeated_text.send_segments(1, np.zeros(0, np.int64))(block, replies.filter(pa.array(np.array(replies["block"]) == b)))
        groups.update(a for row in sent.to_pylist() if row["bytes"] for a in row["anchor"])
    assert 1 < max(groups.values()) <= 20
    got = cut_repeated_text(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == repeats_by_hand(texts)


def test_documents_without_repeats_keep_whole_characters_and_columns(documents):
    accents = "é" * 40
    table = documents([(1, f"a{accents}b"), (2, f"è{accents}ç"), (3, None), (None, f"a{accents}b"), (2, "other")]).withColumn("kept", F.lit("k"))
    left = drop_repeated_text(table)
    assert left.columns == table.columns
    rows = sorted(((r.doc_id or 9, r.text or "", r.n_chars, r.kept) for r in left.collect()), key=str)
    assert rows == sorted([(1, f"a{accents}b", 42, "k"), (2, "èç", 2, "k"), (3, "", None, "k"), (9, "", 0, "k"), (2, "other", 5, "k")], key=str)
    assert drop_repeated_text(table.limit(0)).count() == 0
