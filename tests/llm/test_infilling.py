"""Fill-in-the-middle texts against a plain version on whole strings. The odd texts are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shoplake.llm import infilling
from tests.conftest import data_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n, hashed = len(units), SHA(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(hashed[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return (doc_id, n, "plain", None, None, SHA(text), SHA(text))
    x, y = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, x), (x, y), (y, n)))
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, len(prefix), len(middle), SHA(output), SHA(text))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_tables(spark, tables):
    documents = spark.read.parquet(f"{data_dir(tables)}/documents.parquet").collect()
    got = infilling.run_infilling(spark, data_dir(tables)).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, got)) == order(plainly(r.doc_id, r.text) for r in documents)


ODD = ["", None, " ", "\n\t ", "word", " word ", "a <P> b c d", "< S> <", "é ü  ñ　x y", "x" * 300, "one two  three\r\n", "日本 語 " * 40, "<S" * 30 + " >" * 30]


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_frames_of_any_size_give_the_same_texts(spark, documents, monkeypatch, size):
    monkeypatch.setattr(infilling, "FRAME_BYTES", size)
    framed = lambda text: list(infilling.framed(infilling.np.frombuffer(text.encode(), infilling.np.uint8), infilling.zstandard.ZstdCompressor().compress))
    opened = lambda frames: lambda i: infilling.zstandard.ZstdDecompressor().decompress(frames[i]["data"])
    for text in filter(None, ODD):
        frames, units = framed(text), UNIT.findall(text)
        assert frames[-1]["units"] == len(units) and frames[-1]["chars"] == len(text)
        for cut in range(len(units) + 1):
            start = "".join(units[:cut])
            assert infilling.cut_place(frames, cut, opened(frames)) == (len(start.encode()), len(start))


def test_odd_rows(spark, documents):
    rows = [(i, text) for i in range(40) for text in ODD] + [(None, "a b c d"), (None, "a b c d")]
    made = infilling.fill_in_middle(documents(rows).withColumnRenamed("lang", "form").withColumnRenamed("source", "n"))
    made = made.withColumn("digests", infilling.output_digests(F.col("output"), F.col("form"))).withColumn("text", infilling.output_text(F.col("output")))
    got = made.collect()
    key = lambda row: str(row)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, *r.digests) for r in got), key=key) == sorted((plainly(*row) for row in rows), key=key)
    assert all(SHA(r.text) == r.digests.output_sha256 for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_long_text_and_empty_table(spark, documents):
    long = "".join(f"word{i} \n" for i in range(60_000))
    made = infilling.fill_in_middle(documents([(i, long) for i in range(4)]))
    got = made.withColumn("digests", infilling.output_digests(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, *r.digests) for r in got) == [plainly(i, long) for i in range(4)]
    assert infilling.fill_in_middle(documents([])).count() == 0
