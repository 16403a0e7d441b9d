"""What each stage of the corpus pipeline drops, on a small table made up for the test, and accuracy on held-out labels."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import languages, quality
from shoplake.llm.byte_pairs import VOCABULARY
from shoplake.llm.storage import stored
from tests.conftest import data_dir
from tests.llm.conftest import WORDS


def text(seed, size=90):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(size))


def test_each_stage_drops_what_it_should(spark, documents, workdir):
    good = {i: text(i) for i in range(200)}
    junk = {1000 + i: "".join(f"{random.Random(i * 50 + k).choice('$#%&')}{k} BUY NOW!!! " for k in range(40)) for i in range(200)}
    passage = " ".join(good[2].split()[20:50])
    added = {500: good[0].replace(" ", " \n"), 501: good[1] + " more", 502: f"{text(502, 60)} {passage} {text(503, 60)}"}
    documents([*good.items(), *junk.items(), *added.items()]).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1) for i in good] + [(i, 0) for i in junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")

    docs, left = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, workdir), name)
        left[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert ids["quality"] == good.keys() | added.keys()
    assert ids["exact_duplicates"] == ids["quality"] - {500}
    assert ids["near_duplicates"] == ids["repeated_text"] == ids["packing"] == ids["quality"] - {500, 501}

    texts = {r.doc_id: r.text for r in left["repeated_text"]}
    assert {i: texts[i] for i in good} == good and all(r.n_chars == len(r.text) for r in left["repeated_text"])
    # A space beside the passage may go with it.
    assert passage not in texts[502] and 0 <= len(added[502]) - len(passage) - len(texts[502]) <= 2

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode
    packed = {}
    for row in sorted(left["packing"], key=lambda r: (r.doc_id, r.start)):
        packed.setdefault(row.doc_id, []).extend(np.frombuffer(row.tokens, np.uint32).tolist())
    assert packed == {i: [*encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}


@pytest.mark.parametrize("run, label, held_out, least", [
    (languages.run_languages, "documents", "lang_pred = lang", 0.97), (quality.run_quality, "labels", "predicted = quality", 0.95)])
def test_accuracy_on_rows_whose_labels_were_not_learned(spark, run, label, held_out, least):
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/{label}.parquet").drop("text", "source", "n_chars")
    rows = run(spark, data_dir("sf0.01")).where("held_out").join(truth, "doc_id")
    known = rows.where("lang IS NOT NULL" if label == "documents" else "quality IS NOT NULL")
    right, count = known.where(held_out).count(), known.count()
    assert count > 50 and right >= least * count
