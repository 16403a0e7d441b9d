"""Toxicity by labelled examples: exact neighbours, held-out accuracy and odd rows. The insults are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import toxicity
from tests.conftest import data_dir
from tests.llm.conftest import sentence


def test_neighbours_equal_a_search_through_all_examples():
    rng = np.random.default_rng(3)
    vector = lambda: np.sort(rng.choice(40, rng.integers(0, 9), replace=False))
    rows = [(i, int(rng.random() < 0.3), words := vector(), rng.integers(1, 4, len(words))) for i in range(500)]
    rows += [(1000 + row[0], *row[1:]) for row in rows[:200]]
    examples = toxicity.Examples(rows, rng.integers(1, 900, 40), 1000, 0.3)
    dense = np.zeros((len(rows), 40))
    for i, (_, _, words, times) in enumerate(rows):
        dense[i, words] = examples.weights(words, times)
    for _ in range(300):
        words = vector()
        weight = examples.weights(words, rng.integers(1, 4, len(words)))
        near, similarity = examples.nearest(words, weight)
        whole = np.round(dense[:, words] @ weight, 9)
        order = sorted((i for i in range(len(rows)) if whole[i] > 1e-9), key=lambda i: (-whole[i], rows[i][0]))[: toxicity.NEIGHBOURS]
        assert examples.doc_id[near].tolist() == [rows[i][0] for i in order] and np.allclose(similarity, whole[order])


def test_rising_fit():
    x, y = toxicity.rising(np.array([3, 1, 2, 2, 4.0]), np.array([0, 0, 1, 0, 1.0]), np.array([1, 1, 1, 1, 2.0]))
    assert x.tolist() == [1, 2, 3, 4] and np.allclose(y, [0, 1 / 3, 1 / 3, 1])


@pytest.mark.parametrize("tables, least", [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_held_out_accuracy(spark, tables, least):
    """Recall of toxic documents whose labels were never learned, and precision of what is called toxic."""
    labels = spark.read.parquet(f"{data_dir(tables)}/labels.parquet").where("toxic IS NOT NULL")
    got = toxicity.run_toxicity(spark, data_dir(tables)).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    caught = sum(r.predicted and r.toxic for r in got)
    assert caught >= least * sum(r.toxic for r in got) and caught >= 0.85 * sum(r.predicted for r in got)


def test_odd_rows(spark, documents):
    insult = lambda i: sentence(i, 30) + (" you zorgon" if i % 3 == 0 else " Zorgon, blick!" if i % 3 == 1 else " blick")
    rows = [(i, insult(i) if i % 2 else sentence(i, 30)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, 1), (5, None), (None, 1), (7777, 1), (8, 7)], "doc_id long, toxic int")
    odd = [(1000, None), (1001, ""), (1002, "ZORGON"), (1003, "12 !? \n"), (1004, "calm words " * 50_000), (1004, "blick " * 50_000), (None, "a zorgon"), (2, sentence(2, 30))]
    table = documents(rows + odd).withColumnRenamed("lang", "score").withColumnRenamed("source", "toxic")
    got = toxicity.judge_toxicity(table, labels).collect()
    assert len(got) == len(rows + odd) and all(0 <= r.score <= 1 for r in got)
    toxic = [r for r in got if r.score >= toxicity.THRESHOLD]
    assert sorted(str(r.doc_id) for r in toxic) == sorted([str(i) for i in range(1, 200, 2)] + ["1002", "1004", "None"])
    assert all(len(r.evidence) == toxicity.NEIGHBOURS and all(e.toxic for e in r.evidence) for r in toxic)
    assert {len(r.evidence) for r in got if r.doc_id in (1000, 1001, 1003)} == {0}


def test_no_labels_and_empty_table(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.judge_toxicity(documents([]), labels).count() == 0
    assert [tuple(r) for r in toxicity.judge_toxicity(documents(["a b"]), labels.limit(0)).select("score", F.size("evidence")).collect()] == [(0.0, 0)]
