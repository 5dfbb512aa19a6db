"""The quality classifier: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm.quality import document_quality, follow_the_leader, score_quality, train_quality


def test_learns_from_labels_and_scores_unseen_texts(spark):
    pick = random.Random(2)
    plain = [f"word{i}" for i in range(300)]

    def text(good: int) -> str:
        words = pick.choices(plain, k=pick.randint(20, 80))
        return " ".join(w if good or pick.random() < 0.7 else f"{w}###" for w in words)

    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    known = [(i, int(good)) for i, _, good in rows if i < 400]
    labels = spark.createDataFrame([*known, (None, 1), (3, None), (9999, 0), known[0]], "doc_id long, quality int")
    weights = train_quality(docs, labels)
    unseen = {r.doc_id: r.score for r in score_quality(docs, weights).collect() if r.doc_id >= 400}
    right = sum((unseen[i] >= 0.5) == good for i, _, good in rows if i >= 400)
    assert right >= 0.97 * len(unseen)


def test_odd_texts_have_a_score(spark):
    texts = [None, "", " \n", "one", "é" * 50_000, "a b " * 600_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    weights = train_quality(docs.selectExpr("1L AS doc_id", "text"), no_labels)
    assert [r.score for r in score_quality(docs, weights).collect()] == [0.5] * len(texts)
    assert score_quality(docs.limit(0), weights).count() == 0


def test_update_keeps_useless_weights_at_zero():
    examples = [(np.array([0, 5 + i % 2]), np.array([1.0, 1.0])) for i in range(200)]
    weights = follow_the_leader(examples, np.array([i % 2 for i in range(200)]), 2, 0.5, 1.0, 0.02, 0.1)
    assert weights[6] > 1 and weights[5] < -1 and np.count_nonzero(weights) == 3


def test_held_out_documents(spark, sf_medium):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, sf_medium).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)
