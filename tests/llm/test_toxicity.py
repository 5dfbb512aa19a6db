"""The toxicity model: scores against the plain formula, meetings of terms, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starloom.llm.textbytes import RollingHash, text_buffer
from starloom.llm.toxicity import (
    FACTORS, TERM_BITS, Machine, document_toxicity, fit_machine, score_terms, score_toxicity, terms_of, train_toxicity,
)


def terms(texts: list[str]):
    return terms_of(RollingHash(), *text_buffer(pa.array(texts, pa.string())))


def test_scores_equal_the_sum_over_all_pairs_of_terms():
    pick = np.random.default_rng(3)
    machine = Machine(0.3, pick.normal(size=1 << TERM_BITS), pick.normal(size=(1 << TERM_BITS, FACTORS)))
    found = terms(["", "one two two three", "!?", "walking walked été", "x"])
    for i, score in enumerate(score_terms(machine, found)):
        at, x = (part[found.first[i] : found.first[i + 1]] for part in (found.at, found.value))
        total = 0.3 + sum(machine.weights[a] * v for a, v in zip(at, x))
        total += sum(machine.factors[at[j]] @ machine.factors[at[k]] * x[j] * x[k] for k in range(len(at)) for j in range(k))
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_a_word_and_its_stems_are_terms():
    found = terms(["walking walked", "walking", "walk"])
    first, second, third = (set(found.at[a:b]) for a, b in zip(found.first[:-1], found.first[1:]))
    assert len(first) == 4 and len(second) == 3 and second < first  # "walked" is its own longer stem
    assert third == {found.at[found.first[2]]} and third < second  # the stem of four bytes is the word itself


def test_learns_that_two_terms_matter_only_together():
    pick = random.Random(4)
    plain = [f"w{i}" for i in range(40)]

    def example(i: int) -> tuple[str, int]:
        marks = [w for w, bit in (("insult", 1), ("group", 2)) if (i % 4) & bit]
        return " ".join([*pick.choices(plain, k=6), *marks]), int(i % 4 == 3)

    texts, labels = zip(*[example(i) for i in range(1600)])
    found = terms(list(texts))
    examples = [(found.at[a:b], found.value[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
    machine = fit_machine(examples[:1200], np.array(labels[:1200], float), 10, 0.5, 1e-4, 2.5)
    right = (score_terms(machine, found)[1200:] >= 0.5) == np.array(labels[1200:])
    assert right.mean() >= 0.98
    insult, group = (terms([w]).at for w in ("insult", "group"))
    assert (machine.factors[insult[0]] * machine.factors[group[0]]).sum() > 0


def test_odd_rows(spark):
    texts = [None, "", " \n", "one", "É" * 50_000, "a b " * 300_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    untrained = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, untrained).collect()] == [0.5] * len(texts)
    odd = spark.createDataFrame([(None, 1), (1, None), (2, 0), (2, 1), (3, 0), (77, 1)], "doc_id long, toxic int")
    trained = score_toxicity(docs, train_toxicity(docs, odd))
    assert trained.columns == docs.columns and all(0 <= r.score <= 1 for r in trained.collect())
    assert score_toxicity(docs.limit(0), untrained).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in rows if labels[r.doc_id]]
    clean = [r.predicted for r in rows if not labels[r.doc_id]]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)
