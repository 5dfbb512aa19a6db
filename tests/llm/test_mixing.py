"""Source mixing: targets against a simple loop, and what is taken against the targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starloom.llm.mixing import mix_sources, mixed_documents, repeat_documents, rotating_weights


def simple_targets(sizes: dict, weights: dict, epochs: int) -> dict:
    targets, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > epochs * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: float(epochs * sizes[s]) for s in over}
        rest -= sum(epochs * sizes[s] for s in over)
        free -= over
    return targets


def check(rows: list, weights: dict, epochs: int = 3) -> None:
    sizes: dict = defaultdict(int)
    taken: dict = defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= epochs * r.size
    want = simple_targets(sizes, weights, epochs)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1


def test_targets_are_met(spark):
    rows = [(i, "w " * (i % 40), ["big", "big", "mid", None, "é"][i % 5] if i % 97 else "tiny") for i in range(900)]
    rows += [(None, None, "none"), (5, " one\ttwo ", "tiny"), (5, " one\ttwo ", "tiny"), (7, "long " * 90_000, "big")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, taken int")
    weights = rotating_weights(docs)
    by_name = {r.source: r.weight for r in weights.collect()}
    assert by_name == {"big": 1, "mid": 2, "none": 3, "tiny": 1, "é": 2, None: 3}
    mixed = mix_sources(docs.repartition(5), weights)
    found = mixed.collect()
    assert len(found) == len(rows)
    check(found, by_name)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(3), weights).collect()))
    copies = repeat_documents(mixed).select("text").collect()
    nearest = sum(min(r.taken % r.size, -r.taken % r.size) for r in found if r.size)
    assert abs(sum(len(r.text.split()) for r in copies) - sum(r.taken for r in found)) <= nearest


def test_documents_are_repeated_whole(spark):
    rows = [(i, f"{i}\n" + "two  words\n" * (i % 40), "ab"[i % 3 % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, rotating_weights(docs))
    found, copies = mixed.collect(), repeat_documents(mixed).collect()
    assert any(r.taken % r.size for r in found)
    assert {tuple(r) for r in copies} <= set(rows)
    for source in "ab":
        words = sum(len(r.text.split()) for r in copies if r.source == source)
        mine = [r for r in found if r.source == source]
        assert abs(words - sum(r.taken for r in mine)) == sum(min(r.taken % r.size, -r.taken % r.size) for r in mine)


def test_whole_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sources = {r.doc_id: r.source for r in docs.collect()}
    rows = mixed_documents(spark, sf_small).collect()
    assert len(rows) == len(sources) and sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), abs=len(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs, rotating_weights(docs)).count() == 0
