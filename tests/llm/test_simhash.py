"""SimHash near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from starloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starloom.operators.components import connected_components


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return name


def test_matches_brute_force(spark):
    pick = random.Random(8)
    texts: list[str | None] = []
    for _ in range(12):
        words = [pick.choice("ABcdéfgh") + str(pick.randrange(50)) for _ in range(pick.randint(80, 300))]
        for _ in range(pick.randint(1, 8)):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "new"
    texts += [None, "", " \t\n", "one", "One", "one two three", texts[0], "x " * 70_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    prints = {i: simple_fingerprint(t) for i, t in rows}
    names = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r["__id"]], names[r["__id"]])
    kept = drop_near_duplicates(docs.withColumn("print", F.lit("mine"))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(names.values()))
    assert {r.text for r in kept} <= set(texts)


def test_spark_hashes_words_alike(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first().h
    assert value % 2**64 == simple_fingerprint("a b c d")


def test_components_of_long_chains(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(1000, 1001), (1001, 1002), (1002, 1000), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links.union(other)).collect()}
    assert len({found[i] for i in range(1, 401)}) == 1
    assert len({found[i] for i in (1000, 1001, 1002)}) == 1 and found[1000] != found[1]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0
