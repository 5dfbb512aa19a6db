"""Repeated-window removal against a brute-force version on small texts."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm.repeated_windows import _repeats_of_smaller, remove_repeated_windows


def expected(rows: list[tuple], window: int) -> list[tuple]:
    split = [(i if i is not None else -(2**63), (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, words in split:
        for j in range(len(words) - window + 1):
            key = tuple(words[j : j + window])
            first[key] = min(first.get(key, i), i)
    result = []
    for i, words in split:
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone.update(range(j, j + window))
        result.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return result


def test_matches_brute_force(spark):
    pick = random.Random(5)
    words = ["uno", "dos", "tres", "más", "x"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40)))) for i in range(60)]
    shared = " ".join(f"w{i}" for i in range(30))
    rows += [(100 + i, f"begin{i}\n{shared}\tend{i}") for i in range(20)]
    rows += [(7, "a b " * 9), (7, rows[3][1]), (None, shared), (None, None), (200, None), (201, ""), (202, " \n\t ")]
    rows += [(203, "one " * 3000), (204, "one " * 50)] + [rows[70]] * 3
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, part string").repartition(5)
    out = remove_repeated_windows(docs, window=4).collect()
    got = sorted(
        ((r.doc_id is not None, r.doc_id or 0), r.n_words, sum(x.end - x.start for x in r.removed), " ".join((r.text or "").encode().decode().split(" ")).encode().split())
        for r in out
    )
    want = sorted(
        ((i is not None, i or 0), n, gone, kept.encode().split())
        for (i, _), (n, gone, kept) in zip(rows, expected(rows, 4), strict=True)
    )
    assert got == want
    assert {r.part for r in out} == {"kept"}


def test_windows_that_share_only_one_hash_do_not_match():
    hashes, seconds = np.array([5, 5, 5, 9, 5], np.uint64), np.array([1, 2, 1, 2, 3], np.uint16)
    assert _repeats_of_smaller(hashes, seconds, np.array([1, 2, 3, 4, 5])).tolist() == [False, False, True, False, False]


def test_clean_texts_stay_as_they_are(spark):
    rows = [(1, "  alpha beta\n gamma  "), (2, "delta\tepsilon zeta ")]
    out = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"), window=2).collect()
    assert sorted((r.doc_id, r.text) for r in out) == rows


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
