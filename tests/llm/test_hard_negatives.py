"""Hard negatives: equal to a brute-force search, with ties, odd rows and several tiles."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.hard_negatives import mine_hard_negatives, tile_order, tree_ranges


def brute_force(rows, every: int, scale: int = 256) -> set[tuple]:
    kept = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(scale * x) for x in vector]
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in kept.items())
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [(-n, i) for n, i, own in scored if own != label and 50 * -minus <= 100 * -n <= 95 * -minus]
            found |= {(anchor, positive, rank, i, -minus, n) for rank, (n, i) in enumerate(fit[:3], 1)}
    return found


def as_frame(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score int")


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(2, 300), (6, 700), (6, 10_000)])
def test_equals_brute_force(spark, dimensions, tile_rows):
    pick = random.Random(dimensions)
    rows = [(i, pick.randrange(4), [pick.gauss(0.1, 0.4) for _ in range(dimensions)]) for i in range(1500)]
    rows += [(i, i % 3, [0.25] * dimensions) for i in range(1500, 1900)]  # many equal vectors
    rows += [(1900, 1, [0.0] * dimensions), (1950, 2, [-3.0] * dimensions), (2000, 1, [500.0] * dimensions)]
    found = mine_hard_negatives(as_frame(spark, rows), F.col("vec_id") % 50 == 0, tile_rows=tile_rows)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 50)


def test_odd_rows(spark):
    nan, infinite = float("nan"), float("inf")
    rows = [
        (0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 1, [1.0]), (3, 2, [0.9, 0.2]), (3, 2, [0.9, 0.2]), (3, 3, [5.0, 5.0]),
        (4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [1.0, None]), (7, 2, [nan, 1.0]), (8, 2, [infinite, 1.0]),
        (None, 2, [1.0, 0.2]), (9, 2, []), (10, 7, [0.7, 0.0]), (20, 8, [1.0, 1.0]),
    ]
    found = mine_hard_negatives(as_frame(spark, rows), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 10) != set()
    assert mine_hard_negatives(as_frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(as_frame(spark, rows), F.col("vec_id") == 99).count() == 0


def test_tree_covers_every_row_once():
    leaves = [(a, b) for a, b, children in tree_ranges(5000) if not children]
    assert sorted(i for a, b in leaves for i in range(a, b)) == list(range(5000))
    vectors = np.random.default_rng(1).normal(size=(5000, 3))
    order = tile_order(vectors)
    assert sorted(order) == list(range(5000))
    half = [vectors[order[a:b], 0] for a, b, _ in tree_ranges(5000)[1:5]]
    assert all(x.max() <= y.min() for x, y in zip(half[:-1], half[1:]))
