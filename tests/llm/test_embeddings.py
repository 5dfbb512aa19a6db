"""Near-duplicate embeddings against a comparison of all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.embeddings import near_duplicate_vectors, quantised


def expected(rows: list[tuple], threshold: float) -> dict:
    def usable(r: tuple) -> bool:
        return bool(r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]))

    links = {r[0]: set() for r in rows}
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in filter(usable, rows)]
    for i, x, a in good:
        for j, y, b in good:
            if i != j and a == b and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold:
                links[i].add(j)
    names = {i: i for i in links}
    for _ in rows:
        names = {i: min([names[i], *(names[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), names[i], names[i] == i) for i in links}


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_matches_all_pairs(spark, tile_rows):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(6, 16))
    rows: list[tuple] = [
        (i, (centres[i % 6] * pick.uniform(0.1, 9) + pick.normal(size=16) * 0.12 * (i % 5)).tolist(), i % 2) for i in range(150)
    ]
    rows += [(200 + i, rows[3][1], 1) for i in range(30)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] + [1.0] * 15, 1), (303, [float("nan")] * 16, 1)]
    rows += [(304, rows[3][1], None), (305, rows[3][1][:8], 1), (306, [], 1), (307, [float("inf")] + [0.0] * 15, 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, kept string")
    found = near_duplicate_vectors(vectors.repartition(3), 0.95, tile_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected(rows, 0.95)


def test_rounding_error_bounds_the_product():
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(80, 64)) * 10.0 ** pick.integers(-3, 4, size=(80, 1))
    whole, scale, error = quantised(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rough = (whole.astype(float) * scale[:, None]) @ (whole.astype(float) * scale[:, None]).T
    assert (np.abs(unit @ unit.T - rough) <= error[:, None] + (1 + error[:, None]) * error + 1e-12).all()


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
