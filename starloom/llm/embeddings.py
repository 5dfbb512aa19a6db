"""Near-duplicate embeddings by cosine similarity, found with 8-bit tile products.

Vectors of one label are dealt into tiles of bounded size, and every pair of tiles is one task's
group. In it, unit vectors are rounded to 8-bit integers and multiplied as whole tiles. The
rounding error of each vector is measured, which bounds how far a product can be off; only pairs
that may reach the threshold within that bound are computed again in double precision.

Equal vectors are merged before and count by their number. Tiles report the number of links per
vector and links that span what is connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.simhash import roots_of, unite
from starloom.operators.components import connected_components
from starloom.session import shared_dir

_ROWS_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 16


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, with each vector's scale and the norm of its rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale.ravel(), np.linalg.norm(unit - whole * scale, axis=1)


def _near_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two tiles with at least ``threshold`` cosine similarity, each pair once."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantised(left), quantised(right)
    # sums of products of 8-bit integers are exact in these floating-point types
    exact = np.float32 if left.shape[1] * 127**2 < 1 << 24 else np.float64
    b, norm_a, norm_b = b.astype(exact).T, np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    pairs = []
    for at in range(0, len(a), _ROWS_AT_ONCE):
        rows = slice(at, at + _ROWS_AT_ONCE)
        product = (a[rows].astype(exact) @ b) * scale_a[rows, None] * scale_b
        slack = error_a[rows, None] + (1 + error_a[rows, None]) * error_b + 1e-9
        i, j = np.nonzero(product + slack >= threshold)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for low in range(0, len(i), _PAIRS_AT_ONCE):
            x, y = i[low : low + _PAIRS_AT_ONCE], j[low : low + _PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", left[x], right[y]) / (norm_a[x] * norm_b[y]) >= threshold
            pairs.append((x[near], y[near]))
    return pairs


def _compare_tiles(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        tile, first = group["tile"].to_numpy(), group["first"][0].as_py()
        order = np.argsort(tile != first, kind="stable")
        split = int((tile == first).sum())
        nodes, copies = group["node"].to_numpy()[order], group["copies"].to_numpy()[order]
        flat = pc.list_flatten(group["vector"]).to_numpy()
        vectors = flat.reshape(len(order), -1)[order].astype(np.float64)
        same = split == len(order) and group["first"][0] == group["second"][0]
        left, right = (vectors, vectors) if same else (vectors[:split], vectors[split:])
        links, parent = np.zeros(len(order), np.int64), np.arange(len(order))
        if len(left) and len(right):
            for x, y in _near_pairs(left, right, threshold, same):
                y = y if same else y + split
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                unite(parent, x, y)
        linked = np.flatnonzero(links)
        columns = [nodes[linked], links[linked], nodes[roots_of(parent, linked)]]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["node", "links", "root"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal, their lengths too, and their cosine
    similarity is at least ``threshold`` (above 0). ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the row that bears
    it. Vectors that are null, empty or zero, that hold a null or a non-finite component, or whose
    label is null link with nothing. Columns of the input named like the added ones are replaced.
    """
    shared_dir(vectors.sparkSession)
    names = [c for c in vectors.columns if c not in ("n_links", "component_id", "kept")]
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    infinite = float("inf")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(sound & F.col(f"`{label_column}`").isNotNull(), F.lit(False))
    node = F.when(usable, F.xxhash64(f"`{label_column}`", vector))
    rows = vectors.select(*[F.col(f"`{c}`") for c in names], node.alias("__node"))
    valid = rows.where("__node IS NOT NULL")
    distinct = valid.groupBy("__node").agg(
        F.count("*").alias("copies"),
        F.min(f"`{id_column}`").alias("first_id"),
        F.first(f"`{label_column}`").alias("label"),
        F.first(vector).alias("vector"),
    )
    distinct = distinct.withColumnRenamed("__node", "node").withColumn("length", F.size("vector")).checkpoint()

    tiles = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    tiled = distinct.join(tiles, ["label", "length"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    # a tile meets every tile of its label, itself included
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    paired = met.select(
        "label", "length", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
        "tile", "node", "copies", "vector",
    )
    compared = (
        paired.groupBy("label", "length", "first", "second")
        .applyInArrow(_compare_tiles(threshold), "node long, links long, root long")
        .checkpoint()
    )
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.select("node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
    found = found.withColumn("root", F.coalesce("root", "node")).checkpoint()
    # stored before the join, so that adaptive execution can split a component of many vectors
    smallest = found.groupBy("root").agg(F.min("first_id").alias("smallest")).checkpoint()
    linked = found.join(smallest, "root").select(
        F.col("node").alias("__node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("__links"), "smallest"
    )
    own = F.col(f"`{id_column}`")
    component = F.coalesce("smallest", own)
    return rows.join(linked, "__node", "left").select(
        *[F.col(f"`{c}`") for c in names],
        F.coalesce("__links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        own.eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding among those of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return near_duplicate_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
