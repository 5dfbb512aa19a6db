"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are linked with pivot distance tables: each has its Hamming distances to a set of
reference fingerprints precomputed, and by the triangle inequality two fingerprints within
``max_bits`` of each other have no coordinate further apart than that. Pairs with a larger
coordinate difference are discarded; the survivors are verified bit by bit.

Not every pair is looked at. A fingerprint is cut into ``max_bits`` + 2 blocks, and two
fingerprints within ``max_bits`` agree in at least two of them, so only fingerprints that share
two blocks meet. Equal fingerprints are merged first: a text copied a million times costs as
much as one. Tasks report spanning links of what they find connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.documents import identified, row_id, task_count, text_check
from starloom.llm.packing import deal, gather, packed_schema, part_of
from starloom.llm.textbytes import mix
from starloom.operators.components import connected_components
from starloom.session import shared_dir

_SEED = 42
_PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_KEYED = {"key": np.int64, "print": np.uint64}
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased words: a bit is set if it is in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    for at in range(0, len(spans), _SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans[at : at + _SHINGLES_AT_ONCE]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], names=["__id", "__check", "print"]
            )

    return run


def _block_keys(max_bits: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each fingerprint to the task of every pair of its blocks."""
    blocks = max_bits + 2
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys = [
                mix((prints & np.uint64(masks[i] | masks[j])) ^ np.uint64((i * blocks + j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
                for i, j in combinations(range(blocks), 2)
            ]
            if len(prints):
                keys, prints = np.concatenate(keys), np.tile(prints, len(keys))
                yield deal(part_of(keys, parts), {"key": keys.view(np.int64), "print": prints}, _KEYED)

    return run


def roots_of(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    up = parent[nodes]
    while len(up) and (parent[up] != up).any():
        up = parent[up]
    return up


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i] for every i, in a forest that ``parent`` holds."""
    while len(a):
        a, b = roots_of(parent, a), roots_of(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def _link(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the fingerprints that share a key; returns links that span what is connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = gather(batches, _KEYED)
        near = np.bitwise_count(found["print"] ^ _PIVOTS[0])
        order = np.lexsort((near, found["key"]))
        key, prints = found["key"][order], found["print"][order]
        table = np.bitwise_count(prints[:, None] ^ _PIVOTS[None, :]).astype(np.int8)
        parent = np.arange(len(key))
        at, step = np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[at + step < len(key)]
            # sorted by the first coordinate: once it is too far, so are all later partners
            at = at[(key[at + step] == key[at]) & (table[at + step, 0] - table[at, 0] <= max_bits)]
            left = at
            for pivot in range(1, len(_PIVOTS)):
                left = left[np.abs(table[left + step, pivot] - table[left, pivot]) <= max_bits]
            left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
            unite(parent, left, left + step)
        roots = roots_of(parent, np.arange(len(key)))
        linked = np.flatnonzero(roots != np.arange(len(key)))
        pairs = np.unique(np.stack([prints[linked], prints[roots[linked]]], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``__id``, ``__check``, ``fingerprint``, ``group`` (both long) and ``component_id`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a component is
    all that links reach, named by its smallest id. Texts without words (empty, null, white space)
    have fingerprint zero and are linked like any other; texts with fewer words than ``shingle``
    are one shingle. Null ids count as the smallest id.
    """
    spark, parts = docs.sparkSession, task_count(docs)
    shared_dir(spark)
    prints = (
        identified(docs, id_column, text_column)
        .mapInArrow(_fingerprints(shingle), "__id long, __check int, print long")
        .checkpoint()
    )
    links = (
        prints.select("print").distinct()
        .mapInArrow(_block_keys(max_bits, parts), packed_schema(_KEYED))
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_link(max_bits), "a long, b long")
    )
    roots = connected_components(links).withColumnRenamed("node", "print")
    smallest = prints.groupBy("print").agg(F.min("__id").alias("first_id")).join(roots, "print", "left")
    smallest = smallest.withColumn("root", F.coalesce("root", "print")).checkpoint()
    # stored before the join, so that adaptive execution can split a component of many fingerprints
    groups = smallest.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = smallest.join(groups, "root").select("print", F.col("root").alias("group"), "component_id")
    fingerprint_column = F.col("print").alias("fingerprint")
    return prints.join(named, "print").select("__id", "__check", fingerprint_column, "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle, max_bits, id_column, text_column)
    kept = groups.groupBy("group").agg(F.min(F.struct("__id", "__check")).alias("kept")).select("kept.*")
    keyed = docs.withColumns({"__id": row_id(id_column), "__check": text_check(text_column)})
    return keyed.join(kept, ["__id", "__check"]).dropDuplicates(["__id", "__check"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and its near-duplicate component."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        F.nullif("__id", F.lit(-(2**63))).alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("component_id", F.lit(-(2**63))).alias("component_id"),
    )
