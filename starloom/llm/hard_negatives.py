"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Vectors are packed into an R-tree by sort-tile-recursion. Spark sorts them by the first coordinate
into tiles of bounded size; each tile is cut on, coordinate by coordinate, down to leaves. The
bounding box of a node gives, coordinate by coordinate, an interval for its rows' inner products with
an anchor. A search takes nodes from a best-first queue and drops those that lie outside the
wanted score window or strictly below the scores already found.

Anchors come in blocks, and every block meets every tile once. Tiles and blocks travel as one
packed row each, and a tile answers with the few best rows of each anchor only.

Vectors spread evenly over many dimensions leave the boxes little to drop; then a search costs about
one matrix product of all anchors with all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.textbytes import run_starts
from starloom.session import shared_dir

_LEAF_ROWS = 256
_FAN_OUT = 4
_WINDOWS_AT_ONCE = 512
#: Larger components (after scaling) count as this, which keeps inner products exact.
_LARGEST = 1 << 22
_ANY_SCORE = 1 << 62

_KINDS = {"ids": np.int64, "labels": np.int64, "vectors": np.int32, "windows": np.int64, "wanted": np.int64}
_PACKED = ", ".join(["part int", *(f"{name} binary" for name in _KINDS)])
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass(frozen=True)
class Rows:
    """Vectors with id and label; for anchors also the number of score windows of each, and the
    windows end to end (id and score of the positive, lowest and highest score)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: np.ndarray
    wanted: np.ndarray


def tree_ranges(size: int) -> list[tuple[int, int, list[int]]]:
    """First row, end and children of each node, root first, for rows in the order of ``tile_order``."""
    nodes: list[tuple[int, int, list[int]]] = [(0, size, [])]
    for first, end, children in nodes:
        if end - first > _LEAF_ROWS:
            cuts = [first + (end - first) * i // _FAN_OUT for i in range(_FAN_OUT + 1)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                children.append(len(nodes))
                nodes.append((a, b, []))
    return nodes


def tile_order(vectors: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: each node's rows are sorted by the next coordinate and cut."""
    order, level = np.arange(len(vectors)), {0: 0}
    for node, (first, end, children) in enumerate(tree_ranges(len(vectors))):
        if children and vectors.shape[1]:
            part = order[first:end]
            order[first:end] = part[np.argsort(vectors[part, level[node] % vectors.shape[1]], kind="stable")]
        level.update(dict.fromkeys(children, level[node] + 1))
    return order


def search(rows: Rows, anchors: Rows, most: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows for every window: number of the window, row id and score.

    ``same`` looks for other rows of the anchor's label, otherwise for rows of other labels.
    """
    width = min(rows.vectors.shape[1], anchors.vectors.shape[1])  # the rest would meet zeros
    points, asked = rows.vectors[:, :width], anchors.vectors[:, :width]
    largest = max(np.abs(points).max(initial=0), np.abs(asked).max(initial=0)).astype(float)
    exact = np.float32 if width * largest**2 < 1 << 24 else np.float64
    points, asked, nodes = points.astype(exact), asked.astype(exact), tree_ranges(len(points))
    lower = np.array([points[a:b].min(axis=0) for a, b, _ in nodes]).T
    upper = np.array([points[a:b].max(axis=0) for a, b, _ in nodes]).T
    owners, found = np.repeat(np.arange(len(asked)), anchors.windows), []
    for at in range(0, len(owners), _WINDOWS_AT_ONCE):
        owner = owners[at : at + _WINDOWS_AT_ONCE]
        own, of = np.unique(owner, return_inverse=True)
        plus, minus = np.maximum(asked[own], 0), np.minimum(asked[own], 0)
        highest, lowest = (plus @ upper + minus @ lower)[of], (plus @ lower + minus @ upper)[of]
        low, high = anchors.wanted[at : at + _WINDOWS_AT_ONCE, 2:].T.astype(np.float64)
        scores, ids = np.full((len(owner), most), -np.inf), np.zeros((len(owner), most), np.int64)
        queue = [(-np.inf, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            first, end, children = nodes[node]
            least = np.maximum(low, scores[:, -1])
            live = np.flatnonzero((highest[:, node] >= least) & (lowest[:, node] <= high))
            if not len(live):
                continue
            if children:
                for child in children:
                    heapq.heappush(queue, (-float(np.minimum(highest[live, child], high[live]).max()), child))
                continue
            who, back = np.unique(owner[live], return_inverse=True)
            score = (asked[who] @ points[first:end].T)[back]
            fits = (score >= least[live, None]) & (score <= high[live, None])
            fits &= (anchors.labels[owner[live], None] == rows.labels[first:end]) == same
            if same:
                fits &= anchors.ids[owner[live], None] != rows.ids[first:end]
            hit = np.flatnonzero(fits.any(axis=1))
            score = np.where(fits[hit], score[hit], -np.inf)
            if end - first > most:
                fits = fits[hit] & (score >= np.partition(score, -most, axis=1)[:, -most, None])
            else:
                fits = fits[hit]
            i, j = np.nonzero(fits)
            _merge(scores, ids, live[hit], i, score[i, j], rows.ids[first:end][j])
        window, place = np.nonzero(scores > -np.inf)
        found.append((window + at, ids[window, place], scores[window, place].astype(np.int64)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _merge(scores: np.ndarray, ids: np.ndarray, windows: np.ndarray, of: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
    """Put new rows in their place among the best of ``windows``: higher scores, then smaller ids."""
    most = scores.shape[1]
    of = np.concatenate((np.repeat(np.arange(len(windows)), most), of))
    score, ident = np.concatenate((scores[windows].ravel(), score)), np.concatenate((ids[windows].ravel(), ident))
    order = np.lexsort((ident, -score, of))
    starts = run_starts(of[order])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    best, place = order[place < most], place[place < most]
    scores[windows[of[best]], place] = score[best]
    ids[windows[of[best]], place] = ident[best]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of the task, in tree order."""
    received = list(batches)
    if not received:
        return
    table = pa.Table.from_batches(received)
    vectors, windows = (table[c].combine_chunks() for c in ("vector", "windows"))
    lengths, sizes = (np.diff(c.offsets.to_numpy()) for c in (vectors, windows))
    filled = np.zeros((len(table), lengths.max(initial=0)), np.int32)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    order = tile_order(filled)
    wanted = np.stack([windows.flatten().field(i).to_numpy() for i in range(4)], axis=1)
    first = np.cumsum(sizes) - sizes
    picked = [wanted[first[i] : first[i] + sizes[i]] for i in order]
    parts = {
        "ids": table["id"].to_numpy()[order], "labels": table["label"].to_numpy()[order],
        "vectors": filled[order], "windows": sizes[order], "wanted": np.concatenate(picked),
    }
    packed = [pa.array([parts[name].astype(kind).tobytes()]) for name, kind in _KINDS.items()]
    part = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.RecordBatch.from_arrays([part, *packed], names=["part", *_KINDS])


def _unpack(row: dict) -> Rows:
    parts = {name: np.frombuffer(row[name], kind) for name, kind in _KINDS.items()}
    parts["vectors"] = parts["vectors"].reshape(len(parts["ids"]), -1)
    return Rows(**parts | {"wanted": parts["wanted"].reshape(-1, 4)})


def _search_pair(most: int, same: bool) -> Callable[[pa.Table], pa.Table]:
    def run(pair: pa.Table) -> pa.Table:
        sides = {row["is_tile"]: _unpack(row) for row in pair.to_pylist()}
        window, ident, score = np.zeros((3, 0), np.int64)
        anchor, wanted = window, np.zeros((0, 4), np.int64)
        if len(sides) == 2:
            window, ident, score = search(sides[True], sides[False], most, same)
            anchor = np.repeat(sides[False].ids, sides[False].windows)[window]
            wanted = sides[False].wanted[window]
        columns = [anchor, wanted[:, 0], wanted[:, 1], ident, score]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _best(found: DataFrame, most: int, *keys: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
    scale: float = 256.0,
    tile_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down, and a row's score is its inner product
    with the anchor. An anchor's positives are the ``positives`` best other rows of its label. For
    each of them the ``negatives`` best rows of other labels are returned whose score lies between
    ``lowest_percent`` and ``highest_percent`` of the positive's. Equal scores are ordered by id.

    ``is_anchor`` is a condition on the input's columns. Rows with a null id, label or vector, or with
    a null or non-finite component, take no part. Of rows with one id the smallest counts (by
    label, then vector). Shorter vectors count as if filled up with zeros.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = float(_LARGEST)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), x * scale))).cast("int"))
    label, ident = F.col(f"`{label_column}`").cast("long"), F.col(f"`{id_column}`").cast("long")
    valid = vectors.where(sound & label.isNotNull() & ident.isNotNull())
    row = F.struct(label.alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = valid.groupBy(ident.alias("id")).agg(F.min(row).alias("row")).select("id", "row.*").checkpoint()

    def packed(part: DataFrame, windows: Column) -> tuple[DataFrame, int]:
        """Packed rows of about ``tile_rows`` vectors each, and their number."""
        parts = max(-(-part.count() // tile_rows), 1)
        ordered = part.withColumn("windows", windows).repartitionByRange(parts, F.get("vector", F.lit(0)), "id")
        return ordered.select("id", "label", "vector", "windows").mapInArrow(_pack, _PACKED).checkpoint(), parts

    def each_pair(asked: DataFrame, blocks: int, most: int, same: bool) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        every_tile = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
        left = stored.withColumnRenamed("part", "tile").select("*", every_block.alias("block"), F.lit(True).alias("is_tile"))
        right = asked.withColumnRenamed("part", "block").select("*", every_tile.alias("tile"), F.lit(False).alias("is_tile"))
        return left.unionByName(right).groupBy("tile", "block").applyInArrow(_search_pair(most, same), _FOUND)

    def window(positive: Column, score: Column, low: Column, high: Column) -> Column:
        named = {"positive_id": positive, "positive_score": score, "low": low, "high": high}
        return F.struct(*[c.cast("long").alias(n) for n, c in named.items()])

    nothing = F.lit(0)
    open_window = F.array(window(nothing, nothing, F.lit(-_ANY_SCORE), F.lit(_ANY_SCORE)))
    stored, tiles = packed(rows, F.slice(open_window, 1, 0))
    anchors = rows.where("is_anchor")
    near = _best(each_pair(*packed(anchors, open_window), positives, True), positives, "anchor_id")

    def whole_percent(percent: int, up: bool) -> Column:
        share = F.col("score") * percent
        rest = F.pmod(-share, F.lit(100)) if up else -F.pmod(share, F.lit(100))
        return ((share + rest) / 100).cast("long")

    limits = window(F.col("id"), F.col("score"), whole_percent(lowest_percent, True), whole_percent(highest_percent, False))
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(limits).alias("wanted"))
    asked = anchors.join(wanted, "id").checkpoint()
    found = each_pair(*packed(asked, F.col("wanted")), negatives, False)
    return _best(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
