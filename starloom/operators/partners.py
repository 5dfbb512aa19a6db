"""For every item the others that share the most groups with it, such as products and baskets.

The pairs in a group grow with the square of its size, so they are never stored or shuffled. Items
are dealt to blocks and every two blocks meet in one task, which gets from each group only its items
of those blocks. All meetings of a pair happen there, so the task counts them, item after item, and
passes on no more than the best partners of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A task counts about so many meetings at a time.
_MEETINGS_AT_ONCE = 1 << 21
#: With more meetings or items than this per task, items are dealt to more blocks.
_MEETINGS_PER_TASK = 1 << 25
_ITEMS_PER_TASK = 1 << 19
_LOW = (1 << 32) - 1


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array that is not empty."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _best(meetings: np.ndarray, partners: int) -> Iterator[pa.RecordBatch]:
    """The best partners among ``meetings``, which hold an item in the upper and another in the lower half."""
    pairs, shared = np.unique(meetings, return_counts=True)
    other = pairs & _LOW
    apart = pairs >> 32 != other
    pairs, other, shared = pairs[apart], other[apart], shared[apart]
    if not len(pairs):
        return
    # more shared groups win, then the smaller partner
    score = (shared << 32) - other
    starts = _starts(pairs >> 32)
    items = pairs[starts] >> 32
    for _ in range(partners):
        best = np.maximum.reduceat(score, starts)
        left = best > 0
        if not left.any():
            return
        item, partner = items[left], -best[left] & _LOW
        columns = [item.astype(np.int32), partner.astype(np.int32), (best[left] + partner) >> 32]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "partner", "shared"])
        score[np.searchsorted(pairs, item << 32 | partner)] = 0


def _count(partners: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let the items of each row's first list meet those of its second one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        items, others = (pa.concat_arrays([b.column(i) for b in rows]) for i in (0, 1))
        sizes = others.value_lengths().to_numpy().astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        others = others.flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), items.value_lengths().to_numpy())
        items = items.flatten().to_numpy().astype(np.int64)
        order = np.argsort(items)
        items, row = items[order], row[order]
        before = np.concatenate(([0], np.cumsum(sizes[row])))
        starts = _starts(items)
        # an item is never cut, so its counts are complete
        cuts = np.append(starts[_starts(before[starts] // _MEETINGS_AT_ONCE)], len(items))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            size = sizes[row[a:b]]
            at = np.repeat(begins[row[a:b]] - before[a:b], size) + np.arange(before[a], before[b])
            yield from _best(np.repeat(items[a:b] << 32, size) | others[at], partners)

    return run


def _block_count(groups: DataFrame, items: str) -> int:
    """Enough blocks that the work of one task stays bounded, and for all tasks of a shuffle."""
    size = F.size(items).cast("long")
    meetings, members = groups.agg(F.sum(size * size), F.sum(size)).first()
    tasks = (meetings or 0) / _MEETINGS_PER_TASK + (members or 0) / _ITEMS_PER_TASK
    return math.ceil(math.sqrt(max(tasks, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))))


def best_partners(groups: DataFrame, items: str, partners: int) -> DataFrame:
    """The ``partners`` items that share the most groups with each item; ties go to the smaller one.

    Column ``items`` lists the different items of each group, as integers from 0. ``groups`` is read
    twice. Returns ``item``, ``partner``, ``shared`` (groups that hold both) and ``rank`` from 1.
    """
    blocks = _block_count(groups, items)

    def in_block(block: Column) -> Column:
        return F.struct(block.alias("block"), F.filter(items, lambda i: i % blocks == block).alias("items"))

    parts = F.transform(F.array_distinct(F.transform(items, lambda i: i % blocks)), in_block)
    # a group is sent to many tasks, so as many share in sending them
    dealt = groups.select(items).repartition(blocks * blocks)
    one = dealt.select(parts.alias("parts")).select("parts", F.explode("parts").alias("one"))
    two = one.select("one", F.explode("parts").alias("two"))
    met = two.where((F.col("one.block") != F.col("two.block")) | (F.size("one.items") > 1))
    counted = (
        met.repartitionById(blocks * blocks, (F.col("one.block") * blocks + F.col("two.block")).cast("int"))
        .select(F.col("one.items").alias("items"), F.col("two.items").alias("others"))
        .mapInArrow(_count(partners), "item int, partner int, shared long")
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("shared"), "partner"))
    return counted.withColumn("rank", place).where(F.col("rank") <= partners)
