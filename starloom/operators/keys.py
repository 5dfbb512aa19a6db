"""Dense surrogate keys (1..n in a stated order) without a single-partition window.

A global ``row_number()`` would move every row into one task. Instead the rows are
range-partitioned on the order, sorted inside each partition and checkpointed, so the range
bounds (which Spark samples) are fixed once. Each row's key is then the number of rows in
earlier partitions plus its position inside its own partition. The per-partition counts are
one small row per partition, so collecting them is bounded by the partition count, not the
data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir

#: Bits monotonically_increasing_id() keeps for the record number inside a partition.
_RECORD_BITS = 33

_ORDER_TIE = "__order_tie"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    key_type: str = "int",
    num_partitions: int | None = None,
    break_ties: bool = False,
    start: int = 1,
) -> DataFrame:
    """Add column ``name`` numbering the rows from ``start`` in ``order_by`` order (ascending, nulls first).

    ``break_ties`` adds a row identity to the sort so that many rows sharing one order value
    (a hot key) can still be split across partitions; the order among such rows is then
    arbitrary but fixed. The result is checkpointed to ``spark.checkpoint.dir`` and is
    therefore computed eagerly.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [_as_column(c).asc_nulls_first() for c in order_by]
    source = df
    if break_ties:
        source = df.withColumn(_ORDER_TIE, F.monotonically_increasing_id())
        orders.append(F.col(_ORDER_TIE).asc())
    ranged = source.repartitionByRange(num_partitions, *orders).sortWithinPartitions(*orders)
    ranged = ranged.checkpoint(eager=True)

    positioned = ranged.withColumns(
        {"__part": F.spark_partition_id(), "__row_id": F.monotonically_increasing_id()}
    )
    counts = {
        r["__part"]: r["count"]
        for r in positioned.groupBy("__part").count().collect()
    }
    sizes = [counts.get(p, 0) for p in range(max(counts, default=-1) + 1)]
    offsets = [0, *accumulate(sizes)][:-1] if sizes else [0]
    offset_of_part = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__part") + 1)
    position = F.col("__row_id") - F.shiftleft(F.col("__part").cast("long"), _RECORD_BITS)
    keyed = positioned.withColumn(name, (offset_of_part + position + start).cast(key_type))
    return keyed.drop("__part", "__row_id", _ORDER_TIE)
