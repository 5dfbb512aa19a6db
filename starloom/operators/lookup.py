"""Dimension lookups and joins of the star.

Every lookup is a many-to-one equi-join. A lookup table is broadcast only after its row
count has been checked against ``BROADCAST_ROW_LIMIT``; above it the join is a sort-merge
join, where adaptive execution splits partitions skewed by hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import shared_dir

#: Largest lookup table (rows) shipped whole to every executor. A row is a natural key of
#: at most a few dozen characters and a key, so this stays near a hundred megabytes.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``row_limit`` rows, else materialise it.

    Adaptive execution splits a hot key's partition only if no aggregate stands between the
    join and its shuffle, so a larger table is checkpointed before it is joined.

    ``bounded_by`` is a cheaper DataFrame with at least as many rows (for a lookup table,
    the materialised dimension it is reduced from); its count is used instead.
    """
    rows = (bounded_by if bounded_by is not None else df).count()
    if rows <= row_limit:
        return F.broadcast(df)
    shared_dir(df.sparkSession)
    return df.checkpoint()


def lookup_table(dim: DataFrame, natural_key: str, key: str) -> DataFrame:
    """One row per natural key with the lowest surrogate key carrying it.

    A natural key seen with two attribute versions has two dimension rows; taking the lowest
    key keeps the lookup many-to-one, so a join never multiplies sales.
    """
    return dim.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(F.min(key).alias(key))


def lookup_surrogate_key(
    df: DataFrame,
    dim: DataFrame,
    natural_key: str,
    key: str,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add the dimension's surrogate ``key`` to ``df`` by exact match on ``natural_key``.

    With ``how="inner"`` rows whose natural key is NULL or unknown are dropped (they are what
    ``lookup_no_match`` returns); with ``how="left"`` they stay with a NULL key.
    """
    table = broadcast_if_small(lookup_table(dim, natural_key, key), row_limit, bounded_by=dim)
    return df.join(table, natural_key, how)


def lookup_no_match(df: DataFrame, dim: DataFrame, natural_key: str) -> DataFrame:
    """Rows of ``df`` whose natural key is NULL or equals no dimension value exactly."""
    keys = dim.where(F.col(natural_key).isNotNull()).select(natural_key).distinct()
    return df.join(broadcast_if_small(keys, bounded_by=dim), natural_key, "left_anti")


def update_from_lookup(
    dim: DataFrame,
    updates: DataFrame,
    key: str,
    column: str,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Set ``column`` from ``updates`` for every dimension row whose ``key`` matches exactly.

    Updates are reduced to one value per key first (the greatest in code-point order), so
    conflicting or repeated update rows give one deterministic result. Keys absent from the
    dimension insert nothing; unmatched rows keep their value. Applying it twice changes
    nothing more.
    """
    reduced = (
        updates.where(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(key)
        .agg(F.max(column).alias("__new_value"))
    )
    joined = dim.join(broadcast_if_small(reduced, row_limit), key, "left")
    return joined.select(
        *[
            F.coalesce(F.col("__new_value"), F.col(column)).alias(column) if c == column else F.col(c)
            for c in dim.columns
        ]
    )


def star_join(fact: DataFrame, dims: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Join the fact to each ``(dimension, key)`` pair on its key."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def filter_by_dimension(
    fact: DataFrame, dim: DataFrame, key: str, predicate: Column | None = None
) -> DataFrame:
    """Keep fact rows whose ``key`` belongs to a dimension row selected by ``predicate``.

    The selection filters the fact, never the reverse. Without a predicate the fact is
    returned untouched.
    """
    if predicate is None:
        return fact
    chosen = dim.where(predicate).select(key).distinct()
    return fact.join(broadcast_if_small(chosen), key, "left_semi")


def project_columns(df: DataFrame, mapping: Mapping[str, str | None], schema: T.StructType) -> DataFrame:
    """Select and rename source columns into ``schema``; targets mapped to None are NULL."""
    cols = []
    for field in schema.fields:
        source = mapping.get(field.name, field.name)
        value = F.lit(None) if source is None else F.col(source)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
