"""Integrity checks: keys, foreign keys, hierarchies and text bound for fixed-width columns.

Each check returns a DataFrame of findings (or counts) rather than raising, so a job can
decide to stop, and a report can list every problem at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codepage import outside_code_page
from starloom.operators.lookup import broadcast_if_small


def count_duplicate_keys(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """One row, ``duplicate_keys``: key values held by more than one row."""
    dupes = df.groupBy(*primary_key).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))


def check_keys(df: DataFrame, primary_key: Sequence[str], required: Sequence[str]) -> DataFrame:
    """One row with ``row_count``, ``duplicate_keys`` and ``null_required`` for a table."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    duplicates = count_duplicate_keys(df, primary_key).scalar()
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        duplicates.alias("duplicate_keys"),
        F.count_if(any_null).cast("bigint").alias("null_required"),
    )


def check_foreign_keys(fact: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """``orphan_rows`` per fact ``key``: fact rows whose key matches no row of its dimension.

    ``references`` maps each fact key column to the dimension holding that key. A NULL key
    matches nothing. One more row, whose ``key`` is NULL, counts the rows with any such key.
    """
    flagged, missing = fact, {}
    for i, (key, dim) in enumerate(references.items()):
        found = f"__found_{i}"
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(found, F.lit(True))
        flagged = flagged.join(broadcast_if_small(keys, bounded_by=dim), key, "left")
        missing[key] = F.col(found).isNull()
    any_missing = F.exists(F.array(F.lit(False), *missing.values()), lambda orphan: orphan)
    counts = [
        F.struct(F.lit(key).cast("string").alias("key"), F.count_if(orphan).cast("bigint").alias("orphan_rows"))
        for key, orphan in [*missing.items(), (None, any_missing)]
    ]
    return flagged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def check_hierarchy(dim: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Members that sit under more than one parent, for each level below the top.

    Returns (level, member, parents). NULL is a member and a parent value like any other,
    and values compare exactly.
    """
    parts = []
    for parent, child in zip(levels[:-1], levels[1:]):
        pairs = dim.select(F.col(child).alias("member"), F.col(parent).alias("parent")).distinct()
        multi = pairs.groupBy("member").agg(F.count(F.lit(1)).cast("bigint").alias("parents"))
        parts.append(multi.where(F.col("parents") > 1).select(F.lit(child).alias("level"), "member", "parents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hierarchy_members(dim: DataFrame, levels: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Each member of each level with its full key path and number of distinct children.

    ``levels`` are the hierarchy's columns from the top; ``names`` label each level. Columns
    below a member's level are NULL; the label tells a NULL member from an absent level.
    """
    paths = [dim.select(*levels[: depth + 1]).distinct() for depth in range(len(levels))]
    parts = []
    for depth, name in enumerate(names):
        prefix = list(levels[: depth + 1])
        if depth + 1 < len(levels):
            members = paths[depth + 1].groupBy(*prefix).agg(F.count(F.lit(1)).cast("bigint").alias("children"))
        else:
            members = paths[depth].withColumn("children", F.lit(0).cast("bigint"))
        filled = [F.col(c) if c in prefix else F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in levels]
        parts.append(members.select(F.lit(name).alias("level"), *filled, "children"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_strings(
    df: DataFrame, limits: Mapping[str, int], source: str
) -> DataFrame:
    """Every distinct offending value of the listed text columns, with how often it occurs.

    A value is offending when it is longer than its column's limit in characters
    (``problem = 'length'``) or holds a character Windows-1252 cannot encode
    (``problem = 'charset'``); a value with both problems gives two rows. Only offending
    values are shuffled, after a map-side partial count.
    """
    cols = list(limits)
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    limit_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(limits[c]))])
    too_long = F.char_length("value") > F.element_at(limit_of, F.col("column_name"))
    bad_chars = outside_code_page("value")
    problems = F.filter(
        F.array(F.when(too_long, F.lit("length")), F.when(bad_chars, F.lit("charset"))),
        lambda p: p.isNotNull(),
    )
    offending = stacked.where(F.col("value").isNotNull() & (too_long | bad_chars))
    return (
        offending.select("column_name", "value", F.explode(problems).alias("problem"))
        .groupBy("column_name", "value", "problem")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .select(F.lit(source).alias("source"), "column_name", "value", "problem", "occurrences")
    )
