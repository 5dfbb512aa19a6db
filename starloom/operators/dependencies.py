"""Which columns of a table determine which others, up to a share of exceptions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir

_FOUND = "determinants string, dependent string, exceptions bigint, strict boolean"


def determining_sets(df: DataFrame, columns: Sequence[str], exceptions_percent: int = 5) -> DataFrame:
    """Every smallest set of ``columns`` that determines another one.

    A set determines a column if removing at most ``exceptions_percent`` of the rows leaves rows that
    are equal in the column wherever they are equal in the set; nulls are equal. The search goes
    by size: sets that hold a smaller answer are never counted. All sets of one size are counted
    together, from partial counts, and only one number for each reaches the driver.
    """
    shared_dir(df.sparkSession)
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = rows.agg(F.sum("rows")).first()[0]
    found: list[tuple[tuple[str, ...], str, int]] = []
    for size in range(1, len(columns)) if total else ():
        open_sets = [
            (chosen, other)
            for chosen in combinations(columns, size)
            for other in columns
            if other not in chosen and not any(other == known and set(smaller) <= set(chosen) for smaller, known, _ in found)
        ]
        if not open_sets:
            break
        asked = [
            F.struct(F.lit(i).alias("asked"), F.array(*[F.col(c).cast("string") for c in chosen]).alias("key"), F.col(other).cast("string").alias("value"))
            for i, (chosen, other) in enumerate(open_sets)
        ]
        each = rows.select("rows", F.inline(F.array(*asked)))
        values = each.groupBy("asked", "key", "value").agg(F.sum("rows").alias("rows"))
        kept = values.groupBy("asked", "key").agg(F.max("rows").alias("kept")).groupBy("asked").agg(F.sum("kept").alias("kept"))
        for r in kept.collect():
            exceptions = total - r["kept"]
            if exceptions * 100 <= exceptions_percent * total:
                found.append((*open_sets[r["asked"]], exceptions))
    answers = [(", ".join(chosen), other, exceptions, exceptions == 0) for chosen, other, exceptions in found]
    return df.sparkSession.createDataFrame(answers, _FOUND)
