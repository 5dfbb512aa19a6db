"""The sales cube's nine measures, as aggregate Columns.

Eight are plain sums of fact columns with NULL counted as zero (stock levels and prices are
summed too, never averaged); the ninth counts fact rows. Sums are additive, so a query can
aggregate once at a fine grain and re-sum coarser levels from those partial rows
(``resum_measures``), which keeps the rows that joins and rollups must expand small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_MONEY = "decimal(28,2)"

#: (output name, fact column, result type) of the eight summed measures.
SUMMED_MEASURES = [
    ("sum_quantity", "quantity", "bigint"),
    ("sum_opening_stock", "opening_stock", "bigint"),
    ("sum_closing_stock", "closing_stock", "bigint"),
    ("sum_unit_price", "unit_price", SUM_MONEY),
    ("sum_unit_cost", "unit_cost", SUM_MONEY),
    ("sum_discount", "discount", SUM_MONEY),
    ("sum_net_amount", "net_amount", SUM_MONEY),
    ("sum_margin", "margin", SUM_MONEY),
]
MEASURE_NAMES = [m[0] for m in SUMMED_MEASURES] + ["fact_count"]


def cube_measures() -> list[Column]:
    """The nine measures aggregated straight from fact rows."""
    sums = [
        F.sum(F.coalesce(F.col(src), F.lit(0))).cast(kind).alias(name)
        for name, src, kind in SUMMED_MEASURES
    ]
    return [*sums, F.count(F.lit(1)).cast("bigint").alias("fact_count")]


def resum_measures() -> list[Column]:
    """The nine measures re-aggregated from partial rows that already hold them."""
    sums = [F.sum(name).cast(kind).alias(name) for name, _, kind in SUMMED_MEASURES]
    return [*sums, F.sum("fact_count").cast("bigint").alias("fact_count")]


def partial_measures(fact: DataFrame, grain: list[str]) -> DataFrame:
    """The nine measures per distinct ``grain`` of the fact: the leaf level other levels re-sum."""
    return fact.groupBy(*grain).agg(*cube_measures())


def single_measures(fact: DataFrame, grain: list[str]) -> DataFrame:
    """The nine measures of every single fact row, to be re-summed with those of others."""
    values = [F.coalesce(F.col(src), F.lit(0)).cast(kind).alias(name) for name, src, kind in SUMMED_MEASURES]
    return fact.select(*grain, *values, F.lit(1).cast("bigint").alias("fact_count"))


def level_label(labels: dict[int, str]) -> Column:
    """Name the grouping level from ``grouping_id()``, given a label per grouping id."""
    gid = F.grouping_id()
    expr = None
    for value, label in labels.items():
        expr = F.when(gid == value, F.lit(label)) if expr is None else expr.when(gid == value, F.lit(label))
    return expr
