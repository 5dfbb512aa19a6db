"""Customer reach from stored summaries, and lookups of the version valid on a day."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from starloom.operators.periods import lookup_as_of
from starloom.plans import history
from starloom.plans.history_sql import LOAD_FACT_WITH_HISTORY_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_with_history(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    fact = history.load_fact_with_history(spark, source, scratch)
    assert_same_rows(fact, *duck_rows(source, LOAD_FACT_WITH_HISTORY_SQL))
    rejected = spark.read.parquet(f"{scratch}/rejected_sales").count()
    assert fact.count() + rejected == spark.read.parquet(f"{source}/store_transactions.parquet").count()


def test_lookup_as_of(spark):
    versions = spark.createDataFrame(
        [("a", date(2024, 1, 5), "x"), ("a", date(2024, 2, 1), None), ("b", date(2024, 1, 1), "z")], "k string, since date, v string"
    )
    days = [("a", date(2024, 1, 4)), ("a", date(2024, 1, 5)), ("a", date(2024, 1, 31)), ("a", date(2024, 3, 1)),
            ("a", date(2024, 3, 1)), ("b", date(2025, 1, 1)), ("c", date(2025, 1, 1)), ("a", None), (None, date(2024, 3, 1))]
    found = lookup_as_of(spark.createDataFrame(days, "k string, day date"), versions, "k", "day", "since")
    got = sorted((r.k, r.day.isoformat(), r.v or "") for r in found.collect())
    assert got == [("a", "2024-01-05", "x"), ("a", "2024-01-31", "x"), ("a", "2024-03-01", ""), ("a", "2024-03-01", ""), ("b", "2025-01-01", "z")]
    assert lookup_as_of(found.select("k", "day").where(F.lit(False)), versions, "k", "day", "since").count() == 0
