"""DataFrame operators: dense keys, lookups, updates, checks and cleaning steps."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators import (
    assign_surrogate_keys,
    check_hierarchy,
    check_keys,
    conform_strings,
    distinct_rows,
    fill_unknown,
    filter_by_dimension,
    hierarchy_members,
    impute_mean,
    lookup_no_match,
    lookup_surrogate_key,
    null_missing_tokens,
    update_from_lookup,
)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_keys_are_dense_and_ordered(spark, partitions):
    values = [("b", 2), (None, 1), ("a", 3), ("a", 1), ("c", None), ("b", 1)]
    df = spark.createDataFrame(values, "k string, v int")
    keyed = assign_surrogate_keys(df, ["k", "v"], "key", num_partitions=partitions)
    got = [(r["key"], r["k"], r["v"]) for r in keyed.orderBy("key").collect()]
    assert got == [(1, None, 1), (2, "a", 1), (3, "a", 3), (4, "b", 1), (5, "b", 2), (6, "c", None)]


def test_surrogate_keys_split_a_hot_value(spark):
    """A third of the rows share one order value; ties still get distinct, dense keys."""
    rows = [(7,)] * 300 + [(i,) for i in range(600)]
    df = spark.createDataFrame(rows, "id int")
    keyed = assign_surrogate_keys(df, ["id"], "key", key_type="bigint", num_partitions=6, break_ties=True)
    keys = sorted(r["key"] for r in keyed.collect())
    assert keys == list(range(1, 901))
    ordered = [r["id"] for r in keyed.orderBy("key").collect()]
    assert ordered == sorted(ordered)


def test_surrogate_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_surrogate_keys(df, ["k"], "key").count() == 0


def test_lookup_takes_lowest_key_and_never_multiplies(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "product_key int, sku string")
    sales = spark.createDataFrame([("A", 10), ("a", 20), (None, 30)], "sku string, qty int")
    matched = lookup_surrogate_key(sales, dim, "sku", "product_key").collect()
    assert [(r["sku"], r["qty"], r["product_key"]) for r in matched] == [("A", 10, 1)]
    rejected = sorted((r["qty"] for r in lookup_no_match(sales, dim, "sku").collect()))
    assert rejected == [20, 30]


def test_update_from_lookup(spark):
    dim = spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "A", None)], "k int, sku string, maker string")
    sheet = spark.createDataFrame([("A", "X"), ("A", "Y"), ("C", "Z"), ("B", None)], "sku string, maker string")
    once = update_from_lookup(dim, sheet, "sku", "maker")
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, "A", "Y"), (2, "B", None), (3, "A", "Y")]
    twice = update_from_lookup(once, sheet, "sku", "maker")
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_filter_by_dimension(spark):
    fact = spark.createDataFrame([(1, 5), (2, 6), (None, 7)], "k int, v int")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "k int, name string")
    assert [r["v"] for r in filter_by_dimension(fact, dim, "k", F.col("name") == "y").collect()] == [6]
    assert filter_by_dimension(fact, dim, "k").count() == 3
    assert filter_by_dimension(fact, dim, "k", F.col("name").isin([])).count() == 0


def test_check_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "k int, v string")
    row = check_keys(df, ["k"], ["k", "v"]).collect()[0]
    assert (row["row_count"], row["duplicate_keys"], row["null_required"]) == (4, 1, 1)


def test_check_hierarchy(spark):
    dim = spark.createDataFrame(
        [("C1", "S1", "P1"), ("C2", "S1", "P2"), ("C1", "S2", "P1"), (None, "S3", None), ("C3", "S3", None)],
        "category string, subcategory string, product_name string",
    )
    got = sorted(tuple(r) for r in check_hierarchy(dim, ["category", "subcategory", "product_name"]).collect())
    assert got == [("product_name", "P1", 2), ("subcategory", "S1", 2), ("subcategory", "S3", 2)]


def test_hierarchy_members(spark):
    dim = spark.createDataFrame([(2025, 1, 5), (2026, 1, 5), (2026, 1, 6)], "year int, month int, day int")
    rows = sorted(
        (tuple(r) for r in hierarchy_members(dim, ["year", "month", "day"], ["year", "month", "day"]).collect()),
        key=str,
    )
    assert ("year", 2026, None, None, 1) in rows
    assert ("month", 2026, 1, None, 2) in rows
    assert ("day", 2025, 1, 5, 0) in rows
    assert len(rows) == 7


def test_conform_strings(spark):
    df = spark.createDataFrame(
        [("S" * 50, "Lácteos €"), ("S" * 51, "工厂"), ("S" * 51, "工厂" * 60), (None, None)],
        "sku string, manufacturer string",
    )
    got = sorted(
        (r["column_name"], r["value"][:3], r["problem"], r["occurrences"])
        for r in conform_strings(df, {"sku": 50, "manufacturer": 100}, "sheet").collect()
    )
    assert got == [
        ("manufacturer", "工厂", "charset", 1),
        ("manufacturer", "工厂工", "charset", 1),
        ("manufacturer", "工厂工", "length", 1),
        ("sku", "SSS", "length", 2),
    ]


def test_cleaning_order_normalise_then_deduplicate_then_impute(spark):
    raw = spark.createDataFrame(
        [("1", "10"), ("1", "10"), ("2", "40"), ("3", None), ("4", "NA")], "id string, spend string"
    )
    tokens = null_missing_tokens(raw)
    assert tokens.where(F.col("spend").isNull()).count() == 2
    deduped = distinct_rows(tokens.withColumn("spend", F.col("spend").cast("double")))
    imputed = impute_mean(deduped, "spend")
    spends = sorted(r["spend"] for r in imputed.collect())
    assert spends == [10.0, 25.0, 25.0, 40.0]


def test_impute_mean_without_values_keeps_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "spend double")
    assert [r[0] for r in impute_mean(df, "spend").collect()] == [None, None]


def test_fill_unknown_keeps_numeric_types(spark):
    import datetime as dt

    df = spark.createDataFrame([(None, None, None), (dt.date(2024, 1, 2), "x", 1.5)], "d date, s string, n double")
    out = fill_unknown(df)
    assert dict(out.dtypes) == {"d": "string", "s": "string", "n": "double"}
    assert sorted(tuple(r) for r in out.collect()) == [("2024-01-02", "x", 1.5), ("Desconocido", "Desconocido", None)]


def test_money_stays_decimal(spark):
    from starloom.operators.measures import cube_measures

    df = spark.createDataFrame(
        [(1, 1, 1, Decimal("0.10"), Decimal("0.20"), Decimal("0"), Decimal("0.10"), Decimal("0.30"))] * 3,
        "quantity int, opening_stock int, closing_stock int, unit_price decimal(18,2), unit_cost decimal(18,2),"
        " discount decimal(18,2), net_amount decimal(18,2), margin decimal(18,2)",
    )
    row = df.agg(*cube_measures()).collect()[0]
    assert row["sum_unit_price"] == Decimal("0.30") and row["sum_margin"] == Decimal("0.90")
    assert row["fact_count"] == 3


def test_conform_strings_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("á" * 100,), ("á" * 101,), ("€" * 100,)], "manufacturer string")
    got = [(r["value"][:1], len(r["value"]), r["problem"]) for r in conform_strings(df, {"manufacturer": 100}, "s").collect()]
    assert got == [("á", 101, "length")]


def test_large_lookup_splits_a_hot_key(spark):
    small_shares = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in small_shares}
    try:
        for k, v in small_shares.items():
            spark.conf.set(k, v)
        sku = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), F.col("id") % 500))
        fact = spark.range(0, 60_000, 1, 12).select("id", sku.alias("sku"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
        dim = fact.select("sku").distinct().withColumn("product_key", F.abs(F.hash("sku")))
        joined = lookup_surrogate_key(fact, dim, "sku", "product_key", row_limit=0)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        wanted = lookup_surrogate_key(fact, dim, "sku", "product_key")
        assert joined.exceptAll(wanted).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
