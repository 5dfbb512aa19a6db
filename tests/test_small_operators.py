"""The remaining small operators, on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import date_parts
from starloom.operators import check_foreign_keys, filter_not_null, project_columns, star_join
from starloom.plans.star import derive_stock_and_discount
from starloom.sources.warehouse import create_star_schema, sink_table


def test_project_columns_renames_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x", "ignored")], "CanalId string, CanalVenta string, extra string")
    schema = T.StructType(
        [T.StructField("channel_key", T.IntegerType()), T.StructField("channel", T.StringType()),
         T.StructField("note", T.StringType())]
    )
    out = project_columns(df, {"channel_key": "CanalId", "channel": "CanalVenta", "note": None}, schema)
    assert out.schema == schema
    assert tuple(out.collect()[0]) == (7, "x", None)


def test_filter_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "a int, b string")
    assert [tuple(r) for r in filter_not_null(df, ["a", "b"]).collect()] == [(1, "a")]
    assert filter_not_null(df, []).count() == 3


def test_star_join_and_foreign_keys(spark):
    fact = spark.createDataFrame([(1, 10, 5), (2, 99, 6), (None, 10, 7)], "pk int, dk int, v int")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "pk int, name string")
    dates = spark.createDataFrame([(10, 2024)], "dk int, year int")
    joined = star_join(fact, [(products, "pk"), (dates, "dk")])
    assert [tuple(r) for r in joined.select("name", "year", "v").collect()] == [("A", 2024, 5)]
    orphans = {r["key"]: r["orphan_rows"] for r in check_foreign_keys(fact, {"pk": products, "dk": dates}).collect()}
    assert orphans == {"pk": 1, "dk": 1, None: 2}


def test_date_parts_and_stock_columns(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29), 10, 7), (None, None, None)], "d date, stock_before int, stock_after int"
    )
    parts = [tuple(r) for r in date_parts(df, "d").select("year", "month", "day").collect()]
    assert parts == [(2024, 2, 29), (None, None, None)]
    stocked = derive_stock_and_discount(df).select("opening_stock", "closing_stock", F.col("discount").cast("string"))
    assert [tuple(r) for r in stocked.collect()] == [(10, 7, "0.00"), (None, None, "0.00")]


def test_create_schema_then_append(spark, tmp_path):
    warehouse = create_star_schema(spark, str(tmp_path / "wh"))
    assert {r["table_name"]: r["row_count"] for r in warehouse.row_counts().collect()} == {
        "dim_product": 0, "dim_customer": 0, "dim_channel": 0, "dim_date": 0, "fact_sales": 0
    }
    sink_table(spark.createDataFrame([(1, "Tienda"), (2, "Ruta")], "channel_key int, channel string"), warehouse, "dim_channel")
    sink_table(spark.createDataFrame([(3, "Mayoreo")], "channel_key long, channel string"), warehouse, "dim_channel")
    rows = sorted(tuple(r) for r in warehouse.read("dim_channel").collect())
    assert rows == [(1, "Tienda"), (2, "Ruta"), (3, "Mayoreo")]
    assert dict(warehouse.read("dim_channel").dtypes)["channel_key"] == "int"
    create_star_schema(spark, str(tmp_path / "wh"))
    assert warehouse.read("dim_channel").count() == 0
