"""Laws and behaviour of the warehouse loads and cube queries on the small source tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.measures import MEASURE_NAMES
from starloom.plans import catalog, sales
from starloom.plans.star import UnfitTextError, enrich_manufacturer
from starloom.schemas import WAREHOUSE_TABLES
from starloom.sources.warehouse import Warehouse

SUMS = MEASURE_NAMES


def _totals(df, cols=SUMS):
    row = df.agg(*[F.sum(c).alias(c) for c in cols]).collect()[0]
    return tuple(row)


def test_cube_by_key_rows_sum_to_totals(spark, sf_small):
    totals = tuple(sales.cube_totals(spark, sf_small).collect()[0])
    for job in (sales.cube_by_channel, sales.cube_by_customer, sales.cube_by_product, sales.cube_by_date):
        assert _totals(job(spark, sf_small)) == totals, job.__name__


def test_rollup_subtotals_equal_their_children(spark, sf_small):
    rows = sales.rollup_calendar(spark, sf_small)
    total = _totals(rows.where(F.col("level") == "all"))
    for level in ("year", "month", "day"):
        assert _totals(rows.where(F.col("level") == level)) == total
    product = sales.rollup_product(spark, sf_small)
    ptotal = _totals(product.where(F.col("level") == "all"))
    for level in ("category", "subcategory", "product"):
        assert _totals(product.where(F.col("level") == level)) == ptotal


def test_stored_cube_resums_to_totals_and_months(spark, sf_small, scratch):
    path = f"{scratch}/cube"
    stored = sales.materialize_cube(spark, sf_small, path)
    stored_rows = stored.count()
    assert _totals(stored) == tuple(sales.cube_totals(spark, sf_small).collect()[0])
    months = sales.month_from_stored_cube(spark, path)
    expected = sales.rollup_calendar(spark, sf_small).where(F.col("level") == "month").select("year", "month", *SUMS)
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, expected.collect()))
    again = sales.materialize_cube(spark, sf_small, path)
    assert again.count() == stored_rows


def test_facts_plus_rejects_equal_the_feed(spark, sf_small, scratch):
    feed_rows = spark.read.parquet(f"{sf_small}/store_transactions.parquet").count()
    facts = sales.load_fact_sales(spark, sf_small, f"{scratch}/wh").count()
    rejects = sales.lookup_rejects(spark, sf_small).count()
    assert facts + rejects == feed_rows
    by_reason = sales.rejected_sales_by_reason(spark, sf_small).agg(F.sum("rejected_rows")).collect()[0][0]
    assert by_reason == rejects


def test_fact_keys_are_dense_and_follow_transaction_ids(spark, sf_small, scratch):
    fact = sales.load_fact_sales(spark, sf_small, f"{scratch}/wh")
    keys = sorted(r[0] for r in fact.select("sale_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_refresh_is_repeatable_and_checked(spark, sf_small, scratch):
    root = f"{scratch}/wh"
    first = {r["table_name"]: r["row_count"] for r in sales.refresh_warehouse(spark, sf_small, root).collect()}
    wh = Warehouse(spark, root)
    snapshot = {t: sorted(map(tuple, wh.read(t).collect())) for t in first}
    second = {r["table_name"]: r["row_count"] for r in sales.refresh_warehouse(spark, sf_small, root).collect()}
    assert first == second
    for t, rows in snapshot.items():
        assert sorted(map(tuple, wh.read(t).collect())) == rows, t
    card = sales.warehouse_integrity_scorecard(spark, root).collect()
    assert all(r["duplicate_keys"] == 0 and r["null_required"] == 0 for r in card)
    assert [r["orphan_rows"] for r in card if r["table_name"] == "fact_sales"] == [0]


def test_a_failed_write_leaves_every_table_as_it_was(spark, sf_small, scratch):
    root = f"{scratch}/wh"
    sales.refresh_warehouse(spark, sf_small, root).collect()
    wh = Warehouse(spark, root)
    before = {t: sorted(map(tuple, wh.read(t).collect())) for t in WAREHOUSE_TABLES}
    tables = {t: wh.read(t).limit(2) for t in WAREHOUSE_TABLES}
    broken = F.when(F.col("product_key") > 1, F.raise_error("fails halfway")).otherwise(F.col("product_key"))
    tables["dim_product"] = wh.read("dim_product").withColumn("product_key", broken.cast("int"))
    with pytest.raises(Exception, match="fails halfway"):
        wh.publish(tables)
    assert {t: sorted(map(tuple, Warehouse(spark, root).read(t).collect())) for t in before} == before


def test_reset_keeps_schemas_and_accepts_appends(spark, sf_small, scratch):
    root = f"{scratch}/wh"
    sales.refresh_warehouse(spark, sf_small, root).collect()
    wh = Warehouse(spark, root)
    schemas = {t: wh.read(t).schema for t in ("dim_channel", "fact_sales")}
    counts = {r["table_name"]: r["row_count"] for r in sales.reset_warehouse(spark, root).collect()}
    assert set(counts.values()) == {0} and len(counts) == 5
    assert {t: wh.read(t).schema for t in schemas} == schemas
    assert {r["table_name"]: r["row_count"] for r in sales.reset_warehouse(spark, root).collect()} == counts
    wh.append("dim_channel", spark.createDataFrame([(1, "Tienda")], "channel_key int, channel string"))
    assert wh.read("dim_channel").count() == 1


def test_clustered_fact_partitions_by_year(spark, sf_small, scratch):
    path = f"{scratch}/clustered"
    rows = sales.write_fact_clustered(spark, sf_small, path)
    fact = sales.load_fact_sales(spark, sf_small, f"{scratch}/wh")
    assert rows.count() == fact.count()
    assert sorted(map(tuple, rows.drop("year").collect())) == sorted(map(tuple, fact.collect()))
    years = sorted(d for d in os.listdir(path) if d.startswith("year="))
    assert years and all(d[5:].isdigit() for d in years)
    one = spark.read.parquet(path).where(F.col("year") == int(years[0][5:]))
    assert one.where(F.floor(F.col("date_key") / 10000) != int(years[0][5:])).count() == 0


def test_enrichment_stops_on_text_the_dimension_cannot_hold(spark):
    dim = spark.createDataFrame([(1, "A", None)], "product_key int, sku string, manufacturer string")
    # made-up sheet rows for the test: one manufacturer outside Windows-1252
    sheet = spark.createDataFrame(
        [("w.xlsx", "Fabricantes", 2, "A", "工厂", None), ("w.xlsx", "Hoja1", 3, "A", "✓" * 200, None)],
        "workbook string, sheet string, row_no int, sku string, manufacturer string, note string",
    )
    with pytest.raises(UnfitTextError):
        enrich_manufacturer(dim, sheet)
    fine = sheet.where(F.col("sheet") == "Hoja1")
    assert enrich_manufacturer(dim, fine).collect()[0]["manufacturer"] is None


def test_results_do_not_depend_on_partition_count(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, sales.load_dim_customer(spark, sf_small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = sorted(map(tuple, sales.load_dim_customer(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_approximate_counts_within_five_percent(spark, sf_medium):
    estimate = sales.approx_distinct_customers_by_channel(spark, sf_medium)
    feed = spark.read.parquet(f"{sf_medium}/store_transactions.parquet").where(F.col("channel").isNotNull())
    exact = feed.groupBy("channel").agg(F.count_distinct("customer_id").alias("exact"))
    for r in estimate.join(exact, "channel").collect():
        assert abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]
    titles = catalog.approx_distinct_titles(spark, sf_medium).collect()[0][0]
    exact_titles = catalog.count_distinct_titles(spark, sf_medium).collect()[0][0]
    assert abs(titles - exact_titles) <= 0.05 * exact_titles


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_fact_rows_and_key_order(spark, data_root, scratch, folder):
    """Apart from the order among equal transaction ids, the fact is fully determined."""
    from conftest import assert_same_rows, duck_rows

    from starloom.operators.keys import assign_surrogate_keys
    from starloom.plans import sales_sql
    from starloom.plans.star import build_keyed_dimensions, fact_rows

    source = f"{data_root}/{folder}"
    fact = sales.load_fact_sales(spark, source, f"{scratch}/wh")
    columns = [c for c in fact.columns if c != "sale_key"]
    cols, rows = duck_rows(source, sales_sql.STAR_CTES + f"SELECT {', '.join(columns)} FROM fact")
    assert_same_rows(fact.select(*columns), cols, rows)

    feed = sales.read_feed(spark, source)
    lines = fact_rows(feed, *build_keyed_dimensions(feed))
    keyed = assign_surrogate_keys(lines, ["transaction_id"], "sale_key", key_type="bigint", break_ties=True)
    ids = [r["transaction_id"] for r in keyed.orderBy("sale_key").select("transaction_id").collect()]
    nulls = sum(1 for i in ids if i is None)
    assert all(i is None for i in ids[:nulls])
    assert ids[nulls:] == sorted(ids[nulls:])


def test_undated_sales_stay_in_calendar_queries(spark, odd_dir):
    total = sales.cube_totals(spark, odd_dir).first()["fact_count"]
    levels = sales.rollup_calendar(spark, odd_dir).groupBy("level").agg(F.sum("fact_count").alias("n")).collect()
    assert {r["level"]: r["n"] for r in levels} == dict.fromkeys(("all", "year", "month", "day"), total)
    by_date = sales.cube_by_date(spark, odd_dir)
    assert by_date.agg(F.sum("fact_count")).first()[0] == total
    assert by_date.where("date_key IS NULL AND calendar_date IS NULL").count() == 1
    assert sales.sales_by_department_month(spark, odd_dir).agg(F.sum("fact_count")).first()[0] == total
