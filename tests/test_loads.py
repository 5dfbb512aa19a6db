"""Adding extractions to a warehouse: keys stay, reruns add nothing, and the load balances."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.plans import sales
from starloom.plans.loads import add_sales_extract, reconcile
from starloom.schemas import STORED_TABLES
from starloom.sources.warehouse import create_star_schema


def _rows(warehouse):
    return {t: sorted(map(str, warehouse.read(t).collect())) for t in STORED_TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_extraction_keeps_keys_and_reruns_add_nothing(spark, data_root, scratch, folder):
    feed = sales.read_feed(spark, f"{data_root}/{folder}")
    cutoff = F.lit(datetime(2025, 1, 1))
    warehouse = create_star_schema(spark, f"{scratch}/wh")
    add_sales_extract(feed.where(F.col("extracted_at") < cutoff), warehouse, "first")
    before = _rows(warehouse)
    later = feed.where(F.col("extracted_at") >= cutoff)
    add_sales_extract(later, warehouse, "second")
    after = _rows(warehouse)
    assert all(set(before[t]) <= set(after[t]) for t in before)
    assert len(after["fact_sales"]) > len(before["fact_sales"]) > 0
    add_sales_extract(later, warehouse, "second")
    assert _rows(warehouse) == after
    for table, (key, _) in sales.TABLE_KEYS.items():
        keys = [r[0] for r in warehouse.read(table).select(key).collect()]
        assert len(keys) == len(set(keys))
        if table != "dim_date":
            assert sorted(keys) == list(range(1, len(keys) + 1))
    days = reconcile(feed, warehouse)
    assert days.where("NOT balanced").count() == 0
    assert days.agg(F.sum("feed_rows")).first()[0] == feed.count()


def test_a_lost_sale_shows_as_unbalanced(spark, sf_small, scratch):
    feed = sales.read_feed(spark, sf_small)
    warehouse = create_star_schema(spark, f"{scratch}/wh")
    add_sales_extract(feed, warehouse, "feed")
    warehouse.overwrite("fact_sales", warehouse.read("fact_sales").where("sale_key <> 5"))
    assert reconcile(feed, warehouse).where("NOT balanced").count() == 1


def test_refresh_stores_rejected_sales_beside_the_fact(spark, sf_small, scratch):
    sales.refresh_warehouse(spark, sf_small, scratch).collect()
    stored = sales.Warehouse(spark, scratch)
    feed = sales.read_feed(spark, sf_small)
    rejected = stored.read("rejected_sales")
    assert rejected.count() + stored.read("fact_sales").count() == feed.count()
    assert rejected.exceptAll(sales.lookup_rejects(spark, sf_small)).count() == 0
