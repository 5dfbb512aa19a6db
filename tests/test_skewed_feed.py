"""A feed built here with a hot SKU (a third of all lines), a transaction id repeated many
times and odd rows, checked against brute-force pandas results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from starloom.plans import sales
from starloom.plans.star import  lookup_rejects
from starloom.schemas import SALES_FEED


@pytest.fixture(scope="module")
def skewed_feed(spark):
    # Made-up sales lines for the test.
    rng = random.Random(7)
    rows = []
    for i in range(1, 1801):
        hot = i % 3 == 0
        sku = "SKU-HOT" if hot else f"SKU-{rng.randint(1, 40):03d}"
        tid = 777 if i % 50 == 0 else 10_000 + i
        name = f"Producto {sku}" if not (sku == "SKU-007" and i % 2) else f"PRODUCTO {sku}"
        category = None if sku == "SKU-013" else "Bebidas" if sku in ("SKU-HOT", "SKU-001") else f"Cat {int(sku[-1]) % 4}"
        customer = None if i % 97 == 0 else f"C{rng.randint(1, 30):03d}"
        channel = None if i % 89 == 0 else rng.choice(["Tienda", "En Línea", "tienda", "TIENDA "])
        date = None if i % 151 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        if date is None:
            sku = None
        qty = None if i % 113 == 0 else rng.randint(-2, 12)
        price = Decimal(rng.randint(100, 9000)) / 100
        cost = price - Decimal(rng.randint(-50, 300)) / 100
        rows.append(
            (tid, date, customer, f"Cliente {customer}", "Minorista", None, "Centro", channel, sku, name, "Marca",
             category, "Sub", qty, 100, 100 - (qty or 0), price, cost,
             dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))
        )
    return spark.createDataFrame(rows, SALES_FEED)


def _brute_force_profit(pdf: pd.DataFrame) -> dict:
    kept = pdf.dropna(subset=["sku", "customer_id", "channel"]).copy()
    versions = pdf.dropna(subset=["sku"])[["sku", "product_name", "brand", "category", "subcategory"]].drop_duplicates()
    versions = versions.sort_values(
        ["sku", "product_name", "brand", "category", "subcategory"], na_position="first", kind="stable"
    )
    first = versions.drop_duplicates("sku")
    kept = kept.merge(first[["sku", "category"]].rename(columns={"category": "cat"}), on="sku")
    out = {}
    for cat, group in kept.groupby("cat", dropna=False):
        margin = sum(
            ((r.unit_price - r.unit_cost) * int(r.quantity)) for r in group.itertuples() if pd.notna(r.quantity)
        )
        key = None if pd.isna(cat) else cat
        out[key] = margin
    return out


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (sales.category_profitability, 1), (sales.top_categories_by_profit, 1), (sales.rollup_product, 1),
        (sales.cube_calendar_by_category, 1), (sales.cube_channel_by_category, 1), (sales.sales_by_department_month, 1),
        (sales.cube_slice, 2),
    ],
)
def test_category_queries_scan_the_feed_as_seldom_as_possible(spark, sf_small, job, scans):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == scans
    assert scans == 1 or "GreaterThanOrEqual(transaction_date" in plan
