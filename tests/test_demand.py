"""Demand forecasts beat forecasting nothing and repeating last year, and see no later sale."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.plans.demand import demand_forecast, forecast_product_demand, monthly_units


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_simple_ones(spark, data_root, folder):
    feed = spark.read.parquet(f"{data_root}/{folder}/store_transactions.parquet")
    units = Counter({(r.sku, r.month_start.year, r.month_start.month): r.units for r in monthly_units(feed).collect()})
    rows = forecast_product_demand(spark, f"{data_root}/{folder}").collect()
    recent = feed.where("transaction_date > '2024-09-30' AND transaction_date <= '2025-09-30' AND sku IS NOT NULL")
    assert {(r.sku, r.year, r.month) for r in rows} == {(r.sku, 2025, m) for r in recent.select("sku").distinct().collect() for m in (10, 11, 12)}
    assert all(r.forecast_units >= 0 for r in rows)
    error, zero, last_year = (
        sum((forecast(r) - units[r.sku, r.year, r.month]) ** 2 for r in rows)
        for forecast in (lambda r: r.forecast_units, lambda r: 0, lambda r: units[r.sku, r.year - 1, r.month])
    )
    assert error < zero and error < last_year


def test_later_sales_and_short_months(spark):
    sales = [("a", date(2024, m, 5), 10) for m in range(1, 13)] + [("a", date(2025, 1, 3), 500), ("b", date(2025, 1, 3), None), ("c", date(2022, 6, 1), 5)]
    feed = spark.createDataFrame([*sales, (None, date(2024, 5, 1), 3), ("d", None, 3)], "sku string, transaction_date date, quantity int")
    found = demand_forecast(feed, date(2025, 1, 15)).orderBy("sku", "month").collect()
    assert [(r.sku, r.year, r.month) for r in found] == [(s, 2025, m) for s in "ab" for m in (2, 3, 4)]
    assert all(abs(r.forecast_units - (10 if r.sku == "a" else 0)) < 1e-9 for r in found)
    early = demand_forecast(feed, date(2024, 12, 31)).collect()
    cut = demand_forecast(feed.where(F.col("transaction_date") <= "2024-12-31"), date(2024, 12, 31)).collect()
    assert sorted(early) == sorted(cut) and len(early) == 3
    assert demand_forecast(feed.limit(0), date(2025, 1, 15)).count() == 0
