"""Each sales job equals its reference SQL, run by DuckDB over the same source tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows

from starloom.plans import history, history_sql, loads, loads_sql, members, members_sql, sales
from starloom.plans import sales_sql as sql

CASES = [
    ("load_dim_channel", sales.load_dim_channel, sql.LOAD_DIM_CHANNEL_SQL),
    ("load_dim_customer", sales.load_dim_customer, sql.LOAD_DIM_CUSTOMER_SQL),
    ("load_dim_product", sales.load_dim_product, sql.LOAD_DIM_PRODUCT_SQL),
    ("load_dim_date", sales.load_dim_date, sql.LOAD_DIM_DATE_SQL),
    ("enrich_product_manufacturer", sales.enrich_product_manufacturer, sql.ENRICH_PRODUCT_MANUFACTURER_SQL),
    ("category_profitability", sales.category_profitability, sql.CATEGORY_PROFITABILITY_SQL),
    ("top_categories_by_profit", sales.top_categories_by_profit, sql.TOP_CATEGORIES_BY_PROFIT_SQL),
    ("cube_totals", sales.cube_totals, sql.CUBE_TOTALS_SQL),
    ("cube_by_channel", sales.cube_by_channel, sql.CUBE_BY_CHANNEL_SQL),
    ("cube_by_customer", sales.cube_by_customer, sql.CUBE_BY_CUSTOMER_SQL),
    ("cube_by_product", sales.cube_by_product, sql.CUBE_BY_PRODUCT_SQL),
    ("cube_by_date", sales.cube_by_date, sql.CUBE_BY_DATE_SQL),
    ("rollup_calendar", sales.rollup_calendar, sql.ROLLUP_CALENDAR_SQL),
    ("rollup_product", sales.rollup_product, sql.ROLLUP_PRODUCT_SQL),
    ("cube_channel_by_category", sales.cube_channel_by_category, sql.CUBE_CHANNEL_BY_CATEGORY_SQL),
    ("cube_calendar_by_category", sales.cube_calendar_by_category, sql.CUBE_CALENDAR_BY_CATEGORY_SQL),
    ("cube_slice", sales.cube_slice, sql.CUBE_SLICE_SQL),
    ("sales_by_department_month", sales.sales_by_department_month, sql.SALES_BY_DEPARTMENT_MONTH_SQL),
    ("materialize_cube", sales.materialize_cube, sql.MATERIALIZE_CUBE_SQL),
    ("hierarchy_members_calendar", sales.hierarchy_members_calendar, sql.HIERARCHY_MEMBERS_CALENDAR_SQL),
    ("hierarchy_members_product", sales.hierarchy_members_product, sql.HIERARCHY_MEMBERS_PRODUCT_SQL),
    ("check_product_hierarchy", sales.check_product_hierarchy, sql.CHECK_PRODUCT_HIERARCHY_SQL),
    ("natural_key_versions", sales.natural_key_versions, sql.NATURAL_KEY_VERSIONS_SQL),
    ("sheet_manufacturer_conflicts", sales.sheet_manufacturer_conflicts, sql.SHEET_MANUFACTURER_CONFLICTS_SQL),
    ("unknown_sheet_skus", sales.unknown_sheet_skus, sql.UNKNOWN_SHEET_SKUS_SQL),
    ("lookup_rejects", sales.lookup_rejects, sql.LOOKUP_REJECTS_SQL),
    ("rejected_sales_by_reason", sales.rejected_sales_by_reason, sql.REJECTED_SALES_BY_REASON_SQL),
    ("conform_strings", sales.conform_strings_report, sql.CONFORM_STRINGS_SQL),
    ("late_arrivals_by_day", sales.late_arrivals_by_day, sql.LATE_ARRIVALS_BY_DAY_SQL),
    ("refresh_warehouse", sales.refresh_warehouse, sql.REFRESH_WAREHOUSE_SQL),
    ("stock_mismatches_by_day", sales.stock_mismatches_by_day, sql.STOCK_MISMATCHES_BY_DAY_SQL),
    ("sales_by_manufacturer", sales.sales_by_manufacturer, sql.SALES_BY_MANUFACTURER_SQL),
    ("load_fact_sales", sales.load_fact_sales, sql.LOAD_FACT_SALES_SQL),
    ("customer_history", history.customer_history, history_sql.CUSTOMER_HISTORY_SQL),
    ("monthly_stock_by_product", history.monthly_stock_by_product, history_sql.MONTHLY_STOCK_BY_PRODUCT_SQL),
    ("standardize_sales_members", members.standardize_sales_members, members_sql.STANDARDIZE_SALES_MEMBERS_SQL),
    ("reconcile_sales_load", loads.reconcile_sales_load, loads_sql.RECONCILE_SALES_LOAD_SQL),
    ("write_fact_clustered", sales.write_fact_clustered, sql.WRITE_FACT_CLUSTERED_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, job, reference, folder):
    if folder == "odd" and name in ("refresh_warehouse", "load_fact_sales", "write_fact_clustered"):
        pytest.skip("the odd tables hold kept sales without a date; see test_refresh_refuses_undated_sales")
    source = f"{data_root}/{folder}"
    cols, rows = duck_rows(source, reference)
    assert_same_rows(job(spark, source), cols, rows, ordered=name == "top_categories_by_profit")


def test_refresh_refuses_undated_sales(spark, sf_small, odd_dir, scratch):
    """A sale that passes every lookup but has no date stops the load and leaves the last one."""
    from starloom.plans.star import MissingSaleDateError

    loaded = sales.refresh_warehouse(spark, sf_small, scratch).collect()
    with pytest.raises(MissingSaleDateError):
        sales.refresh_warehouse(spark, odd_dir, scratch)
    assert all(r["row_count"] > 0 for r in loaded)
    assert sorted(sales.Warehouse(spark, scratch).row_counts().collect()) == sorted(loaded)
