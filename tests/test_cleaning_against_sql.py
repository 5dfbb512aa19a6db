"""Customer cleaning and title catalogue jobs equal their reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows

from starloom.plans import catalog, catalog_sql, customers, customers_sql

CASES = [
    ("repair_customer_fields", customers.repair_customer_fields, customers_sql.REPAIR_CUSTOMER_FIELDS_SQL),
    ("avg_spend_by_city", customers.avg_spend_by_city, customers_sql.AVG_SPEND_BY_CITY_SQL),
    ("customer_cleaning_audit", customers.customer_cleaning_audit, customers_sql.CUSTOMER_CLEANING_AUDIT_SQL),
    ("duplicate_customer_ids", customers.duplicate_customer_ids, customers_sql.DUPLICATE_CUSTOMER_IDS_SQL),
    ("clean_title_catalog", catalog.clean_title_catalog, catalog_sql.CLEAN_TITLE_CATALOG_SQL),
    ("dim_title_type", catalog.dim_title_type, catalog_sql.DIM_TITLE_TYPE_SQL),
    ("dim_rating", catalog.dim_rating, catalog_sql.DIM_RATING_SQL),
    ("count_distinct_titles", catalog.count_distinct_titles, catalog_sql.COUNT_DISTINCT_TITLES_SQL),
    ("titles_by_year", catalog.titles_by_year, catalog_sql.TITLES_BY_YEAR_SQL),
    ("title_share_by_country", catalog.title_share_by_country, catalog_sql.TITLE_SHARE_BY_COUNTRY_SQL),
    ("titles_by_year_for_type", catalog.titles_by_year_for_type, catalog_sql.TITLES_BY_YEAR_FOR_TYPE_SQL),
    (
        "title_share_by_country_for_type",
        catalog.title_share_by_country_for_type,
        catalog_sql.TITLE_SHARE_BY_COUNTRY_FOR_TYPE_SQL,
    ),
    ("titles_by_type", catalog.titles_by_type, catalog_sql.TITLES_BY_TYPE_SQL),
    ("titles_by_rating", catalog.titles_by_rating, catalog_sql.TITLES_BY_RATING_SQL),
    ("catalog_people", catalog.catalog_people, catalog_sql.CATALOG_PEOPLE_SQL),
    ("duplicate_title_ids", catalog.duplicate_title_ids, catalog_sql.DUPLICATE_TITLE_IDS_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, reference, folder):
    source = f"{data_root}/{folder}"
    cols, rows = duck_rows(source, reference)
    assert_same_rows(job(spark, source), cols, rows, ordered=name == "avg_spend_by_city")
