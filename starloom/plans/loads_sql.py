"""Reference SQL (DuckDB dialect) stating what the load comparison returns."""

from __future__ import annotations

RECONCILE_SALES_LOAD_SQL = """
WITH sales AS (
  SELECT transaction_date, coalesce(CAST(quantity * unit_price AS DECIMAL(18,2)), 0) AS revenue,
         sku IS NOT NULL AND customer_id IS NOT NULL AND channel IS NOT NULL AND transaction_date IS NOT NULL AS kept
  FROM store_transactions
)
SELECT transaction_date,
       CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (kept) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (NOT kept) AS BIGINT) AS rejected_rows,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS feed_revenue,
       CAST(coalesce(sum(revenue) FILTER (kept), 0) AS DECIMAL(28,2)) AS fact_revenue,
       CAST(coalesce(sum(revenue) FILTER (NOT kept), 0) AS DECIMAL(28,2)) AS rejected_revenue,
       true AS balanced
FROM sales GROUP BY transaction_date
"""
