"""Reference SQL (DuckDB dialect) stating which products are bought together."""

from __future__ import annotations

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT customer_id, transaction_date, sku FROM store_transactions
  WHERE quantity > 0 AND sku IS NOT NULL AND transaction_date IS NOT NULL AND customer_id <> 'CF'
),
baskets AS (SELECT sku, count(*) AS baskets FROM items GROUP BY sku),
pairs AS (
  SELECT a.sku, b.sku AS partner_sku, count(*) AS shared_baskets
  FROM items a JOIN items b USING (customer_id, transaction_date) WHERE a.sku <> b.sku GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sku ORDER BY shared_baskets DESC, partner_sku) AS INTEGER) AS rank FROM pairs
)
SELECT r.sku, r.rank, r.partner_sku, a.baskets, r.shared_baskets,
       CAST(r.shared_baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, transaction_date FROM items))
         / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM ranked r JOIN baskets a ON a.sku = r.sku JOIN baskets b ON b.sku = r.partner_sku
WHERE r.rank <= 5
"""
