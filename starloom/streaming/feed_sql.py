"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

Each states what the stream has produced once every feed row has arrived. Where an id's
earliest rows tie on ``extracted_at`` yet differ, the stream keeps the smallest row (columns
in table order, NULL first), and so do these texts.
"""

from __future__ import annotations

from starloom.plans.sales_sql import ENRICH_PRODUCT_MANUFACTURER_SQL

FIRST_ARRIVALS_CTE = """
first AS (
  SELECT * FROM store_transactions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY extracted_at, transaction_id NULLS FIRST, transaction_date NULLS FIRST, customer_id NULLS FIRST,
             customer_name NULLS FIRST, segment NULLS FIRST, department NULLS FIRST, municipality NULLS FIRST,
             channel NULLS FIRST, sku NULLS FIRST, product_name NULLS FIRST, brand NULLS FIRST, category NULLS FIRST,
             subcategory NULLS FIRST, quantity NULLS FIRST, stock_before NULLS FIRST, stock_after NULLS FIRST,
             unit_price NULLS FIRST, unit_cost NULLS FIRST, extracted_at NULLS FIRST) = 1
),
kept AS (
  SELECT * FROM first
  WHERE transaction_date IS NOT NULL AND sku IS NOT NULL AND customer_id IS NOT NULL AND channel IS NOT NULL
),
lines AS (
  SELECT transaction_id,
         CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER)
           AS date_key,
         sku, customer_id, channel, quantity, stock_before AS opening_stock, stock_after AS closing_stock,
         unit_price, unit_cost, CAST(0 AS DECIMAL(18,2)) AS discount,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS net_amount,
         CAST((unit_price - unit_cost) * quantity AS DECIMAL(18,2)) AS margin,
         category, transaction_date
  FROM kept
)
"""

STREAM_DEDUPE_TRANSACTIONS_SQL = f"""
WITH {FIRST_ARRIVALS_CTE}
SELECT * FROM first
UNION ALL
SELECT * FROM store_transactions WHERE transaction_id IS NULL
"""

STREAM_FACT_SALES_SQL = f"""
WITH {FIRST_ARRIVALS_CTE}
SELECT transaction_id, date_key, sku, customer_id, channel, quantity, opening_stock, closing_stock,
       unit_price, unit_cost, discount, net_amount, margin
FROM lines
"""

STREAM_QUARANTINE_SQL = f"""
WITH {FIRST_ARRIVALS_CTE}
SELECT * FROM first
WHERE transaction_date IS NULL OR sku IS NULL OR customer_id IS NULL OR channel IS NULL
UNION ALL
SELECT * FROM store_transactions WHERE transaction_id IS NULL
"""

STREAM_CATEGORY_PROFIT_SQL = f"""
WITH {FIRST_ARRIVALS_CTE}
SELECT category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(margin) AS DECIMAL(28,2)) AS profit
FROM lines GROUP BY category
"""

STREAM_DAILY_CHANNEL_SALES_SQL = f"""
WITH {FIRST_ARRIVALS_CTE}
SELECT transaction_date, channel, CAST(count(*) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue
FROM lines GROUP BY transaction_date, channel
"""

STREAM_NEW_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, segment, department, municipality, min(extracted_at) AS first_seen
FROM store_transactions WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_name, segment, department, municipality
"""

STREAM_PRODUCT_ENRICHMENT_SQL = ENRICH_PRODUCT_MANUFACTURER_SQL
