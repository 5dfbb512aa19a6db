"""Reference SQL (DuckDB dialect) stating what the history jobs return."""

from __future__ import annotations

CUSTOMER_HISTORY_SQL = """
WITH days AS (
  SELECT customer_id, transaction_date, customer_name, segment, department, municipality
  FROM store_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, transaction_date
    ORDER BY transaction_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST,
             department DESC NULLS LAST, municipality DESC NULLS LAST) = 1
),
starts AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date)
  QUALIFY row_number() OVER w = 1
       OR lag(customer_name) OVER w IS DISTINCT FROM customer_name
       OR lag(segment) OVER w IS DISTINCT FROM segment
       OR lag(department) OVER w IS DISTINCT FROM department
       OR lag(municipality) OVER w IS DISTINCT FROM municipality
)
SELECT customer_id, customer_name, segment, department, municipality, transaction_date AS valid_from,
       CAST(lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) - INTERVAL 1 DAY AS DATE)
         AS valid_to
FROM starts
"""

MONTHLY_STOCK_BY_PRODUCT_SQL = """
WITH sales AS (
  SELECT sku, transaction_date, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
         stock_before, stock_after,
         row_number() OVER (PARTITION BY sku ORDER BY transaction_date, transaction_id NULLS FIRST,
                                                      stock_before, stock_after) AS position
  FROM store_transactions
  WHERE sku IS NOT NULL AND transaction_date IS NOT NULL AND stock_before IS NOT NULL AND stock_after IS NOT NULL
),
skus AS (SELECT sku, min(month_start) AS since FROM sales GROUP BY sku),
months AS (
  SELECT sku, CAST(unnest(generate_series(since, (SELECT max(month_start) FROM sales), INTERVAL 1 MONTH)) AS DATE)
           AS month_start
  FROM skus
),
sold AS (
  SELECT sku, month_start, arg_min(stock_before, position) AS opening, arg_max(stock_after, position) AS closing,
         max(transaction_date) AS last_sale
  FROM sales GROUP BY sku, month_start
),
filled AS (
  SELECT m.sku, m.month_start, s.opening,
         last_value(s.closing IGNORE NULLS) OVER w AS closing_stock,
         last_value(s.last_sale IGNORE NULLS) OVER w AS last_sale_date
  FROM months m LEFT JOIN sold s ON m.sku = s.sku AND m.month_start = s.month_start
  WINDOW w AS (PARTITION BY m.sku ORDER BY m.month_start)
)
SELECT sku, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       coalesce(opening, closing_stock) AS opening_stock, closing_stock, last_sale_date
FROM filled
"""

LOAD_FACT_WITH_HISTORY_SQL = f"""
WITH periods AS ({CUSTOMER_HISTORY_SQL}),
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY customer_id, valid_from) AS INTEGER) AS version_key FROM periods)
SELECT s.transaction_id, s.transaction_date, s.customer_id, v.version_key, c.version_key AS current_version_key,
       v.segment, v.department, v.municipality, s.sku, s.channel, s.quantity,
       CAST(s.quantity * s.unit_price AS DECIMAL(18,2)) AS net_amount,
       CAST((s.unit_price - s.unit_cost) * s.quantity AS DECIMAL(18,2)) AS margin
FROM store_transactions s
JOIN numbered v ON v.customer_id = s.customer_id
               AND s.transaction_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
JOIN numbered c ON c.customer_id = s.customer_id AND c.valid_to IS NULL
WHERE s.sku IS NOT NULL AND s.channel IS NOT NULL
"""
