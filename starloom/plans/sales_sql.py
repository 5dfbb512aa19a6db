"""Reference SQL (DuckDB dialect) stating what the sales warehouse jobs return.

Each constant computes one job's result from the source tables ``store_transactions`` and
``maker_sheet`` registered as views. It is written independently of the Spark plans (for
instance keys come from a global ``row_number()``), so tests can compare the two. Strings
order by code point, NULLs first when numbering keys.
"""

from __future__ import annotations

MEASURES_FROM_FACT = """
    CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS sum_quantity,
    CAST(sum(coalesce(opening_stock, 0)) AS BIGINT) AS sum_opening_stock,
    CAST(sum(coalesce(closing_stock, 0)) AS BIGINT) AS sum_closing_stock,
    CAST(sum(coalesce(unit_price, 0)) AS DECIMAL(28,2)) AS sum_unit_price,
    CAST(sum(coalesce(unit_cost, 0)) AS DECIMAL(28,2)) AS sum_unit_cost,
    CAST(sum(coalesce(discount, 0)) AS DECIMAL(28,2)) AS sum_discount,
    CAST(sum(coalesce(net_amount, 0)) AS DECIMAL(28,2)) AS sum_net_amount,
    CAST(sum(coalesce(margin, 0)) AS DECIMAL(28,2)) AS sum_margin,
    CAST(count(*) AS BIGINT) AS fact_count"""

STAR_CTES = """
WITH dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY sku NULLS FIRST, product_name NULLS FIRST, brand NULLS FIRST,
                                          category NULLS FIRST, subcategory NULLS FIRST) AS INTEGER) AS product_key,
         sku, product_name, brand, category, subcategory, CAST(NULL AS VARCHAR) AS manufacturer
  FROM (SELECT DISTINCT sku, product_name, brand, category, subcategory
        FROM store_transactions WHERE sku IS NOT NULL) v
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST,
                                          department NULLS FIRST, municipality NULLS FIRST) AS INTEGER) AS customer_key,
         customer_id, customer_name, segment, department, municipality
  FROM (SELECT DISTINCT customer_id, customer_name, segment, department, municipality
        FROM store_transactions WHERE customer_id IS NOT NULL) v
),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY channel) AS INTEGER) AS channel_key, channel
  FROM (SELECT DISTINCT channel FROM store_transactions WHERE channel IS NOT NULL) v
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS calendar_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(NULL AS VARCHAR) AS month_name, CAST(day(d) AS INTEGER) AS day,
         CAST(NULL AS VARCHAR) AS weekday_name
  FROM (SELECT DISTINCT transaction_date AS d FROM store_transactions WHERE transaction_date IS NOT NULL) v
),
product_lookup AS (SELECT sku, min(product_key) AS product_key FROM dim_product GROUP BY sku),
customer_lookup AS (SELECT customer_id, min(customer_key) AS customer_key FROM dim_customer GROUP BY customer_id),
channel_lookup AS (SELECT channel, min(channel_key) AS channel_key FROM dim_channel GROUP BY channel),
fact AS (
  SELECT t.transaction_id,
         CAST(year(t.transaction_date) * 10000 + month(t.transaction_date) * 100 + day(t.transaction_date) AS INTEGER)
           AS date_key,
         p.product_key, c.customer_key, ch.channel_key,
         t.quantity, t.stock_before AS opening_stock, t.stock_after AS closing_stock,
         t.unit_price, t.unit_cost, CAST(0 AS DECIMAL(18,2)) AS discount,
         CAST(t.quantity * t.unit_price AS DECIMAL(18,2)) AS net_amount,
         CAST((t.unit_price - t.unit_cost) * t.quantity AS DECIMAL(18,2)) AS margin
  FROM store_transactions t
  JOIN product_lookup p ON t.sku = p.sku
  JOIN customer_lookup c ON t.customer_id = c.customer_id
  JOIN channel_lookup ch ON t.channel = ch.channel
)
"""

LOAD_DIM_CHANNEL_SQL = STAR_CTES + "SELECT channel_key, channel FROM dim_channel"
LOAD_DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"
LOAD_DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
LOAD_DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"

ENRICH_PRODUCT_MANUFACTURER_SQL = STAR_CTES + """
, sheet AS (
  SELECT sku, max(manufacturer) AS manufacturer FROM maker_sheet
  WHERE sheet = 'Fabricantes' AND sku IS NOT NULL AND manufacturer IS NOT NULL GROUP BY sku
)
SELECT d.product_key, d.sku, d.product_name, d.brand, d.category, d.subcategory,
       coalesce(s.manufacturer, d.manufacturer) AS manufacturer
FROM dim_product d LEFT JOIN sheet s ON d.sku = s.sku
"""

CATEGORY_PROFITABILITY_SQL = STAR_CTES + """
SELECT p.category, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.margin) AS DECIMAL(28,2)) AS profit
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.category
"""

TOP_CATEGORIES_BY_PROFIT_SQL = STAR_CTES + """
SELECT p.category, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.margin) AS DECIMAL(28,2)) AS profit
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.category
ORDER BY profit DESC NULLS LAST, category ASC NULLS FIRST
LIMIT 5
"""

CUBE_TOTALS_SQL = STAR_CTES + f"SELECT {MEASURES_FROM_FACT} FROM fact HAVING count(*) > 0"

CUBE_BY_CHANNEL_SQL = STAR_CTES + f"""
SELECT f.channel_key, d.channel, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_channel d ON f.channel_key = d.channel_key GROUP BY f.channel_key, d.channel
"""

CUBE_BY_CUSTOMER_SQL = STAR_CTES + f"""
SELECT f.customer_key, d.customer_id, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_customer d ON f.customer_key = d.customer_key GROUP BY f.customer_key, d.customer_id
"""

CUBE_BY_PRODUCT_SQL = STAR_CTES + f"""
SELECT f.product_key, d.sku, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_product d ON f.product_key = d.product_key GROUP BY f.product_key, d.sku
"""

CUBE_BY_DATE_SQL = STAR_CTES + f"""
SELECT f.date_key, d.calendar_date, {MEASURES_FROM_FACT}
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.date_key, d.calendar_date
"""

ROLLUP_CALENDAR_SQL = STAR_CTES + f"""
SELECT CASE grouping(d.year, d.month, d.day) WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 1 THEN 'month'
            ELSE 'day' END AS level,
       d.year, d.month, d.day, {MEASURES_FROM_FACT}
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.year, d.month, d.day)
"""

ROLLUP_PRODUCT_SQL = STAR_CTES + f"""
SELECT CASE grouping(p.category, p.subcategory, p.product_name) WHEN 7 THEN 'all' WHEN 3 THEN 'category'
            WHEN 1 THEN 'subcategory' ELSE 'product' END AS level,
       p.category, p.subcategory, p.product_name, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.category, p.subcategory, p.product_name)
"""

CUBE_CHANNEL_BY_CATEGORY_SQL = STAR_CTES + f"""
SELECT c.channel, p.category, grouping(c.channel) = 1 AS channel_total, grouping(p.category) = 1 AS category_total,
       {MEASURES_FROM_FACT}
FROM fact f JOIN dim_channel c ON f.channel_key = c.channel_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY CUBE (c.channel, p.category)
"""

CUBE_CALENDAR_BY_CATEGORY_SQL = STAR_CTES + f"""
SELECT CASE WHEN grouping(d.year) = 1 THEN 'all' WHEN grouping(d.month) = 1 THEN 'year' ELSE 'month' END
         AS calendar_level,
       d.year, d.month,
       CASE WHEN grouping(p.category) = 1 THEN 'all' ELSE 'category' END AS category_level,
       p.category, {MEASURES_FROM_FACT}
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY GROUPING SETS ((), (p.category), (d.year), (d.year, p.category), (d.year, d.month),
                        (d.year, d.month, p.category))
"""

CUBE_SLICE_SQL = STAR_CTES + f"""
SELECT d.month, p.category, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
     JOIN dim_channel c ON f.channel_key = c.channel_key
WHERE c.channel IN ('Tienda', 'En Línea') AND d.year = 2024
GROUP BY d.month, p.category
"""

SALES_BY_DEPARTMENT_MONTH_SQL = STAR_CTES + f"""
SELECT c.department, d.year, d.month, {MEASURES_FROM_FACT}
FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.department, d.year, d.month
"""

MATERIALIZE_CUBE_SQL = STAR_CTES + f"""
SELECT date_key, product_key, customer_key, channel_key, {MEASURES_FROM_FACT}
FROM fact GROUP BY date_key, product_key, customer_key, channel_key
"""

CUBE_MONTH_FROM_AGGREGATE_SQL = STAR_CTES + f"""
SELECT d.year, d.month, {MEASURES_FROM_FACT}
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month
"""

HIERARCHY_MEMBERS_CALENDAR_SQL = STAR_CTES + """
SELECT 'year' AS level, year, CAST(NULL AS INTEGER) AS month, CAST(NULL AS INTEGER) AS day,
       CAST(count(DISTINCT month) AS BIGINT) AS children
FROM dim_date GROUP BY year
UNION ALL
SELECT 'month', year, month, NULL, CAST(count(DISTINCT day) AS BIGINT) FROM dim_date GROUP BY year, month
UNION ALL
SELECT 'day', year, month, day, CAST(0 AS BIGINT) FROM dim_date
"""

HIERARCHY_MEMBERS_PRODUCT_SQL = STAR_CTES + """
, subs AS (SELECT DISTINCT category, subcategory FROM dim_product),
paths AS (SELECT DISTINCT category, subcategory, product_name FROM dim_product)
SELECT 'category' AS level, category, CAST(NULL AS VARCHAR) AS subcategory, CAST(NULL AS VARCHAR) AS product_name,
       CAST(count(*) AS BIGINT) AS children
FROM subs GROUP BY category
UNION ALL
SELECT 'subcategory', category, subcategory, NULL, CAST(count(*) AS BIGINT) FROM paths GROUP BY category, subcategory
UNION ALL
SELECT 'product', category, subcategory, product_name, CAST(0 AS BIGINT) FROM paths
"""

CHECK_PRODUCT_HIERARCHY_SQL = STAR_CTES + """
SELECT 'subcategory' AS level, subcategory AS member, CAST(count(*) AS BIGINT) AS parents
FROM (SELECT DISTINCT subcategory, category FROM dim_product) x GROUP BY subcategory HAVING count(*) > 1
UNION ALL
SELECT 'product_name', product_name, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product_name, subcategory FROM dim_product) x GROUP BY product_name HAVING count(*) > 1
"""

NATURAL_KEY_VERSIONS_SQL = STAR_CTES + """
SELECT 'customer' AS dimension, customer_id AS natural_key, CAST(count(*) AS BIGINT) AS versions,
       CAST(min(customer_key) AS INTEGER) AS lowest_key
FROM dim_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', sku, CAST(count(*) AS BIGINT), CAST(min(product_key) AS INTEGER)
FROM dim_product GROUP BY sku HAVING count(*) > 1
"""

SHEET_MANUFACTURER_CONFLICTS_SQL = """
WITH rows AS (
  SELECT sku, manufacturer FROM maker_sheet
  WHERE sheet = 'Fabricantes' AND sku IS NOT NULL AND manufacturer IS NOT NULL
)
SELECT r.sku, CAST(count(DISTINCT r.manufacturer) AS BIGINT) AS manufacturers, max(r.manufacturer) AS kept,
       r.sku IN (SELECT sku FROM store_transactions WHERE sku IS NOT NULL) AS in_dimension
FROM rows r GROUP BY r.sku HAVING count(DISTINCT r.manufacturer) > 1
"""

UNKNOWN_SHEET_SKUS_SQL = """
SELECT sku, manufacturer, CAST(count(*) AS BIGINT) AS sheet_rows
FROM maker_sheet
WHERE sheet = 'Fabricantes' AND sku IS NOT NULL AND manufacturer IS NOT NULL
  AND sku NOT IN (SELECT sku FROM store_transactions WHERE sku IS NOT NULL)
GROUP BY sku, manufacturer
"""

LOOKUP_REJECTS_SQL = """
SELECT t.*,
       CASE WHEN t.sku IS NULL THEN 'product' WHEN t.customer_id IS NULL THEN 'customer' ELSE 'channel' END AS reason
FROM store_transactions t
WHERE t.sku IS NULL OR t.customer_id IS NULL OR t.channel IS NULL
"""

REJECTED_SALES_BY_REASON_SQL = f"""
WITH rejects AS ({LOOKUP_REJECTS_SQL})
SELECT reason, CAST(count(*) AS BIGINT) AS rejected_rows, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM rejects GROUP BY reason
"""

#: Characters outside Windows-1252 (see ``starloom.functions.codepage``), in RE2 syntax.
_OUTSIDE_1252 = r"[^\x{00}-\x{7F}\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]"

_FEED_LIMITS = [
    ("sku", 50),
    ("customer_id", 50),
    ("product_name", 255),
    ("customer_name", 255),
    ("brand", 100),
    ("category", 100),
    ("subcategory", 100),
    ("segment", 100),
    ("department", 100),
    ("municipality", 100),
    ("channel", 100),
]
_SHEET_LIMITS = [("sku", 50), ("manufacturer", 100)]


def _conform_part(table: str, column: str, limit: int) -> str:
    return f"""
SELECT '{table}' AS source, '{column}' AS column_name, {column} AS value, 'length' AS problem,
       CAST(count(*) AS BIGINT) AS occurrences
FROM {table} WHERE length({column}) > {limit} GROUP BY {column}
UNION ALL
SELECT '{table}', '{column}', {column}, 'charset', CAST(count(*) AS BIGINT)
FROM {table} WHERE regexp_matches({column}, '{_OUTSIDE_1252}') GROUP BY {column}"""


CONFORM_STRINGS_SQL = "\nUNION ALL".join(
    [_conform_part("store_transactions", c, n) for c, n in _FEED_LIMITS]
    + [_conform_part("maker_sheet", c, n) for c, n in _SHEET_LIMITS]
)

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT transaction_date, CAST(count(*) AS BIGINT) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT transaction_date, date_diff('day', transaction_date, CAST(extracted_at AS DATE)) AS delay
      FROM store_transactions WHERE transaction_date IS NOT NULL) x
WHERE delay > 1
GROUP BY transaction_date
"""

AUDIT_ROW_COUNTS_SQL = STAR_CTES + """
SELECT 'dim_product' AS entity, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_channel', CAST(count(*) AS BIGINT) FROM dim_channel
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact
"""

REFRESH_WAREHOUSE_SQL = AUDIT_ROW_COUNTS_SQL.replace("AS entity", "AS table_name")

RESET_WAREHOUSE_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('dim_product'), ('dim_customer'), ('dim_channel'), ('dim_date'), ('fact_sales')) t(table_name)
"""

WAREHOUSE_INTEGRITY_SCORECARD_SQL = STAR_CTES + """
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS duplicate_keys,
       CAST(0 AS BIGINT) AS null_required, CAST(NULL AS BIGINT) AS orphan_rows FROM dim_product
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT), 0, 0, NULL FROM dim_customer
UNION ALL SELECT 'dim_channel', CAST(count(*) AS BIGINT), 0, 0, NULL FROM dim_channel
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT), 0, 0, NULL FROM dim_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT), 0, 0, 0 FROM fact
"""

STOCK_MISMATCHES_BY_DAY_SQL = """
SELECT sku, transaction_date, CAST(count(*) AS BIGINT) AS mismatched_lines,
       CAST(sum(stock_after - (stock_before - quantity)) AS BIGINT) AS stock_gap
FROM store_transactions
WHERE stock_before IS NOT NULL AND stock_after IS NOT NULL AND quantity IS NOT NULL
  AND stock_after - (stock_before - quantity) <> 0
GROUP BY sku, transaction_date
"""

SALES_BY_MANUFACTURER_SQL = STAR_CTES + f"""
, makers AS (
  SELECT sku, max(manufacturer) AS manufacturer FROM maker_sheet
  WHERE sheet = 'Fabricantes' AND sku IS NOT NULL AND manufacturer IS NOT NULL GROUP BY sku
),
enriched AS (
  SELECT d.product_key, m.manufacturer FROM dim_product d LEFT JOIN makers m ON d.sku = m.sku
)
SELECT e.manufacturer, {MEASURES_FROM_FACT}
FROM fact f JOIN enriched e ON f.product_key = e.product_key
GROUP BY e.manufacturer
"""

FACT_ORDER = (
    "transaction_id NULLS FIRST, date_key NULLS FIRST, product_key NULLS FIRST, customer_key NULLS FIRST, "
    "channel_key NULLS FIRST, quantity NULLS FIRST, opening_stock NULLS FIRST, closing_stock NULLS FIRST, "
    "unit_price NULLS FIRST, unit_cost NULLS FIRST, discount NULLS FIRST, net_amount NULLS FIRST, margin NULLS FIRST"
)

LOAD_FACT_SALES_SQL = STAR_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {FACT_ORDER}) AS BIGINT) AS sale_key,
       date_key, product_key, customer_key, channel_key, quantity, opening_stock, closing_stock,
       unit_price, unit_cost, discount, net_amount, margin
FROM fact
"""

WRITE_FACT_CLUSTERED_SQL = f"""
WITH f AS ({LOAD_FACT_SALES_SQL})
SELECT *, CAST(date_key // 10000 AS INTEGER) AS year FROM f
"""
