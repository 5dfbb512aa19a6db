"""Reference SQL (DuckDB dialect) stating what the customer cleaning jobs return.

The view ``shopper_file`` holds the customer file as text. Written independently of the
Spark code; the regular expressions are the same classes in RE2 syntax.
"""

from __future__ import annotations

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
_PLAIN_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    pieces = f"regexp_extract_all({_strip(x)}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    return f"array_to_string(list_transform({pieces}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def _text(x: str) -> str:
    return f"coalesce({_title(x)}, 'Nan')"


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


_AMOUNT = _strip("replace(replace(spend, '\"', ''), ',', '.')")

RAW_CTE = f"""
raw AS (
  SELECT {_tok('customer_id')} AS customer_id, {_tok('name')} AS name, {_tok('gender')} AS gender,
         {_tok('signup_date')} AS signup_date, {_tok('spend')} AS spend, {_tok('city')} AS city,
         {_tok('category')} AS category
  FROM shopper_file
)"""

REPAIRED_CTE = f"""
repaired AS (
  SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id,
         {_text('name')} AS name, {_text('gender')} AS gender,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(signup_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date,
         CASE WHEN regexp_full_match({_AMOUNT}, '{_PLAIN_NUMBER}') THEN TRY_CAST({_AMOUNT} AS DOUBLE) END AS spend,
         {_text('city')} AS city, {_text('category')} AS category,
         signup_date AS date_text
  FROM raw
)"""

CLEAN_CTE = """
deduped AS (SELECT DISTINCT customer_id, name, gender, signup_date, spend, city, category FROM repaired),
clean AS (
  SELECT customer_id, name, gender, coalesce(strftime(signup_date, '%Y-%m-%d'), 'Desconocido') AS signup_date,
         coalesce(spend, (SELECT avg(spend) FROM deduped)) AS spend, city, category
  FROM deduped
)"""

REPAIR_CUSTOMER_FIELDS_SQL = f"""
WITH {RAW_CTE}, {REPAIRED_CTE}
SELECT customer_id, name, gender, signup_date, spend, city, category FROM repaired
"""

CLEAN_CUSTOMER_FILE_SQL = f"WITH {RAW_CTE}, {REPAIRED_CTE}, {CLEAN_CTE} SELECT * FROM clean"

AVG_SPEND_BY_CITY_SQL = f"""
WITH {RAW_CTE}, {REPAIRED_CTE}, {CLEAN_CTE}
SELECT city, CAST(round(CAST(avg(spend) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_spend
FROM clean WHERE city <> 'Nan' GROUP BY city ORDER BY city
"""

CUSTOMER_CLEANING_AUDIT_SQL = f"""
WITH {RAW_CTE}, {REPAIRED_CTE}, {CLEAN_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw) AS input_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM deduped) AS output_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM deduped WHERE spend IS NULL) AS missing_spend,
       (SELECT CAST(count(*) AS BIGINT) FROM repaired WHERE signup_date IS NULL AND date_text IS NOT NULL)
         AS unparsed_dates,
       (SELECT avg(spend) FROM deduped) AS imputed_mean
"""

DUPLICATE_CUSTOMER_IDS_SQL = f"""
WITH {RAW_CTE}, {REPAIRED_CTE}, {CLEAN_CTE}
SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT spend) AS BIGINT) AS spend_values
FROM clean GROUP BY customer_id HAVING count(*) > 1
"""

READ_CUSTOMER_CSV_SQL = f"WITH {RAW_CTE} SELECT * FROM raw"
