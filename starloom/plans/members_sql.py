"""Reference SQL (DuckDB dialect) stating which spelling every sales member gets."""

from __future__ import annotations

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

STANDARDIZE_SALES_MEMBERS_SQL = f"""
WITH stored AS (
  SELECT column_name, value, count(*) AS occurrences
  FROM (UNPIVOT (SELECT channel, segment, department, municipality, brand, category, subcategory
                 FROM store_transactions)
        ON channel, segment, department, municipality, brand, category, subcategory
        INTO NAME column_name VALUE value)
  GROUP BY column_name, value
),
named AS (
  SELECT *, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS spelling, strip_accents(lower(spelling)) AS member
  FROM stored
),
usual AS (
  SELECT column_name, member, spelling
  FROM named GROUP BY column_name, member, spelling
  QUALIFY row_number() OVER (PARTITION BY column_name, member ORDER BY sum(occurrences) DESC, spelling) = 1
)
SELECT n.column_name, n.value, u.spelling AS standard_value, CAST(n.occurrences AS BIGINT) AS occurrences
FROM named n JOIN usual u ON n.column_name = u.column_name AND n.member = u.member
"""
