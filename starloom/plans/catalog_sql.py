"""Reference SQL (DuckDB dialect) stating what the title catalogue jobs return.

The view ``catalog_titles`` holds the catalogue as text. Written independently of the Spark
code; the regular expressions are the same classes in RE2 syntax.
"""

from __future__ import annotations

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    pieces = f"regexp_extract_all({_strip(x)}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    return f"array_to_string(list_transform({pieces}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def _number_before(letter: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)\\s*{letter}', 1), '') AS INTEGER)"


FACT_CTE = f"""
fact AS (
  SELECT title_id, title_type, {_title('name')} AS name, {_title('country')} AS country,
         CASE WHEN regexp_full_match({_strip('year')}, '[0-9]+') THEN TRY_CAST({_strip('year')} AS INTEGER) END
           AS year,
         upper({_strip('rating')}) AS rating,
         CASE WHEN title_type = 'Movie' AND ({_number_before('h')} IS NOT NULL OR {_number_before('m')} IS NOT NULL)
              THEN CAST(coalesce({_number_before('h')}, 0) * 60 + coalesce({_number_before('m')}, 0) AS INTEGER)
         END AS minutes,
         CASE WHEN title_type = 'TV Show'
              THEN TRY_CAST(NULLIF(regexp_extract(duration, '(?i)^\\s*([0-9]+)\\s*seasons?\\s*$', 1), '') AS INTEGER)
         END AS seasons
  FROM catalog_titles
),
dim_title_type AS (SELECT DISTINCT title_type FROM catalog_titles WHERE title_type IS NOT NULL),
dim_rating AS (SELECT DISTINCT upper({_strip('rating')}) AS rating FROM catalog_titles WHERE rating IS NOT NULL)
"""

CLEAN_TITLE_CATALOG_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"
DIM_TITLE_TYPE_SQL = f"WITH {FACT_CTE} SELECT * FROM dim_title_type"
DIM_RATING_SQL = f"WITH {FACT_CTE} SELECT * FROM dim_rating"
COUNT_DISTINCT_TITLES_SQL = f"WITH {FACT_CTE} SELECT CAST(count(DISTINCT title_id) AS BIGINT) AS titles FROM fact"
TITLES_BY_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT year, CAST(count(DISTINCT title_id) AS BIGINT) AS titles FROM fact GROUP BY year"""
TITLE_SHARE_BY_COUNTRY_SQL = f"""WITH {FACT_CTE}, g AS (
  SELECT country, CAST(count(DISTINCT title_id) AS BIGINT) AS titles FROM fact GROUP BY country)
SELECT country, titles, CAST(titles AS DOUBLE) / (SELECT sum(titles) FROM g) AS share FROM g"""
TITLES_BY_YEAR_FOR_TYPE_SQL = f"""WITH {FACT_CTE}
SELECT year, CAST(count(DISTINCT title_id) AS BIGINT) AS titles FROM fact
WHERE title_type IN (SELECT title_type FROM dim_title_type WHERE title_type IN ('Movie'))
GROUP BY year"""
TITLE_SHARE_BY_COUNTRY_FOR_TYPE_SQL = f"""WITH {FACT_CTE}, g AS (
  SELECT country, CAST(count(DISTINCT title_id) AS BIGINT) AS titles FROM fact
  WHERE title_type IN (SELECT title_type FROM dim_title_type WHERE title_type IN ('TV Show'))
  GROUP BY country)
SELECT country, titles, CAST(titles AS DOUBLE) / (SELECT sum(titles) FROM g) AS share FROM g"""
TITLES_BY_TYPE_SQL = f"""WITH {FACT_CTE}
SELECT d.title_type, CAST(count(DISTINCT f.title_id) AS BIGINT) AS titles
FROM dim_title_type d LEFT JOIN fact f ON f.title_type = d.title_type GROUP BY d.title_type"""
TITLES_BY_RATING_SQL = f"""WITH {FACT_CTE}
SELECT d.rating, CAST(count(DISTINCT f.title_id) AS BIGINT) AS titles
FROM dim_rating d LEFT JOIN fact f ON f.rating = d.rating GROUP BY d.rating"""
DUPLICATE_TITLE_IDS_SQL = """
SELECT title_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (title_id, title_type, name, director, cast_members, country, date_added, year, rating,
                            duration)) AS BIGINT) AS versions
FROM catalog_titles WHERE title_id IS NOT NULL GROUP BY title_id HAVING count(*) > 1
"""
READ_TITLE_CSV_SQL = "SELECT * FROM catalog_titles"

CATALOG_PEOPLE_SQL = f"""
WITH years AS (SELECT DISTINCT c.*, CASE WHEN regexp_full_match({_strip('year')}, '[0-9]+')
                                    THEN TRY_CAST({_strip('year')} AS INTEGER) END AS released
          FROM catalog_titles c),
names AS (
  SELECT title_id, released, 'director' AS role, unnest(string_split(director, ',')) AS listed FROM years
  UNION ALL
  SELECT title_id, released, 'actor', unnest(string_split(cast_members, ',')) FROM years
),
credits AS (SELECT title_id, released, role, {_title('listed')} AS person FROM names)
SELECT person,
       CAST(count(DISTINCT title_id) FILTER (role = 'director') AS BIGINT) AS titles_directed,
       CAST(count(DISTINCT title_id) FILTER (role = 'actor') AS BIGINT) AS titles_acted,
       CAST(count(DISTINCT title_id) AS BIGINT) AS titles,
       min(released) AS first_year, max(released) AS last_year
FROM credits WHERE person <> '' GROUP BY person
"""
