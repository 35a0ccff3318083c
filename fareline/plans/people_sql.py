"""DuckDB statements stating what the tests expect of the person-record loads.

Within a load, rows that share an id are reduced to the smallest by the
other columns (ascending, NULLs last), as the merge does.
"""

PEOPLE_APPEND_EVOLVING_SQL = """
SELECT ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation, load_no
FROM person_batches
"""

PEOPLE_MERGE_UPSERT_SQL = """
WITH latest AS (SELECT ID, max(load_no) AS last_load FROM person_batches GROUP BY ID),
candidates AS (
  SELECT p.* FROM person_batches p JOIN latest l ON p.ID = l.ID AND p.load_no = l.last_load
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ID ORDER BY Name ASC NULLS LAST, Age ASC NULLS LAST, City ASC NULLS LAST, Occupation ASC NULLS LAST
  ) AS rn
  FROM candidates
)
SELECT ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation, load_no
FROM ranked WHERE rn = 1
"""

PEOPLE_AGE_TOTAL_SQL = f"""
SELECT 'append' AS mode, count(*) AS rows, CAST(sum(age) AS BIGINT) AS age_total FROM ({PEOPLE_APPEND_EVOLVING_SQL})
UNION ALL
SELECT 'merge', count(*), CAST(sum(age) AS BIGINT) FROM ({PEOPLE_MERGE_UPSERT_SQL})
"""

PEOPLE_HISTORY_SQL = """
WITH records AS (
  SELECT ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation, loaded_at
  FROM person_batches
  QUALIFY row_number() OVER (PARTITION BY ID, loaded_at
    ORDER BY Name NULLS LAST, Age NULLS LAST, City NULLS LAST, Occupation NULLS LAST) = 1
),
compared AS (
  SELECT *, row(name, age, city, occupation) IS NOT DISTINCT FROM lag(row(name, age, city, occupation)) OVER w AS same
  FROM records WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
)
SELECT id, name, age, city, occupation, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to
FROM compared WHERE NOT same
"""
