"""DuckDB expression templates shared by the statements the tests compare jobs with.

Each template takes ``{c}``, a column or expression, and mirrors one of the
column functions in ``fareline.functions``.
"""

# NaN tested through its text: DuckDB's Parquet scan statistics ignore NaN, so a
# pushed-down isnan() filter can skip NaN rows.
IS_NAN = "(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"

# Text 'YYYY-MM-DD HH:MM:SS' as a timestamp; other text gives NULL.
TS_TEXT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)

# Integer text only: DuckDB would otherwise read '1.0' as 1.
STRICT_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

# Any number, rounded half away from zero.
LENIENT_INT = "TRY_CAST(round(TRY_CAST({c} AS DOUBLE)) AS BIGINT)"

# A double amount as decimal(38,9); NaN gives NULL.
MONEY = "TRY_CAST(CASE WHEN " + IS_NAN + " THEN NULL ELSE {c} END AS DECIMAL(38,9))"
