"""DuckDB statements stating what the tests expect of the data-quality jobs."""

from fareline.plans.sql_snippets import TS_TEXT
from fareline.plans.warehouse_sql import (
    DM_MONTHLY_ZONE_REVENUE_SQL,
    STG_FHV_TRIPDATA_SQL,
    STG_GREEN_TRIPDATA_SQL,
    STG_YELLOW_TRIPDATA_SQL,
)


ZERO_OR_NULL_TRIP_COUNTS_SQL = """
SELECT count_if(passenger_count = 0) AS zero_passenger_count,
       count_if(passenger_count IS NULL) AS null_passenger_count,
       count_if(trip_distance = 0) AS zero_trip_distance,
       count_if(trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AS null_trip_distance
FROM green_trips
"""

DUPLICATE_TRIP_IDS_SQL = f"""
SELECT dispatching_base_num, {TS_TEXT.format(c='pickup_datetime')} AS pickup_datetime, count(*) AS rows
FROM fhv_trips GROUP BY 1, 2 HAVING count(*) > 1
"""

ORPHAN_ZONE_REFERENCES_SQL = """
WITH ids AS (
  SELECT 'green' AS feed, 'PULocationID' AS column_name, PULocationID AS location_id FROM green_trips
  UNION ALL SELECT 'green', 'DOLocationID', DOLocationID FROM green_trips
  UNION ALL SELECT 'yellow', 'PULocationID', PULocationID FROM yellow_trips
  UNION ALL SELECT 'yellow', 'DOLocationID', DOLocationID FROM yellow_trips
)
SELECT feed, column_name, location_id, count(*) AS rows
FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM zones)
GROUP BY 1, 2, 3
"""

UNACCEPTED_PAYMENT_TYPES_SQL = f"""
WITH g AS ({STG_GREEN_TRIPDATA_SQL}), y AS ({STG_YELLOW_TRIPDATA_SQL})
SELECT 'stg_green_tripdata' AS model, payment_type, count(*) AS rows FROM g
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'stg_yellow_tripdata' AS model, payment_type, count(*) AS rows FROM y
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
"""


def _staging_tests(model: str, cte: str, dropoff_severity: str) -> str:
    return f"""
  SELECT '{model}' AS model, 'unique' AS test, 'tripid' AS column_name, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM {cte} WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT '{model}', 'not_null', 'tripid', 'warn', (SELECT count(*) FROM {cte} WHERE tripid IS NULL)
  UNION ALL SELECT '{model}', 'relationships', 'pickup_locationid', 'warn',
         (SELECT count(*) FROM {cte} WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM zones))
  UNION ALL SELECT '{model}', 'relationships', 'dropoff_locationid', '{dropoff_severity}',
         (SELECT count(*) FROM {cte} WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM zones))
  UNION ALL SELECT '{model}', 'accepted_values', 'payment_type', 'warn',
         (SELECT count(*) FROM {cte} WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
"""


WAREHOUSE_DATA_TESTS_SQL = f"""
WITH g AS ({STG_GREEN_TRIPDATA_SQL}), y AS ({STG_YELLOW_TRIPDATA_SQL}), f AS ({STG_FHV_TRIPDATA_SQL}),
rev AS ({DM_MONTHLY_ZONE_REVENUE_SQL}),
t AS (
{_staging_tests('stg_green_tripdata', 'g', 'error')}
  UNION ALL
{_staging_tests('stg_yellow_tripdata', 'y', 'warn')}
  UNION ALL SELECT 'stg_fhv_tripdata', 'not_null', 'tripid', 'warn', (SELECT count(*) FROM f WHERE tripid IS NULL)
  UNION ALL SELECT 'dm_monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
         (SELECT count(*) FROM rev WHERE revenue_monthly_total_amount IS NULL)
)
SELECT model, test, column_name, severity, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

BUILD_WAREHOUSE_SQL = DM_MONTHLY_ZONE_REVENUE_SQL


def _faults(feed: str, table: str, pickup: str, dropoff: str) -> str:
    d = f"(epoch_us({dropoff}) - epoch_us({pickup}))"
    return (
        f"SELECT '{feed}' AS feed, count(*) AS rows, count_if({d} < 0) AS negative_duration, "
        f"count_if({d} = 0) AS zero_duration, count_if({d} > 86400000000) AS over_one_day FROM {table}"
    )


TRIP_DURATION_FAULTS_SQL = (
    _faults("fhv", "fhv_trips", TS_TEXT.format(c="pickup_datetime"), TS_TEXT.format(c="dropOff_datetime"))
    + " UNION ALL "
    + _faults("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    + " UNION ALL "
    + _faults("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
)

FHV_BASE_TRIP_COUNTS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base, count(*) AS trips, count(DISTINCT dispatching_base_num) AS spellings
FROM fhv_trips GROUP BY 1
"""
