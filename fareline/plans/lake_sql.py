"""DuckDB statements stating what the tests expect of the load pipelines and table layouts."""

from fareline.plans.sql_snippets import IS_NAN, LENIENT_INT, STRICT_INT, TS_TEXT


_GREEN_SNAKE = """
  VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID AS ratecode_id, PULocationID AS pulocation_id, DOLocationID AS dolocation_id,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge"""

LOAD_TRIPS_TO_DATABASE_SQL = "SELECT * FROM green_trips"

CLEAN_GREEN_TRIPS_TO_LAKE_SQL = f"""
SELECT {_GREEN_SNAKE}, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND NOT {IS_NAN.format(c='trip_distance')}
"""

LAKE_TRIPS_TO_WAREHOUSE_SQL = """
SELECT VendorID AS vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID AS ratecodeid, PULocationID AS pulocationid, DOLocationID AS dolocationid,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_trips
"""

CONSOLIDATE_GREEN_YEAR_SQL = f"SELECT {_GREEN_SNAKE} FROM green_trips"

BUILD_RAW_TRIP_TABLES_SQL = """
SELECT 'green_tripdata' AS table_name, count(*) AS rows FROM green_trips
UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_trips
UNION ALL SELECT 'fhv_tripdata', count(*) FROM fhv_trips
"""

FHV_EVEN_FILE_EXPORT_SQL = f"""
SELECT dispatching_base_num,
  {TS_TEXT.format(c='pickup_datetime')} AS pickup_datetime,
  {TS_TEXT.format(c='dropOff_datetime')} AS dropoff_datetime,
  CAST({STRICT_INT.format(c='PUlocationID')} AS INTEGER) AS PULocationID,
  CAST({STRICT_INT.format(c='DOlocationID')} AS INTEGER) AS DOLocationID,
  SR_Flag, Affiliated_base_number
FROM fhv_trips
"""

PARTITION_CLUSTER_TRIPS_SQL = "SELECT *, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date FROM green_trips"

EXTERNAL_TRIPS_TABLE_SQL = """
SELECT 'external' AS table_kind, count(*) AS rows, count(DISTINCT PULocationID) AS pickup_locations FROM green_trips
UNION ALL
SELECT 'native', count(*), count(DISTINCT PULocationID) FROM green_trips
"""

PICKUP_LOCATIONS_BETWEEN_SQL = """
SELECT DISTINCT PULocationID FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-15'
ORDER BY PULocationID
"""


def _median(c: str) -> str:
    vals = f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL AND NOT {IS_NAN.format(c=c)}))"
    return f"(SELECT {vals}[CAST(floor(len({vals}) / 2) AS BIGINT) + 1] FROM passenger_manifest)"


def _fill(c: str, kind: str) -> str:
    missing = f"({c} IS NULL OR {IS_NAN.format(c=c)})"
    return f"CASE WHEN {missing} THEN CAST({_median(c)} AS {kind}) ELSE {c} END AS {c}"


IMPUTE_MANIFEST_MEDIANS_SQL = f"""
SELECT {_fill('Age', 'DOUBLE')}, {_fill('Fare', 'DOUBLE')}, {_fill('Parch', 'BIGINT')},
       {_fill('Pclass', 'BIGINT')}, {_fill('SibSp', 'BIGINT')}, {_fill('Survived', 'BIGINT')}
FROM passenger_manifest
"""
