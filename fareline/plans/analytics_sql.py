"""DuckDB statements stating what the tests expect of the analytical questions, with default parameters.

Tables are registered as views under their feed names.  Where a question
allows any of several tied answers, the SQL breaks ties the same way as the
Spark job (group keys ascending, NULLs last).
"""

from fareline.plans.sql_snippets import IS_NAN, TS_TEXT


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM yellow_trips"

DISTINCT_PICKUP_LOCATION_COUNT_SQL = "SELECT count(DISTINCT PULocationID) AS pickup_locations FROM yellow_trips"

DISTINCT_VENDOR_IDS_SQL = "SELECT DISTINCT VendorID FROM green_trips"

PICKUP_DROPOFF_RANGE_SQL = """
SELECT min(lpep_pickup_datetime) AS min_pickup, max(lpep_pickup_datetime) AS max_pickup,
       min(lpep_dropoff_datetime) AS min_dropoff, max(lpep_dropoff_datetime) AS max_dropoff
FROM green_trips
"""

SNAKE_CASE_COLUMN_NAMES_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original,
       lower(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS renamed,
       lower(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) <> column_name AS changed
FROM information_schema.columns WHERE table_name = 'green_trips'
"""

_ROUTE_PARTS = """
WITH j AS (
  SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
         epoch_us(t.tpep_dropoff_datetime) - epoch_us(t.tpep_pickup_datetime) AS dur
  FROM yellow_trips t
  JOIN zones p ON t.PULocationID = p.LocationID
  JOIN zones d ON t.DOLocationID = d.LocationID
),
stats AS (
  SELECT pickup_zone, dropoff_zone, count(*) AS number_trips,
         to_microseconds(CAST(round(CAST(sum(dur) AS DECIMAL(38,0)) / count(dur)) AS BIGINT)) AS avg_trip_time,
         to_microseconds(min(dur)) AS min_trip_time,
         to_microseconds(max(dur)) AS max_trip_time
  FROM j GROUP BY 1, 2
)
"""

ROUTE_TIME_STATS_SQL = _ROUTE_PARTS + "SELECT * FROM stats"

SLOWEST_ROUTE_SQL = _ROUTE_PARTS + """
SELECT pickup_zone, dropoff_zone, avg_trip_time FROM stats
ORDER BY avg_trip_time DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 1
"""

SLOWEST_ROUTE_TRIP_COUNT_SQL = _ROUTE_PARTS + """
SELECT number_trips FROM stats
ORDER BY avg_trip_time DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 1
"""

TRIPS_WITHIN_DAY_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2021-01-15 00:00:00'
  AND lpep_dropoff_datetime < TIMESTAMP '2021-01-16 00:00:00'
"""

LONGEST_DISTANCE_DAYS_SQL = f"""
SELECT DISTINCT CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
WHERE trip_distance = (SELECT max(trip_distance) FROM green_trips WHERE NOT {IS_NAN.format(c='trip_distance')})
"""

LONGEST_DISTANCE_DAY_SQL = f"""
SELECT pickup_date FROM (
  SELECT CASE WHEN {IS_NAN.format(c='trip_distance')} THEN NULL ELSE trip_distance END AS dist,
         CAST(lpep_pickup_datetime AS DATE) AS pickup_date
  FROM green_trips
) WHERE dist IS NOT NULL
ORDER BY dist DESC, pickup_date ASC LIMIT 1
"""

BOROUGHS_OVER_REVENUE_SQL = """
SELECT z.Borough AS borough, sum(t.total_amount) AS sum_total_amount
FROM green_trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2021-01-15 00:00:00'
  AND t.lpep_dropoff_datetime < TIMESTAMP '2021-01-16 00:00:00'
  AND z.Borough <> 'Unknown'
GROUP BY 1 HAVING sum(t.total_amount) > 50000
ORDER BY 2 DESC, 1
"""

LARGEST_TIP_DROPOFF_SQL = f"""
WITH t AS (
  SELECT * FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2021-02-01 00:00:00'
    AND lpep_dropoff_datetime < TIMESTAMP '2021-03-01 00:00:00'
    AND PULocationID IN (SELECT LocationID FROM zones WHERE Zone = (SELECT Zone FROM zones WHERE LocationID = 161))
)
SELECT d.Zone AS dropoff_zone,
       max(CASE WHEN {IS_NAN.format(c='t.tip_amount')} THEN NULL ELSE t.tip_amount END) AS largest_tip_amount
FROM t LEFT JOIN zones d ON t.DOLocationID = d.LocationID
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 1
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS trips FROM green_trips WHERE fare_amount = 0"

FHV_PICKUPS_ON_DAY_SQL = f"""
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST({TS_TEXT.format(c='pickup_datetime')} AS DATE) = DATE '2021-01-15'
"""

LONGEST_FHV_TRIP_HOURS_SQL = f"""
SELECT max(date_diff('second', p, d)) / 3600.0 AS longest_trip_in_hours
FROM (SELECT {TS_TEXT.format(c='pickup_datetime')} AS p, {TS_TEXT.format(c='dropOff_datetime')} AS d FROM fhv_trips)
"""

LEAST_FREQUENT_PICKUP_ZONE_SQL = """
SELECT z.Zone, count(*) AS pickup_count
FROM fhv_trips f JOIN zones z ON f.PUlocationID = CAST(z.LocationID AS VARCHAR)
GROUP BY 1 ORDER BY 2 ASC, 1 ASC LIMIT 1
"""

BUSIEST_RECENT_ZONES_SQL = """
WITH m AS (SELECT max(tpep_pickup_datetime) AS m FROM yellow_trips)
SELECT z.Zone AS pickup_zone, count(*) AS number_trips
FROM yellow_trips t JOIN zones z ON t.PULocationID = z.LocationID CROSS JOIN m
WHERE t.tpep_pickup_datetime BETWEEN m.m - INTERVAL 17 HOUR AND m.m
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 3
"""
