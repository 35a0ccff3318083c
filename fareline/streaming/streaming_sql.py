"""DuckDB statements stating what the tests expect of the streaming jobs' final results.

A stream's final result over a whole topic or feed equals a batch query
over the same rows, which is what these statements compute.
"""

from fareline.plans.sql_snippets import TS_TEXT

from fareline.plans.analytics_sql import ROUTE_TIME_STATS_SQL


def _text(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN json_extract_string(j, '$.{f}') END AS {f}"


def _int(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.{f}') AS INTEGER) END AS {f}"


def _num(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.{f}') AS DOUBLE) END AS {f}"


_PARSED = f"""
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM trip_messages
),
parsed AS (
  SELECT "partition", "offset", "timestamp",
    {_text('lpep_pickup_datetime')}, {_text('lpep_dropoff_datetime')},
    {_int('PULocationID')}, {_int('DOLocationID')},
    {_num('passenger_count')}, {_num('trip_distance')}, {_num('tip_amount')}
  FROM m
)
"""

STREAM_PARSE_TRIPS_SQL = _PARSED + """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount
FROM parsed
"""

STREAM_LAND_TRIPS_SQL = _PARSED + f"""
SELECT DISTINCT "partition", "offset", "timestamp" AS arrived_at,
  {TS_TEXT.format(c='lpep_pickup_datetime')} AS pickup_datetime,
  {TS_TEXT.format(c='lpep_dropoff_datetime')} AS dropoff_datetime,
  PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount
FROM parsed
"""

STREAM_WINDOW_DROPOFF_COUNTS_SQL = _PARSED + f"""
, timed AS (SELECT {TS_TEXT.format(c='lpep_pickup_datetime')} AS t, DOLocationID FROM parsed)
SELECT struct_pack("start" := time_bucket(INTERVAL 5 MINUTE, t), "end" := time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE) AS "window",
       DOLocationID, count(*) AS "count"
FROM timed WHERE t IS NOT NULL
GROUP BY 1, 2
"""

STREAM_JOIN_ZONES_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone
FROM yellow_trips t
JOIN zones p ON t.PULocationID = p.LocationID
JOIN zones d ON t.DOLocationID = d.LocationID
"""

STREAM_ROUTE_COUNTS_SQL = ROUTE_TIME_STATS_SQL

STREAM_ROUTE_TIMES_SQL = (
    "SELECT pickup_zone, dropoff_zone, avg_trip_time, min_trip_time, max_trip_time FROM ("
    + ROUTE_TIME_STATS_SQL
    + ")"
)

STREAM_PUBLISH_TRIPS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(coalesce(passenger_count, 0) AS DOUBLE) AS passenger_count,
       CASE WHEN CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN CAST(tip_amount AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS tip_amount
FROM green_trips
"""

MESSAGE_LATENESS_SQL = _PARSED + f"""
, landed AS (
  SELECT "timestamp" AS arrived_at, {TS_TEXT.format(c='lpep_dropoff_datetime')} AS dropoff FROM parsed
),
timed AS (
  SELECT CASE
    WHEN dropoff IS NULL OR arrived_at IS NULL THEN 'unreadable'
    WHEN epoch_us(arrived_at) - epoch_us(dropoff) < 0 THEN 'before dropoff'
    WHEN epoch_us(arrived_at) - epoch_us(dropoff) < 3600000000 THEN 'under 1 hour'
    WHEN epoch_us(arrived_at) - epoch_us(dropoff) < 21600000000 THEN '1 to 6 hours'
    WHEN epoch_us(arrived_at) - epoch_us(dropoff) < 86400000000 THEN '6 to 24 hours'
    WHEN epoch_us(arrived_at) - epoch_us(dropoff) < 604800000000 THEN '1 to 7 days'
    ELSE '7 days or more' END AS lateness_bucket
  FROM landed
)
SELECT lateness_bucket, count(*) AS messages FROM timed GROUP BY 1
"""

_LANDED = _PARSED + f"""
, landed AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS arrived_at,
    {TS_TEXT.format(c='lpep_pickup_datetime')} AS pickup_datetime, {TS_TEXT.format(c='lpep_dropoff_datetime')} AS dropoff_datetime,
    PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount
  FROM parsed
)
"""

STREAM_UNIQUE_TRIPS_SQL = _LANDED + """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
       min(arrived_at) AS first_arrived_at, count(*) AS deliveries
FROM landed WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
"""

STREAM_DESTINATION_TOTALS_SQL = _LANDED + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', arrived_at) AS DATE) AS run_month FROM landed),
located AS (SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS month, DOLocationID FROM landed WHERE DOLocationID IS NOT NULL)
SELECT run_month, DOLocationID, count(*) FILTER (WHERE month = run_month) AS new_trips, count(*) AS total_trips
FROM months JOIN located ON month <= run_month
GROUP BY ALL
"""

STREAM_BUSIEST_RECENT_ZONES_SQL = _LANDED + """
, latest AS (SELECT max(pickup_datetime) AS m FROM landed)
SELECT z.Zone AS pickup_zone, count(*) AS number_trips
FROM landed JOIN zones z ON PULocationID = z.LocationID CROSS JOIN latest
WHERE pickup_datetime BETWEEN m - INTERVAL 17 HOUR AND m
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
"""
