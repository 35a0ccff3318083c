"""DuckDB statements stating what the tests expect of the fleet questions."""

# Counts the trips around every pickup and every midnight that a trip spans.
PEAK_TAXIS_UNDER_WAY_SQL = """
WITH trips AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL
  SELECT 'Green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_trips)
),
under_way AS (SELECT * FROM trips WHERE d > p),
moments AS (
  SELECT service_type, p AS moment FROM under_way
  UNION
  SELECT service_type, unnest(range(date_trunc('day', p)::TIMESTAMP + INTERVAL 1 DAY, d, INTERVAL 1 DAY)) FROM under_way
),
levels AS (
  SELECT m.service_type, m.moment, count(*) AS n
  FROM moments m JOIN under_way t ON m.service_type = t.service_type AND t.p <= m.moment AND t.d > m.moment
  GROUP BY 1, 2
)
SELECT service_type, CAST(moment AS DATE) AS trip_date, n AS peak_trips, moment AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY service_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

LAST_DROPOFF_BEFORE_PICKUP_SQL = """
WITH freed AS (
  SELECT DISTINCT DOLocationID AS zone, tpep_dropoff_datetime AS moment FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT t.PULocationID AS pickup_locationid, t.tpep_pickup_datetime AS pickup_datetime, f.moment AS last_dropoff_at,
       t.tpep_pickup_datetime - f.moment AS free_for
FROM yellow_trips t ASOF LEFT JOIN freed f ON t.PULocationID = f.zone AND t.tpep_pickup_datetime >= f.moment
"""

SHAREABLE_TRIPS_SQL = """
WITH trips AS (
  SELECT PULocationID AS p, DOLocationID AS d, tpep_pickup_datetime AS moment FROM (SELECT DISTINCT * FROM yellow_trips)
),
gaps AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS apart, row_number() OVER w AS i
  FROM trips WINDOW w AS (PARTITION BY p, d ORDER BY moment)
),
runs AS (SELECT *, sum(apart) OVER (PARTITION BY p, d ORDER BY i) AS run FROM gaps),
lengths AS (SELECT p, d, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT p AS pickup_locationid, d AS dropoff_locationid, a.Zone AS pickup_zone, b.Zone AS dropoff_zone,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_trips
FROM lengths JOIN zones a ON a.LocationID = p AND a.Borough <> 'Unknown' JOIN zones b ON b.LocationID = d AND b.Borough <> 'Unknown'
GROUP BY ALL
"""
