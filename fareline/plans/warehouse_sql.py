"""DuckDB statements stating what the tests expect of the warehouse models.

Each statement restates one model over the raw tables (registered as views
named ``green_trips``, ``yellow_trips``, ``fhv_trips`` and ``zones``) so the
Spark models can be checked against an independent engine.  Ties in
deduplication are broken the same way as in the Spark models: by all other
columns in file order, ascending, NULLs last.
"""

from fareline.plans.sql_snippets import LENIENT_INT, MONEY, STRICT_INT, TS_TEXT

_NULL = "'_fareline_null_'"


def _key(a: str, ts: str) -> str:
    return (
        f"md5(concat_ws('|', coalesce(CAST({a} AS VARCHAR), {_NULL}), "
        f"coalesce(CAST(epoch_us({ts}) AS VARCHAR), {_NULL})))"
    )


def _payment(c: str) -> str:
    return (
        f"CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
    )


_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]

_GREEN_ORDER = [
    "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]
_YELLOW_ORDER = [
    "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


STG_GREEN_TRIPDATA_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY {_order(_GREEN_ORDER)}) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL
)
SELECT
  {_key('VendorID', 'lpep_pickup_datetime')} AS tripid,
  VendorID AS vendorid, RatecodeID AS ratecodeid,
  PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
  lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, passenger_count,
  {MONEY.format(c='trip_distance')} AS trip_distance,
  trip_type,
  {', '.join(MONEY.format(c=a) + ' AS ' + a for a in _AMOUNTS)},
  coalesce(payment_type, 0) AS payment_type,
  {_payment('payment_type')} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STG_YELLOW_TRIPDATA_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY {_order(_YELLOW_ORDER)}) AS rn
  FROM yellow_trips WHERE VendorID IS NOT NULL
)
SELECT
  {_key('VendorID', 'tpep_pickup_datetime')} AS tripid,
  {STRICT_INT.format(c='VendorID')} AS vendorid,
  {STRICT_INT.format(c='RatecodeID')} AS ratecodeid,
  PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
  tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  {STRICT_INT.format(c='passenger_count')} AS passenger_count,
  {MONEY.format(c='trip_distance')} AS trip_distance,
  CAST(1 AS BIGINT) AS trip_type,
  {', '.join((('CAST(0 AS DECIMAL(38,9))') if a == 'ehail_fee' else MONEY.format(c=a)) + ' AS ' + a for a in _AMOUNTS)},
  coalesce({STRICT_INT.format(c='payment_type')}, 0) AS payment_type,
  {_payment(LENIENT_INT.format(c='payment_type'))} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STG_FHV_TRIPDATA_SQL = f"""
SELECT
  {_key('dispatching_base_num', TS_TEXT.format(c='pickup_datetime'))} AS tripid,
  dispatching_base_num,
  {LENIENT_INT.format(c='PUlocationID')} AS pickup_locationid,
  {LENIENT_INT.format(c='DOlocationID')} AS dropoff_locationid,
  {TS_TEXT.format(c='pickup_datetime')} AS pickup_datetime,
  {TS_TEXT.format(c='dropOff_datetime')} AS dropoff_datetime,
  SR_Flag AS sr_flag,
  Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
"""

LOAD_ZONE_SEED_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM zones
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zones
"""

_FACT_TRIPS_BODY = f"""
stg_green AS ({STG_GREEN_TRIPDATA_SQL}),
stg_yellow AS ({STG_YELLOW_TRIPDATA_SQL}),
dim AS ({DIM_ZONES_SQL}),
known AS (SELECT * FROM dim WHERE borough <> 'Unknown'),
trips AS (
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL BY NAME
  SELECT *, 'Yellow' AS service_type FROM stg_yellow
),
fact_trips AS (
  SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
         t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
         t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
         t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
         t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
         t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
  FROM trips t
  JOIN known p ON t.pickup_locationid = p.locationid
  JOIN known d ON t.dropoff_locationid = d.locationid
)
"""

_FACT_FHV_BODY = f"""
stg_fhv AS ({STG_FHV_TRIPDATA_SQL}),
dim_f AS ({DIM_ZONES_SQL}),
known_f AS (SELECT * FROM dim_f WHERE borough <> 'Unknown'),
fact_fhv AS (
  SELECT t.tripid, t.dispatching_base_num, 'FHV' AS service_type,
         t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
         t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
         t.pickup_datetime, t.dropoff_datetime, t.sr_flag, t.affiliated_base_number
  FROM stg_fhv t
  JOIN known_f p ON t.pickup_locationid = p.locationid
  JOIN known_f d ON t.dropoff_locationid = d.locationid
)
"""

FACT_TRIPS_SQL = f"WITH {_FACT_TRIPS_BODY} SELECT * FROM fact_trips"

FACT_FHV_SQL = f"WITH {_FACT_FHV_BODY} SELECT * FROM fact_fhv"

_MONTH = "CAST(date_trunc('month', {c}) AS TIMESTAMP)"

DM_MONTHLY_ZONE_REVENUE_SQL = f"""
WITH {_FACT_TRIPS_BODY}
SELECT pickup_zone AS revenue_zone, {_MONTH.format(c='pickup_datetime')} AS revenue_month, service_type,
  CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM fact_trips
GROUP BY 1, 2, 3
"""

DM_MONTHLY_ZONE_RIDES_SQL = f"""
WITH {_FACT_TRIPS_BODY}, {_FACT_FHV_BODY},
rides AS (
  SELECT service_type, pickup_borough, pickup_zone, pickup_datetime, tripid FROM fact_trips
  UNION ALL
  SELECT service_type, pickup_borough, pickup_zone, pickup_datetime, tripid FROM fact_fhv
)
SELECT service_type, pickup_borough, pickup_zone, {_MONTH.format(c='pickup_datetime')} AS ride_month,
       count(tripid) AS trips
FROM rides
GROUP BY 1, 2, 3, 4
"""
