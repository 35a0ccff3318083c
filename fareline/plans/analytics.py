"""Questions about trips, zones, routes and trip times.

Each ``run_*`` job reads the feeds it needs from a feed folder and returns a
small answer table.  Filters are written on raw columns against zoneless
literals so they reach the Parquet scan; lookups of zone names happen after
aggregating by zone id, on a broadcast copy of the zone table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import nan_to_null, parse_timestamp
from fareline.functions.names import snake_case
from fareline.functions.times import duration_seconds
from fareline.operators import aggregates as agg
from fareline.operators.cleaning import filter_trailing, filter_trip_within
from fareline.operators.joins import join_zone
from fareline.operators.medians import approx_upper_medians
from fareline.operators.selection import bottom_k, top_k
from fareline.sources.files import read_table, table_path

# Default parameters of the questions.
DEFAULT_DAY = "2021-01-15"
DEFAULT_REVENUE_THRESHOLD = 50000.0
DEFAULT_TIP_MONTH = "2021-02"
DEFAULT_TIP_ZONE_ID = 161
DEFAULT_RECENT_HOURS = 17
DEFAULT_TOP_ZONES = 3

# The six numeric columns of the passenger manifest used for imputation.
MANIFEST_NUMERIC = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]


def _next_day(day: str) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()


def _month_bounds(month: str) -> tuple[str, str]:
    y, m = (int(x) for x in month.split("-")[:2])
    start = _dt.date(y, m, 1)
    end = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return start.isoformat(), end.isoformat()


# -- simple profiles ---------------------------------------------------------


def run_trip_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the largest trip table, repeats included, answered from the Parquet footers."""
    n = agg.count_rows_from_footers(spark, table_path(source_dir, "yellow_trips"))
    return spark.createDataFrame([(n,)], "rows bigint")


def run_distinct_pickup_location_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct pickup location ids of yellow trips."""
    return agg.count_distinct(read_table(spark, source_dir, "yellow_trips"), "PULocationID", "pickup_locations")


def run_approx_distinct_pickup_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass estimate of the number of distinct yellow pickup location ids."""
    return agg.approx_count_distinct(read_table(spark, source_dir, "yellow_trips"), "PULocationID", "approx_pickup_locations")


def run_distinct_vendor_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct vendor ids of green trips."""
    return agg.distinct_values(read_table(spark, source_dir, "green_trips"), "VendorID")


def run_pickup_dropoff_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest green pickup and dropoff times."""
    g = read_table(spark, source_dir, "green_trips")
    return agg.column_min_max(g, {"lpep_pickup_datetime": "pickup", "lpep_dropoff_datetime": "dropoff"}).select(
        "min_pickup", "max_pickup", "min_dropoff", "max_dropoff"
    )


def snake_case_names(df: DataFrame) -> DataFrame:
    """Each column name of ``df`` with its snake-case form and whether it changes."""
    rows = [(i + 1, c, snake_case(c), snake_case(c) != c) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "position int, original string, renamed string, changed boolean")


def run_snake_case_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snake-case renaming of the green trip columns."""
    return snake_case_names(read_table(spark, source_dir, "green_trips"))


def run_approx_manifest_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate upper medians of the manifest's numeric columns."""
    return approx_upper_medians(read_table(spark, source_dir, "passenger_manifest"), MANIFEST_NUMERIC)


# -- green trip questions ----------------------------------------------------


def trips_within_day(trips: DataFrame, day: str, pickup: str = "lpep_pickup_datetime", dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """Trips starting on or after ``day`` and finishing before the next day."""
    return agg.count_rows(filter_trip_within(trips, pickup, dropoff, day, _next_day(day)), "trips")


def run_trips_within_day(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return trips_within_day(read_table(spark, source_dir, "green_trips"), day)


def longest_distance_days(trips: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup dates of every trip tied at the longest distance (NULL and NaN ignored).

    One pass: the longest distance per pickup date, then the dates whose
    longest equals the overall longest, taken from that small per-date
    result (Spark reuses its exchange, so trips are read once).
    """
    per_day = trips.groupBy(F.to_date(pickup).alias("pickup_date")).agg(
        F.max(nan_to_null("trip_distance")).alias("longest")
    )
    overall = per_day.agg(F.max("longest")).scalar()
    return per_day.where(F.col("longest") == overall).select("pickup_date")


def run_longest_distance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_distance_days(read_table(spark, source_dir, "green_trips"))


def longest_distance_day(trips: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup date of one trip with the longest distance."""
    d = nan_to_null("trip_distance")
    valid = trips.select(d.alias("trip_distance"), F.to_date(pickup).alias("pickup_date")).where(
        F.col("trip_distance").isNotNull()
    )
    return top_k(valid, "trip_distance", 1, ["pickup_date"]).select("pickup_date")


def run_longest_distance_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_distance_day(read_table(spark, source_dir, "green_trips"))


def boroughs_over_revenue(trips: DataFrame, zones: DataFrame, day: str, above: float) -> DataFrame:
    """Known pickup boroughs whose total amount over trips within ``day`` exceeds ``above``, largest first.

    An amount that is NaN could not be read and counts as missing.
    """
    within = filter_trip_within(trips, "lpep_pickup_datetime", "lpep_dropoff_datetime", day, _next_day(day))
    by_id = within.groupBy("PULocationID").agg(F.sum(nan_to_null("total_amount")).alias("s"))
    named = join_zone(by_id, zones, "PULocationID", {"Borough": "borough"}).where(F.col("borough") != "Unknown")
    out = named.groupBy("borough").agg(F.sum("s").alias("sum_total_amount"))
    return out.where(F.col("sum_total_amount") > F.lit(above)).orderBy(F.desc("sum_total_amount"), "borough")


def run_boroughs_over_revenue(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY, above: float = DEFAULT_REVENUE_THRESHOLD
) -> DataFrame:
    return boroughs_over_revenue(read_table(spark, source_dir, "green_trips"), read_table(spark, source_dir, "zones"), day, above)


def largest_tip_dropoff(trips: DataFrame, zones: DataFrame, month: str, zone_name=None, zone_id: int = DEFAULT_TIP_ZONE_ID) -> DataFrame:
    """Dropoff zone that received the largest single tip from pickup zone ``zone_name`` in ``month``.

    Without a name, the zone name of ``zone_id`` is used.  Every id bearing the
    name counts as that pickup zone; a dropoff id missing from the zone table
    gives a NULL zone, which can win.
    """
    start, end = _month_bounds(month)
    name = F.lit(zone_name) if zone_name is not None else zones.where(F.col("LocationID") == zone_id).select("Zone").scalar()
    pickup_ids = zones.where(F.col("Zone") == name).select(F.col("LocationID").alias("__pu"))
    within = filter_trip_within(trips, "lpep_pickup_datetime", "lpep_dropoff_datetime", start, end)
    from_zone = within.join(pickup_ids, within["PULocationID"] == pickup_ids["__pu"], "left_semi")
    by_id = from_zone.groupBy("DOLocationID").agg(F.max(nan_to_null("tip_amount")).alias("tip"))
    named = join_zone(by_id, zones, "DOLocationID", {"Zone": "dropoff_zone"}, how="left")
    by_name = named.groupBy("dropoff_zone").agg(F.max("tip").alias("largest_tip_amount"))
    return top_k(by_name, "largest_tip_amount", 1, ["dropoff_zone"])


def run_largest_tip_dropoff(spark: SparkSession, source_dir: str, month: str = DEFAULT_TIP_MONTH, zone_name: str | None = None) -> DataFrame:
    return largest_tip_dropoff(read_table(spark, source_dir, "green_trips"), read_table(spark, source_dir, "zones"), month, zone_name)


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero; NULL fares do not count."""
    return agg.count_rows(trips.where(F.col("fare_amount") == 0), "trips")


def run_zero_fare_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return zero_fare_count(read_table(spark, source_dir, "green_trips"))


# -- for-hire questions ------------------------------------------------------


def fhv_pickups_on_day(fhv: DataFrame, day: str) -> DataFrame:
    """For-hire trips picked up on ``day``, however late they end.

    The text prefix test reaches the Parquet scan; the parsed date keeps the
    count exact for malformed text.
    """
    text = F.col("pickup_datetime")
    on_day = text.startswith(day) & (F.to_date(parse_timestamp(text)) == F.lit(day).cast("date"))
    return agg.count_rows(fhv.where(on_day), "trips")


def run_fhv_pickups_on_day(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return fhv_pickups_on_day(read_table(spark, source_dir, "fhv_trips"), day)


def longest_fhv_trip_hours(fhv: DataFrame) -> DataFrame:
    """Largest whole-second trip duration in hours, outliers included."""
    secs = duration_seconds(parse_timestamp(F.col("pickup_datetime")), parse_timestamp(F.col("dropOff_datetime")))
    return fhv.agg((F.max(secs) / F.lit(3600.0)).alias("longest_trip_in_hours"))


def run_longest_fhv_trip_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_fhv_trip_hours(read_table(spark, source_dir, "fhv_trips"))


def least_frequent_pickup_zone(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone name with the fewest for-hire pickups among zones that have any.

    A trip matches a zone when its pickup id text equals the zone id's decimal
    text exactly.  Trips are counted per id text before the lookup.
    """
    by_text = fhv.groupBy("PUlocationID").agg(F.count(F.lit(1)).alias("n"))
    lookup = zones.select(F.col("LocationID").cast("string").alias("__id_text"), "Zone")
    named = by_text.join(lookup, by_text["PUlocationID"] == lookup["__id_text"])
    per_zone = named.groupBy("Zone").agg(F.sum("n").cast("bigint").alias("pickup_count"))
    return bottom_k(per_zone, "pickup_count", 1, ["Zone"])


def run_least_frequent_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return least_frequent_pickup_zone(read_table(spark, source_dir, "fhv_trips"), read_table(spark, source_dir, "zones"))


# -- route questions ---------------------------------------------------------


def run_route_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip count and mean, least and greatest trip time per pair of zone names, in batch."""
    return agg.route_time_stats(read_table(spark, source_dir, "yellow_trips"), read_table(spark, source_dir, "zones"))


def slowest_route(route_stats: DataFrame) -> DataFrame:
    """The zone pair with the highest mean trip time."""
    return top_k(route_stats, "avg_trip_time", 1, ["pickup_zone", "dropoff_zone"]).select(
        "pickup_zone", "dropoff_zone", "avg_trip_time"
    )


def slowest_route_trip_count(route_stats: DataFrame) -> DataFrame:
    """Trip count of the zone pair with the highest mean trip time."""
    return top_k(route_stats, "avg_trip_time", 1, ["pickup_zone", "dropoff_zone"]).select("number_trips")


def run_slowest_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return slowest_route(run_route_time_stats(spark, source_dir))


def run_slowest_route_trip_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return slowest_route_trip_count(run_route_time_stats(spark, source_dir))


def busiest_recent_zones(trips: DataFrame, zones: DataFrame, hours: int, k: int) -> DataFrame:
    """Top ``k`` pickup zone names by trips in the ``hours`` up to the latest pickup."""
    recent = filter_trailing(trips, "tpep_pickup_datetime", hours)
    by_id = recent.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    named = join_zone(by_id, zones, "PULocationID", {"Zone": "pickup_zone"})
    per_zone = named.groupBy("pickup_zone").agg(F.sum("n").cast("bigint").alias("number_trips"))
    return top_k(per_zone, "number_trips", k, ["pickup_zone"])


def run_busiest_recent_zones(
    spark: SparkSession, source_dir: str, hours: int = DEFAULT_RECENT_HOURS, k: int = DEFAULT_TOP_ZONES
) -> DataFrame:
    return busiest_recent_zones(read_table(spark, source_dir, "yellow_trips"), read_table(spark, source_dir, "zones"), hours, k)
