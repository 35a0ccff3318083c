"""Data-quality jobs over the raw feeds and the warehouse models.

``warehouse_data_tests`` runs the twelve declared tests of the staging
models and the revenue mart.  For a staging model all five tests share one
shuffle: rows are flagged against a broadcast copy of the zone ids, then
grouped by ``tripid`` once, which yields uniqueness, NULL keys, orphan
pickup and dropoff ids and unaccepted payment codes together.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import parse_timestamp
from fareline.functions.times import duration_micros
from fareline.operators.quality import DataTestFailure, check_zero_or_null, missing_flag
from fareline.plans import warehouse as wh
from fareline.sources.files import read_table
from fareline.storage import Warehouse

log = logging.getLogger(__name__)

# Payment codes a staged trip may carry.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]

WARN = "warn"
ERROR = "error"

# The declared tests: (model, test, column, severity).
DATA_TESTS = [
    ("stg_green_tripdata", "unique", "tripid", WARN),
    ("stg_green_tripdata", "not_null", "tripid", WARN),
    ("stg_green_tripdata", "relationships", "pickup_locationid", WARN),
    ("stg_green_tripdata", "relationships", "dropoff_locationid", ERROR),
    ("stg_green_tripdata", "accepted_values", "payment_type", WARN),
    ("stg_yellow_tripdata", "unique", "tripid", WARN),
    ("stg_yellow_tripdata", "not_null", "tripid", WARN),
    ("stg_yellow_tripdata", "relationships", "pickup_locationid", WARN),
    ("stg_yellow_tripdata", "relationships", "dropoff_locationid", WARN),
    ("stg_yellow_tripdata", "accepted_values", "payment_type", WARN),
    ("stg_fhv_tripdata", "not_null", "tripid", WARN),
    ("dm_monthly_zone_revenue", "not_null", "revenue_monthly_total_amount", ERROR),
]

RESULT_SCHEMA = "model string, test string, column_name string, severity string, failures bigint, passed boolean"


def _staging_failures(model: str, stg: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """The five staging tests of ``model`` as (test, column_name, failures) rows, in one shuffle."""
    flagged = missing_flag(stg.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type"),
                           "pickup_locationid", zone_ids, "pu_orphan")
    flagged = missing_flag(flagged, "dropoff_locationid", zone_ids, "do_orphan")
    flagged = flagged.withColumn(
        "bad_payment",
        (F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES)).cast("int"),
    )
    per_key = flagged.groupBy("tripid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pu_orphan").alias("pu"),
        F.sum("do_orphan").alias("do"),
        F.sum("bad_payment").alias("pay"),
    )
    totals = per_key.agg(
        F.count_if(F.col("tripid").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("tripid").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum("pu"), F.lit(0)).alias("rel_pu"),
        F.coalesce(F.sum("do"), F.lit(0)).alias("rel_do"),
        F.coalesce(F.sum("pay"), F.lit(0)).alias("accepted"),
    )
    def row(test: str, column: str, value: str):
        return F.struct(
            F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(value).cast("bigint").alias("failures")
        )

    return totals.select(
        F.inline(
            F.array(
                row("unique", "tripid", "unique"),
                row("not_null", "tripid", "not_null"),
                row("relationships", "pickup_locationid", "rel_pu"),
                row("relationships", "dropoff_locationid", "rel_do"),
                row("accepted_values", "payment_type", "accepted"),
            )
        )
    ).withColumn("model", F.lit(model))


def _null_failures(model: str, df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit("not_null").alias("test"), F.lit(column).alias("column_name"), "failures"
    )


def data_tests(models: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Run the declared tests; one row per test with its severity, failures and whether it passed."""
    zone_ids = zones.select(F.col("LocationID").cast("bigint"))
    parts = [
        _staging_failures("stg_green_tripdata", models["stg_green_tripdata"], zone_ids),
        _staging_failures("stg_yellow_tripdata", models["stg_yellow_tripdata"], zone_ids),
        _null_failures("stg_fhv_tripdata", models["stg_fhv_tripdata"], "tripid"),
        _null_failures("dm_monthly_zone_revenue", models["dm_monthly_zone_revenue"], "revenue_monthly_total_amount"),
    ]
    failures = parts[0].select("model", "test", "column_name", "failures")
    for p in parts[1:]:
        failures = failures.unionByName(p.select("model", "test", "column_name", "failures"))
    spark = zones.sparkSession
    declared = spark.createDataFrame(DATA_TESTS, "model string, test string, column_name string, severity string")
    out = declared.join(failures, ["model", "test", "column_name"], "left")
    return out.select(
        "model",
        "test",
        "column_name",
        "severity",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def raise_on_errors(results: DataFrame) -> None:
    """Raise ``DataTestFailure`` when an error-level test failed; warn-level failures are logged."""
    rows = results.where(~F.col("passed")).collect()
    for r in rows:
        log.warning("data test %s.%s(%s) [%s] failed on %d rows", r.model, r.test, r.column_name, r.severity, r.failures)
    errors = [r for r in rows if r.severity == ERROR]
    if errors:
        raise DataTestFailure(
            "; ".join(f"{r.model}.{r.test}({r.column_name}): {r.failures}" for r in errors)
        )


def report_failures(results: DataFrame) -> bool:
    """Log failing tests by severity; True when an error-level test failed (the run is failed)."""
    failing = results.where(~F.col("passed")).collect()
    for r in failing:
        log.warning("data test %s.%s(%s) [%s]: %d failing rows", r.model, r.test, r.column_name, r.severity, r.failures)
    failed = any(r.severity == ERROR for r in failing)
    if failed:
        log.error("error-level data tests failed; the run is marked failed")
    return failed


def failed_last_run(spark: SparkSession, source_dir: str) -> bool:
    """Whether the stored results of the latest data tests hold a failure at error level."""
    results = Warehouse.for_input(spark, source_dir).table("data_test_results")
    return results.where(~F.col("passed") & (F.col("severity") == ERROR)).limit(1).count() > 0


def run_warehouse_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve declared tests over models built from the raw feeds in ``source_dir``.

    Results are stored once (table ``data_test_results``), failures are
    logged by severity, and an error-level failure marks the run failed.
    """
    st = wh.staged_feeds(spark, source_dir)
    zones = read_table(spark, source_dir, "zones")
    dim = wh.dim_zones(wh.load_zone_seed(zones))
    mart = wh.dm_monthly_zone_revenue(wh.fact_trips(st["stg_green_tripdata"], st["stg_yellow_tripdata"], dim))
    results = Warehouse.for_input(spark, source_dir).save_table(
        data_tests({**st, "dm_monthly_zone_revenue": mart}, zones), "data_test_results"
    )
    report_failures(results)
    return results


# -- quality questions over the raw feeds -------------------------------------


def zero_or_null_trip_counts(green: DataFrame) -> DataFrame:
    """Green trips with zero or missing passenger count and distance."""
    c = check_zero_or_null(green, ["passenger_count", "trip_distance"])
    return c.select(
        F.col("zero_passenger_count").cast("bigint"),
        F.col("null_passenger_count").cast("bigint"),
        F.col("zero_trip_distance").cast("bigint"),
        F.col("null_trip_distance").cast("bigint"),
    )


def run_zero_or_null_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return zero_or_null_trip_counts(read_table(spark, source_dir, "green_trips"))


def duplicate_trip_ids(fhv: DataFrame) -> DataFrame:
    """For-hire (base, pickup time) identities occurring more than once, with their row counts."""
    keyed = fhv.select("dispatching_base_num", parse_timestamp(F.col("pickup_datetime")).alias("pickup_datetime"))
    return (
        keyed.groupBy("dispatching_base_num", "pickup_datetime")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def run_duplicate_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_trip_ids(read_table(spark, source_dir, "fhv_trips"))


def orphan_zone_references(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Location ids of each feed and role that are missing from the zone table, with row counts.

    Each feed is read once: both id columns are unpivoted, counted per id
    (partial aggregation absorbs a hot zone), and only the counted ids meet
    the broadcast zone ids in an anti-join.
    """
    keys = zones.select(F.col("LocationID").cast("bigint").alias("__zid")).distinct()
    out = None
    for feed, df in feeds.items():
        long = df.select("PULocationID", "DOLocationID").unpivot(
            [], ["PULocationID", "DOLocationID"], "column_name", "location_id"
        )
        counted = (
            long.where(F.col("location_id").isNotNull())
            .groupBy("column_name", "location_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        orphans = counted.join(keys, counted["location_id"] == keys["__zid"], "left_anti").select(
            F.lit(feed).alias("feed"), "column_name", F.col("location_id").cast("bigint"), "rows"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def run_orphan_zone_references(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = {
        "green": read_table(spark, source_dir, "green_trips"),
        "yellow": read_table(spark, source_dir, "yellow_trips"),
    }
    return orphan_zone_references(feeds, read_table(spark, source_dir, "zones"))


def unaccepted_payment_types(models: dict[str, DataFrame]) -> DataFrame:
    """Staged trips per model and payment type outside the accepted codes."""
    out = None
    for model, df in models.items():
        bad = (
            df.where(~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES))
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), "payment_type", "rows")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def run_unaccepted_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    st = wh.staged_feeds(spark, source_dir)
    return unaccepted_payment_types({k: st[k] for k in ("stg_green_tripdata", "stg_yellow_tripdata")})


def trip_duration_faults(feeds: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per feed: rows, and trips whose dropoff is before pickup, equal to it, or more than a day later.

    ``feeds`` maps a feed name to (trips, pickup column, dropoff column).  One
    pass per feed; durations are zone-free wall-clock differences.
    """
    day = 24 * 3600 * 1_000_000
    out = None
    for feed, (df, pickup, dropoff) in feeds.items():
        d = duration_micros(F.col(pickup), F.col(dropoff))
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(d < 0).alias("negative_duration"),
            F.count_if(d == 0).alias("zero_duration"),
            F.count_if(d > day).alias("over_one_day"),
        ).select(F.lit(feed).alias("feed"), "rows", "negative_duration", "zero_duration", "over_one_day")
        out = counts if out is None else out.unionByName(counts)
    return out


def fhv_base_trip_counts(fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base, with base codes upper-cased and trimmed.

    ``spellings`` counts the distinct raw forms seen for the base (lower
    case, trailing spaces), so codes written inconsistently show up.  The
    count is aggregated partially on every map task, so a base holding a
    large share of the trips costs no more than any other.
    """
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    return fhv.groupBy(base.alias("base")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("dispatching_base_num").alias("spellings"),
    )


def run_fhv_base_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per normalized dispatching base of the for-hire feed."""
    return fhv_base_trip_counts(read_table(spark, source_dir, "fhv_trips"))


def run_trip_duration_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration faults of the green, yellow and for-hire feeds."""
    for_hire = read_table(spark, source_dir, "fhv_trips").select(
        parse_timestamp("pickup_datetime").alias("pickup"), parse_timestamp("dropOff_datetime").alias("dropoff")
    )
    return trip_duration_faults(
        {
            "fhv": (for_hire, "pickup", "dropoff"),
            "green": (read_table(spark, source_dir, "green_trips"), "lpep_pickup_datetime", "lpep_dropoff_datetime"),
            "yellow": (read_table(spark, source_dir, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        }
    )


__all__ = [
    "DATA_TESTS",
    "DataTestFailure",
    "data_tests",
    "raise_on_errors",
]
