"""Analytical questions against DuckDB statements, and the edge cases of each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.plans import analytics as a
from fareline.plans import analytics_sql as ref
from fareline.operators.medians import approx_upper_medians, impute_median, upper_medians
from tests.compare import assert_same_rows, duck_rows

QUESTIONS = {
    "trip_row_count": (a.run_trip_row_count, ref.TRIP_ROW_COUNT_SQL),
    "distinct_pickup_location_count": (a.run_distinct_pickup_location_count, ref.DISTINCT_PICKUP_LOCATION_COUNT_SQL),
    "distinct_vendor_ids": (a.run_distinct_vendor_ids, ref.DISTINCT_VENDOR_IDS_SQL),
    "pickup_dropoff_range": (a.run_pickup_dropoff_range, ref.PICKUP_DROPOFF_RANGE_SQL),
    "snake_case_column_names": (a.run_snake_case_column_names, ref.SNAKE_CASE_COLUMN_NAMES_SQL),
    "route_time_stats": (a.run_route_time_stats, ref.ROUTE_TIME_STATS_SQL),
    "slowest_route": (a.run_slowest_route, ref.SLOWEST_ROUTE_SQL),
    "slowest_route_trip_count": (a.run_slowest_route_trip_count, ref.SLOWEST_ROUTE_TRIP_COUNT_SQL),
    "trips_within_day": (a.run_trips_within_day, ref.TRIPS_WITHIN_DAY_SQL),
    "longest_distance_days": (a.run_longest_distance_days, ref.LONGEST_DISTANCE_DAYS_SQL),
    "longest_distance_day": (a.run_longest_distance_day, ref.LONGEST_DISTANCE_DAY_SQL),
    "boroughs_over_revenue": (a.run_boroughs_over_revenue, ref.BOROUGHS_OVER_REVENUE_SQL),
    "largest_tip_dropoff": (a.run_largest_tip_dropoff, ref.LARGEST_TIP_DROPOFF_SQL),
    "zero_fare_count": (a.run_zero_fare_count, ref.ZERO_FARE_COUNT_SQL),
    "fhv_pickups_on_day": (a.run_fhv_pickups_on_day, ref.FHV_PICKUPS_ON_DAY_SQL),
    "longest_fhv_trip_hours": (a.run_longest_fhv_trip_hours, ref.LONGEST_FHV_TRIP_HOURS_SQL),
    "least_frequent_pickup_zone": (a.run_least_frequent_pickup_zone, ref.LEAST_FREQUENT_PICKUP_ZONE_SQL),
    "busiest_recent_zones": (a.run_busiest_recent_zones, ref.BUSIEST_RECENT_ZONES_SQL),
}


@pytest.mark.parametrize("name", list(QUESTIONS))
def test_question_matches_duckdb(spark, medium, name):
    job, sql = QUESTIONS[name]
    got = job(spark, medium)
    cols, rows = duck_rows(medium, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), rows)


@pytest.mark.parametrize("name", list(QUESTIONS))
def test_question_on_odd_rows(spark, odd, name):
    job, sql = QUESTIONS[name]
    _, rows = duck_rows(odd, sql)
    assert_same_rows(job(spark, odd).collect(), rows)


def test_boroughs_over_revenue_with_low_threshold(spark, medium):
    sql = ref.BOROUGHS_OVER_REVENUE_SQL.replace("> 50000", "> 100")
    _, rows = duck_rows(medium, sql)
    got = a.run_boroughs_over_revenue(spark, medium, above=100.0).collect()
    assert rows, "the lowered threshold should keep some boroughs"
    assert [r[0] for r in got] == [r[0] for r in rows]


def test_approx_distinct_within_five_percent(spark, medium):
    exact = a.run_distinct_pickup_location_count(spark, medium).first()[0]
    approx = a.run_approx_distinct_pickup_locations(spark, medium).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_midnight_trip_counts_for_pickup_day_only(spark):
    # One made-up for-hire trip from 23:50 to 00:10.
    fhv = spark.createDataFrame(
        [("B00001", "2021-01-15 23:50:00", "2021-01-16 00:10:00")],
        "dispatching_base_num string, pickup_datetime string, dropOff_datetime string",
    )
    assert a.fhv_pickups_on_day(fhv, "2021-01-15").first().trips == 1
    green = fhv.select(
        F.col("pickup_datetime").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
    )
    assert a.trips_within_day(green, "2021-01-15").first().trips == 0


def test_trailing_window_includes_both_ends(spark):
    rows = [("2021-01-02 17:00:00",), ("2021-01-02 00:00:00",), ("2021-01-01 23:59:59",)]
    df = spark.createDataFrame(rows, "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    from fareline.operators.cleaning import filter_trailing

    kept = sorted(str(r.t) for r in filter_trailing(df, "t", 17).collect())
    assert kept == ["2021-01-02 00:00:00", "2021-01-02 17:00:00"]


def _brute_upper_median(values):
    v = sorted(x for x in values if x is not None and x == x)
    return v[len(v) // 2] if v else None


def test_exact_upper_median_small_cases(spark):
    df = spark.createDataFrame(
        [(1.0, 5, None), (2.0, 5, None), (3.0, 1, None), (4.0, 5, None), (None, None, None), (float("nan"), 2, None)],
        "a double, b bigint, c double",
    )
    got = {r.column_name: r.median for r in upper_medians(df, ["a", "b", "c"]).collect()}
    assert got == {"a": 3.0, "b": 5.0, "c": None}


def test_exact_upper_median_matches_brute_force(spark, medium):
    man = spark.read.parquet(f"{medium}/passenger_manifest.parquet")
    got = {r.column_name: r.median for r in upper_medians(man, a.MANIFEST_NUMERIC).collect()}
    pdf = man.select(*a.MANIFEST_NUMERIC).toPandas()
    for c in a.MANIFEST_NUMERIC:
        assert got[c] == _brute_upper_median([None if x != x else float(x) for x in pdf[c].tolist()]), c


def test_approx_upper_median_rank_within_tolerance(spark, medium):
    man = spark.read.parquet(f"{medium}/passenger_manifest.parquet")
    got = {r.column_name: r.median for r in approx_upper_medians(man, a.MANIFEST_NUMERIC).collect()}
    pdf = man.select(*a.MANIFEST_NUMERIC).toPandas()
    for c in a.MANIFEST_NUMERIC:
        v = sorted(float(x) for x in pdf[c].tolist() if x == x)
        n = len(v)
        ranks = [i for i, x in enumerate(v) if x == got[c]]
        assert ranks and min(abs(i - n // 2) for i in ranks) <= 0.01 * n, c


def test_impute_fills_only_gaps(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, None), (3.0, 3), (4.0, 4), (None, 5)], "x double, y bigint")
    out = impute_median(df, ["x", "y"]).collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, 4.0, 3.0]
    assert [r.y for r in out] == [1, 4, 3, 4, 5]


def test_footer_count_reads_no_rows(spark, medium):
    from fareline.operators.aggregates import count_rows_from_footers, parquet_footer_aggregates

    path = f"{medium}/yellow_trips.parquet"
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    with parquet_footer_aggregates(spark):
        plan = spark.read.parquet(path).agg(F.count(F.lit(1)))._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [COUNT(*)]" in plan
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before
    assert count_rows_from_footers(spark, path) == spark.read.parquet(path).count()


def test_exact_median_refines_large_ranges(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.uniform(-1000, 1000) for _ in range(20000)] + [5.0] * 7000 + [None] * 50
    df = spark.createDataFrame([(v, int(v) if v is not None else None) for v in values], "a double, b bigint")
    # A tiny final range forces several narrowing rounds.
    got = {r.column_name: r.median for r in upper_medians(df, ["a", "b"], final_rows=50).collect()}
    assert got["a"] == _brute_upper_median(values)
    assert got["b"] == _brute_upper_median([None if v is None else float(int(v)) for v in values])
    spread = [rnd.uniform(0, 1) for _ in range(30001)]
    only = spark.createDataFrame([(v,) for v in spread], "c double")
    assert upper_medians(only, ["c"], final_rows=20).first().median == _brute_upper_median(spread)
