"""Data-quality jobs against DuckDB statements, and the build with its tests."""

from __future__ import annotations

import pytest

from fareline.operators import quality as q
from fareline.plans import build, quality
from fareline.plans import quality_sql as ref
from tests.compare import assert_same_rows, duck_rows

CHECKS = {
    "zero_or_null_trip_counts": (quality.run_zero_or_null_trip_counts, ref.ZERO_OR_NULL_TRIP_COUNTS_SQL),
    "duplicate_trip_ids": (quality.run_duplicate_trip_ids, ref.DUPLICATE_TRIP_IDS_SQL),
    "orphan_zone_references": (quality.run_orphan_zone_references, ref.ORPHAN_ZONE_REFERENCES_SQL),
    "unaccepted_payment_types": (quality.run_unaccepted_payment_types, ref.UNACCEPTED_PAYMENT_TYPES_SQL),
    "warehouse_data_tests": (quality.run_warehouse_data_tests, ref.WAREHOUSE_DATA_TESTS_SQL),
    "build_warehouse": (build.run_build_warehouse, ref.BUILD_WAREHOUSE_SQL),
    "trip_duration_faults": (quality.run_trip_duration_faults, ref.TRIP_DURATION_FAULTS_SQL),
    "fhv_base_trip_counts": (quality.run_fhv_base_trip_counts, ref.FHV_BASE_TRIP_COUNTS_SQL),
}


@pytest.mark.parametrize("name", list(CHECKS))
def test_check_matches_duckdb(spark, small, name):
    job, sql = CHECKS[name]
    got = job(spark, small)
    cols, rows = duck_rows(small, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), rows)


@pytest.mark.parametrize("name", list(CHECKS))
def test_check_on_odd_rows(spark, odd, name):
    job, sql = CHECKS[name]
    _, rows = duck_rows(odd, sql)
    assert_same_rows(job(spark, odd).collect(), rows)


def test_suite_reports_every_test(spark, medium):
    res = quality.run_warehouse_data_tests(spark, medium)
    rows = res.collect()
    assert len(rows) == 12
    assert all(r.passed == (r.failures == 0) for r in rows)
    # Missing payment codes default to 0, which is not an accepted code.
    assert any(r.test == "accepted_values" and not r.passed for r in rows)
    if any(r.severity == "error" and not r.passed for r in rows):
        with pytest.raises(q.DataTestFailure):
            quality.raise_on_errors(res)
    else:
        quality.raise_on_errors(res)


def test_build_is_repeatable(spark, small):
    first = build.build_warehouse(spark, small)
    n_revenue, n_rides = first.revenue.count(), first.rides.count()
    second = build.build_warehouse(spark, small)
    # Plain Parquet tables are replaced in place, so frames read before the rerun are re-read.
    assert spark.table("trips_dw.dm_monthly_zone_revenue").count() == n_revenue
    assert spark.table("trips_dw.dm_monthly_zone_rides").count() == n_rides
    assert second.failed == first.failed


def test_small_literal_checks(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 2.0), (None, float("nan")), (2, -1.0)], "p bigint, d double")
    r = q.check_zero_or_null(df, ["p", "d"]).first()
    assert (r.zero_p, r.null_p, r.zero_d, r.null_d) == (1, 1, 1, 1)
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    kids = spark.createDataFrame([(1,), (3,), (None,)], "k bigint")
    assert [r.k for r in q.check_relationships(kids, "k", parent, "id").collect()] == [3]
    assert [r.k for r in q.check_accepted_values(kids, "k", [1, 2]).collect()] == [3]
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "t string")
    assert [(r.t, r.rows) for r in q.check_unique(dup, "t").collect()] == [("a", 2)]
