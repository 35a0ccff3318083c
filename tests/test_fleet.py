"""Fleet questions against DuckDB statements and small hand-built days."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from fareline.plans import fleet
from fareline.plans import fleet_sql as ref
from tests.compare import assert_same_rows, duck_rows

JOBS = {
    "peak_taxis_under_way": (fleet.run_peak_taxis_under_way, ref.PEAK_TAXIS_UNDER_WAY_SQL),
    "last_dropoff_before_pickup": (fleet.run_last_dropoff_before_pickup, ref.LAST_DROPOFF_BEFORE_PICKUP_SQL),
    "shareable_trips": (fleet.run_shareable_trips, ref.SHAREABLE_TRIPS_SQL),
}


@pytest.mark.parametrize("name", list(JOBS))
@pytest.mark.parametrize("feeds", ["small", "odd"])
def test_job_matches_duckdb(spark, request, feeds, name):
    folder = request.getfixturevalue(feeds)
    job, sql = JOBS[name]
    got = job(spark, folder)
    cols, rows = duck_rows(folder, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), rows)


def _at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2021, 3, day, hour, minute)


def test_peaks_of_long_and_touching_trips(spark):
    # Made-up trips: one over four days, two that touch, one that ends before it starts.
    rows = [("Green", _at(1, 22), _at(4, 0)), ("Green", _at(2, 8), _at(2, 9)), ("Green", _at(2, 9), _at(2, 10)), ("Green", _at(6, 9), _at(6, 8))]
    trips = spark.createDataFrame(rows, "service_type string, pickup timestamp_ntz, dropoff timestamp_ntz")
    got = {r.trip_date: (r.peak_trips, r.peak_at) for r in fleet.peak_taxis_under_way(trips).collect()}
    assert got == {date(2021, 3, 1): (1, _at(1, 22)), date(2021, 3, 2): (2, _at(2, 8)), date(2021, 3, 3): (1, _at(3, 0))}
    assert fleet.peak_taxis_under_way(trips.limit(0)).count() == 0


def test_free_taxis_are_remembered_over_days(spark):
    schema = "PULocationID bigint, DOLocationID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    rows = [(1, 2, _at(1, 8), _at(1, 9)), (2, 3, _at(1, 9), _at(1, 9)), (2, 1, _at(4, 9, 30), _at(4, 10)), (3, 1, _at(5, 0), _at(5, 1))]
    got = fleet.last_dropoff_before_pickup(spark.createDataFrame([*rows, rows[2]], schema)).collect()
    waits = sorted((r.pickup_datetime, r.pickup_locationid, r.free_for) for r in got)
    assert waits == [
        (_at(1, 8), 1, None), (_at(1, 9), 2, timedelta(0)), (_at(4, 9, 30), 2, timedelta(days=3, minutes=30)),
        (_at(4, 9, 30), 2, timedelta(days=3, minutes=30)), (_at(5, 0), 3, None),
    ]
