"""The demand forecast beats repeating last week, and learns from the past alone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from fareline.plans import demand
from fareline.sources.files import read_table
from tests.compare import assert_same_rows, duck_rows

ACTUAL_SQL = """
WITH picked AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM yellow_trips
  UNION ALL SELECT PULocationID, date_trunc('hour', lpep_pickup_datetime) FROM green_trips
), hours AS (
  SELECT LocationID AS location_id, unnest(generate_series(TIMESTAMP '2021-03-25', TIMESTAMP '2021-03-31 23:00', INTERVAL 1 HOUR)) AS hour_start
  FROM zones WHERE Borough <> 'Unknown'
)
SELECT location_id, hour_start, count(picked.location_id) FROM hours LEFT JOIN picked USING (location_id, hour_start) GROUP BY 1, 2
"""


def test_forecast_beats_last_week(spark, medium):
    got = demand.run_forecast_zone_demand(spark, medium).collect()
    assert_same_rows([r[:3] for r in got], duck_rows(medium, ACTUAL_SQL)[1])
    expected, actual = sum(r.expected_trips for r in got), sum(r.actual_trips for r in got)
    assert abs(expected - actual) <= 0.25 * actual and min(r.expected_trips for r in got) >= 0
    pickups = demand.hourly_pickups(read_table(spark, medium, "green_trips"), read_table(spark, medium, "yellow_trips"))
    forecast = spark.createDataFrame(got).select("location_id", F.to_date("hour_start").alias("day"), F.hour("hour_start").alias("hour"), "expected_trips")
    errors = demand.forecast_errors(forecast, pickups).first()
    assert errors.forecast_error <= 0.75 * errors.naive_error


def test_steady_demand_is_expected_again_whatever_follows(spark):
    # Made-up pickups: zone 1 has six trips each Monday at 8, zone 2 none, and zone 9 is unknown.
    first = date(2021, 3, 3)
    mondays = [(1, date(2021, 3, 1) - timedelta(weeks=w), 8, 6) for w in range(3)]
    schema = "location_id bigint, day date, hour int, trips bigint"
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (9, "Unknown")], "LocationID bigint, Borough string")
    for later in ([], [(2, first, 8, 1000), (9, date(2021, 3, 1), 8, 50)]):
        model = demand.fit_demand(spark.createDataFrame(mondays + later, schema), zones, first)
        week = demand.forecast_week(model, first).collect()
        assert len(week) == 2 * 168 and {r.day for r in week} == {first + timedelta(days=i) for i in range(7)}
        busy = {(r.location_id, r.day, r.hour): round(r.expected_trips, 9) for r in week if r.expected_trips}
        assert busy == {(1, date(2021, 3, 8), 8): 6.0}
    nothing = demand.fit_demand(spark.createDataFrame([], schema), zones, first)
    assert nothing.agg(F.sum("expected_trips")).first()[0] == 0 and nothing.count() == 2 * 168
