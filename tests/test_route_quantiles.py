"""Trip time quantiles: exact for quiet routes, and within the stated bound for busy ones."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from fareline.plans import route_quantiles as rq
from fareline.storage import fresh_dir
from tests.compare import duck_rows

TRIPS = "PULocationID bigint, DOLocationID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
TIMES_SQL = """
SELECT p.Zone, d.Zone, tpep_dropoff_datetime - tpep_pickup_datetime
FROM yellow_trips JOIN zones p ON PULocationID = p.LocationID JOIN zones d ON DOLocationID = d.LocationID
"""


def _check(rows, times: dict[tuple, list[timedelta]]) -> None:
    assert {(r.pickup_zone, r.dropoff_zone): r.number_trips for r in rows} == {route: len(found) for route, found in times.items()}
    for r in rows:
        found = sorted(times[r.pickup_zone, r.dropoff_zone])
        for name, percent in rq.PERCENTS.items():
            place, low, high = len(found) * percent // 100, bisect_left(found, r[name]), bisect_right(found, r[name]) - 1
            assert low <= high, "the time must occur"
            assert max(low - place, place - high, 0) * 100 <= len(found)


@pytest.mark.parametrize("feeds", ["small", "odd"])
def test_every_route_of_the_feed_keeps_the_bound(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    times = defaultdict(list)
    for pickup, dropoff, took in duck_rows(folder, TIMES_SQL)[1]:
        times[pickup, dropoff].append(took)
    _check(rq.run_route_time_quantiles(spark, folder).collect(), times)


def test_busy_routes_over_ranges_and_reloaded_days(spark):
    pick, rows = random.Random(5), []
    for day in range(1, 6):
        for i in range(3000 if day == 2 else 150 * day):
            start = datetime(2021, 3, day) + timedelta(seconds=pick.randrange(86_000))
            # Ids 1 and 3 share a name; many trips take the same time, and some end before they start.
            rows.append((pick.choice([1, 1, 3]), 2, start, start + timedelta(seconds=pick.choice([600, pick.randrange(-50, 9000)]))))
    zones = spark.createDataFrame([(1, "north"), (2, "south"), (3, "north")], "LocationID bigint, Zone string")
    root = fresh_dir(spark, "summaries")
    trips = spark.createDataFrame([*rows, (9, 2, *rows[0][2:]), (1, 2, None, None)], TRIPS)
    rq.store_summaries(trips, root)
    rq.store_summaries(trips.where("day(tpep_pickup_datetime) = 2"), root)
    for first, last in ((None, None), (date(2021, 3, 2), date(2021, 3, 2)), (date(2021, 3, 3), None)):
        within = [end - start for _, _, start, end in rows if (first or date.min) <= start.date() <= (last or date.max)]
        _check(rq.route_time_quantiles(rq.stored_summaries(spark, root, first, last), zones).collect(), {("north", "south"): within})
    summaries = rq.stored_summaries(spark, root)
    assert summaries.where("pickup_date = '2021-03-02'").count() < 2500
    assert rq.route_time_quantiles(summaries.limit(0), zones).count() == 0
