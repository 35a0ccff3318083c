"""Typical and slow trip times per route for any range of days, from daily summaries that are stored once.

A summary holds some of a day's trip times on a route in ascending order.  Each
stands for the trips since the one before it, at most one more than a hundredth
of the day's trips, so routes with fewer than 100 trips keep every time.
Summaries of several days are merged by putting their times together, which
adds no error: a quantile's place in the order is off by a hundredth of all
trips at most, however many days are merged.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.times import duration_micros, micros_to_interval
from fareline.operators.joins import join_both_zones
from fareline.sources.files import read_table
from fareline.storage import fresh_dir

ROUTE = ["PULocationID", "DOLocationID"]
#: Percentages of trips that took at most the reported time, by the name of the result.
PERCENTS = {"median_trip_time": 50, "p90_trip_time": 90, "p99_trip_time": 99}
_PARTS = 16


def daily_summaries(trips: DataFrame) -> DataFrame:
    """``pickup_date``, the two location ids, ``trip_time`` in microseconds, and the number of ``trips`` it stands for.

    Trips without pickup or dropoff time are left out.  Equal times are counted
    before the shuffle, and a route's day is summarised in parts, each on its
    own, so a busy route is spread over tasks.
    """
    timed = trips.select(
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        *ROUTE,
        duration_micros(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).alias("trip_time"),
    )
    part = F.pmod(F.xxhash64("trip_time"), F.lit(_PARTS)).alias("part")
    counted = timed.where("trip_time is not null").groupBy("pickup_date", *ROUTE, part, "trip_time").agg(F.count("*").alias("trips"))
    group = Window.partitionBy("pickup_date", *ROUTE, "part")
    ordered = group.orderBy("trip_time")
    placed = counted.withColumns({"upto": F.sum("trips").over(ordered), "in_part": F.sum("trips").over(group)})
    # A time is kept when a multiple of the allowed step lies among its own trips.
    step = "(1 + in_part div 100)"
    kept = placed.where(f"upto = in_part or upto div {step} > (upto - trips) div {step}")
    since = F.col("upto") - F.coalesce(F.lag("upto").over(ordered), F.lit(0))
    return kept.select("pickup_date", *ROUTE, "trip_time", since.alias("trips"))


def store_summaries(trips: DataFrame, root: str) -> None:
    """Add the summaries of the dates in ``trips`` to those at ``root``; of a date that is loaded again the newest load counts."""
    loaded = daily_summaries(trips).withColumns({"loaded_at": F.current_timestamp(), "load": F.lit(uuid.uuid4().hex)})
    loaded.hint("rebalance", "pickup_date").write.mode("append").partitionBy("pickup_date").parquet(root)


def stored_summaries(spark: SparkSession, root: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The stored summaries of ``first`` to ``last``, both included; only the files of these dates are read."""
    found = spark.read.parquet(root)
    if first is not None:
        found = found.where(F.col("pickup_date") >= F.lit(first))
    if last is not None:
        found = found.where(F.col("pickup_date") <= F.lit(last))
    newest = found.groupBy("pickup_date").agg(F.max_by("load", F.struct("loaded_at", "load")).alias("load"))
    return found.join(newest, ["pickup_date", "load"]).select("pickup_date", *ROUTE, "trip_time", "trips")


def route_time_quantiles(summaries: DataFrame, zones: DataFrame) -> DataFrame:
    """Number of trips and the times of ``PERCENTS`` per pair of pickup and dropoff zone names."""
    names = ["pickup_zone", "dropoff_zone"]
    by_ids = summaries.groupBy(*ROUTE, "trip_time").agg(F.sum("trips").alias("trips"))
    merged = join_both_zones(by_ids, zones).groupBy(*names, "trip_time").agg(F.sum("trips").alias("trips"))
    route = Window.partitionBy(*names)
    placed = merged.withColumns({"upto": F.sum("trips").over(route.orderBy("trip_time")), "in_all": F.sum("trips").over(route)})
    times = [
        micros_to_interval(F.min(F.when(F.expr(f"upto > in_all * {percent} div 100"), F.col("trip_time")))).alias(name)
        for name, percent in PERCENTS.items()
    ]
    return placed.groupBy(*names).agg(F.sum("trips").alias("number_trips"), *times)


def run_route_time_quantiles(spark: SparkSession, source_dir: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of the trip time on every route, over all days or those from ``first`` to ``last``."""
    root = fresh_dir(spark, "route-summaries")
    store_summaries(read_table(spark, source_dir, "yellow_trips"), root)
    return route_time_quantiles(stored_summaries(spark, root, first, last), read_table(spark, source_dir, "zones"))
