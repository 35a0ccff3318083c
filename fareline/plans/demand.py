"""Forecast of taxi pickups per zone and hour of the coming week.

The model holds, for each zone and hour of the week, the trips to expect: the
mean of the latest weeks, newer ones counting more, drawn towards the zone's
weekly trips spread over the hours as in the whole city.  That steadies quiet
zones, where a single hour has few trips to learn from.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.plans.warehouse import UNKNOWN_BOROUGH
from fareline.sources.files import read_table
from fareline.storage import fresh_dir

log = logging.getLogger(__name__)

DEFAULT_FIRST_DAY = date(2021, 3, 25)
#: Weeks before the forecast that are learned from, and what a week counts against the one after it.
WEEKS = 8
WEEK_WEIGHT = 0.9
#: Weeks of a zone's own trips that weigh as much as the city's pattern.
PATTERN_WEEKS = 4


def hourly_pickups(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """``location_id``, ``day``, ``hour`` and number of ``trips`` with a pickup then, repeated rows included."""
    picked = green.select("PULocationID", F.col("lpep_pickup_datetime").alias("at")).union(yellow.select("PULocationID", "tpep_pickup_datetime"))
    return picked.groupBy(F.col("PULocationID").alias("location_id"), F.to_date("at").alias("day"), F.hour("at").alias("hour")).agg(F.count("*").alias("trips"))


def fit_demand(pickups: DataFrame, zones: DataFrame, first_day: date) -> DataFrame:
    """``location_id``, ``weekday`` (0 is Monday), ``hour`` and ``expected_trips`` of all zones with a known borough.

    Learns from pickups before ``first_day`` only.  Days with less than a tenth
    of the usual trips don't count, such as those before the feed began, of which
    only stray trips are known.  A weekday without any other day expects no trips.
    """
    recent = pickups.where(F.col("day").between(first_day - timedelta(weeks=WEEKS), first_day - timedelta(days=1)))
    totals = {r.day: r.trips for r in recent.groupBy("day").agg(F.sum("trips").alias("trips")).collect()}
    days = [day for day, trips in totals.items() if trips * 10 >= median(totals.values())]
    seen = [0.0] * 7
    for day in days:
        seen[day.weekday()] += WEEK_WEIGHT ** ((first_day - day).days // 7)
    weight = F.pow(F.lit(WEEK_WEIGHT), F.floor(F.datediff(F.lit(first_day), "day") / 7))
    own = recent.where(F.col("day").isin(days)).groupBy("location_id", F.weekday("day").alias("weekday"), "hour").agg(F.sum(F.col("trips") * weight).alias("sum"))
    known = zones.where(F.col("Borough") != UNKNOWN_BOROUGH).select(F.col("LocationID").alias("location_id"))
    hours = known.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    slots = hours.select("location_id", F.expr("int(slot div 24)").alias("weekday"), (F.col("slot") % 24).alias("hour"))
    weeks = F.array(*map(F.lit, seen))[F.col("weekday")]
    mean = F.when(weeks > 0, F.coalesce("sum", F.lit(0.0)) / weeks).otherwise(0.0)
    means = slots.join(own, ["location_id", "weekday", "hour"], "left").withColumns({"mean": mean, "weeks": weeks})
    total = means.agg(F.sum("mean")).scalar()
    of_zone = F.sum("mean").over(Window.partitionBy("location_id"))
    of_hour = F.sum("mean").over(Window.partitionBy("weekday", "hour"))
    pattern = F.when(total > 0, of_zone * of_hour / total).otherwise(0.0)
    expected = (F.col("weeks") * F.col("mean") + PATTERN_WEEKS * pattern) / (F.col("weeks") + PATTERN_WEEKS)
    return means.select("location_id", "weekday", "hour", expected.alias("expected_trips"))


def forecast_week(model: DataFrame, first_day: date) -> DataFrame:
    """``location_id``, ``day``, ``hour`` and ``expected_trips`` for the seven days from ``first_day``."""
    ahead = F.pmod(F.col("weekday") - first_day.weekday(), F.lit(7)).cast("int")
    return model.select("location_id", F.date_add(F.lit(first_day), ahead).alias("day"), "hour", "expected_trips")


def with_actual_trips(forecast: DataFrame, pickups: DataFrame, name: str = "actual_trips", days_before: int = 0) -> DataFrame:
    """``forecast`` with the trips that were picked up in each hour, or ``days_before`` days before it."""
    found = pickups.select("location_id", F.date_add("day", days_before).alias("day"), "hour", F.col("trips").alias(name))
    return forecast.join(found, ["location_id", "day", "hour"], "left").fillna(0, [name])


def forecast_errors(forecast: DataFrame, pickups: DataFrame) -> DataFrame:
    """One row: summed squared errors of the forecast, and of taking each hour's trips of the week before (``naive_error``)."""
    both = with_actual_trips(with_actual_trips(forecast, pickups), pickups, "week_before", 7)
    squared = lambda guess: F.sum(F.pow(F.col(guess) - F.col("actual_trips"), F.lit(2)))
    return both.agg(squared("expected_trips").alias("forecast_error"), squared("week_before").alias("naive_error"))


def run_forecast_zone_demand(spark: SparkSession, source_dir: str, first_day: date = DEFAULT_FIRST_DAY) -> DataFrame:
    """Expected pickups per zone and hour of the week from ``first_day``, beside those that came."""
    made = fresh_dir(spark, "demand")
    hourly_pickups(read_table(spark, source_dir, "green_trips"), read_table(spark, source_dir, "yellow_trips")).write.parquet(f"{made}/pickups")
    pickups = spark.read.parquet(f"{made}/pickups")
    fit_demand(pickups, read_table(spark, source_dir, "zones"), first_day).write.parquet(f"{made}/model")
    forecast = forecast_week(spark.read.parquet(f"{made}/model"), first_day)
    log.info("squared errors: %s", forecast_errors(forecast, pickups).first().asDict())
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), "hour")
    return with_actual_trips(forecast, pickups).select("location_id", start.alias("hour_start"), "actual_trips", "expected_trips")
