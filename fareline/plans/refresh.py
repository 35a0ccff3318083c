"""Keeping trip facts and monthly zone revenue current as monthly deliveries of trips arrive.

A delivery brings the trips that ended in one month, late ones of earlier pickup
months among them.  Its raw rows are stored by pickup month, and only the pickup
months that it touches are built again, from all rows delivered so far.  Trips
are deduplicated by vendor and pickup time, so copies of one trip always meet in
the same pickup month, whichever deliveries brought them.

Every load writes folders of its own and, last of all, the list of months that it
changed.  It counts once that list is there, so readers see a delivery as a whole
or not at all, an interrupted load can be repeated, and a delivery that is given
again changes nothing.  There may be one writer at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.times import month_start
from fareline.plans.warehouse import FACT_TRIP_COLUMNS, REVENUE_SUMS, dm_monthly_zone_revenue, fact_trips, stg_green_tripdata, stg_yellow_tripdata

PICKUP = {"Green": "lpep_pickup_datetime", "Yellow": "tpep_pickup_datetime"}
REVENUE_COLUMNS = [
    "revenue_zone",
    "revenue_month",
    "service_type",
    *REVENUE_SUMS.values(),
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
]


def _month(time: str) -> Column:
    return F.to_date(month_start(F.col(time))).alias("pickup_month")


class RevenueRefresh:
    """Trip facts and monthly zone revenue stored at ``root``, continued delivery by delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _complete(self, pattern: str) -> list[str]:
        """Folders below the root that match ``pattern`` and are written to their end."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(mark.getPath().getParent().toString() for mark in found or [])

    def _delivered(self, service: str, rows: DataFrame, delivery: date) -> DataFrame:
        """Store the raw ``rows`` of a delivery; returns those of all deliveries, with ``delivery`` and ``pickup_month``."""
        base = f"{self.root}/raw-{service.lower()}"
        dated = rows.withColumn("pickup_month", _month(PICKUP[service])).where("pickup_month is not null")
        if not self._complete(f"raw-{service.lower()}/delivery={delivery}"):
            dated.write.mode("overwrite").partitionBy("pickup_month").parquet(f"{base}/delivery={delivery}")
        stored = self._complete(f"raw-{service.lower()}/delivery=*")
        return self.spark.read.schema(dated.schema.add("delivery", "date")).option("basePath", base).parquet(*stored)

    def load(self, delivery: date, green: DataFrame, yellow: DataFrame, zones: DataFrame) -> None:
        """Take in the trips of one delivery, named by the first day of its month; ``zones`` is the zone dimension.

        Trips without a pickup time belong to no month and are left out.
        """
        if self._complete(f"changes/load=*/delivery={delivery}"):
            return
        raw = {"Green": self._delivered("Green", green, delivery), "Yellow": self._delivered("Yellow", yellow, delivery)}
        new = [rows.where(F.col("delivery") == delivery).select(F.lit(service).alias("service_type"), "pickup_month") for service, rows in raw.items()]
        changes = new[0].union(new[1]).groupBy("service_type", "pickup_month").agg(F.count("*").alias("new_rows"))
        months = [r.pickup_month for r in changes.select("pickup_month").distinct().collect()]
        touched = {service: rows.where(F.col("pickup_month").isin(months)).drop("delivery", "pickup_month") for service, rows in raw.items()}
        place = f"load={len(self._complete('changes/load=*/delivery=*')) + 1}/delivery={delivery}"
        facts = fact_trips(stg_green_tripdata(touched["Green"]), stg_yellow_tripdata(touched["Yellow"]), zones)
        facts.withColumn("pickup_month", _month("pickup_datetime")).write.mode("overwrite").parquet(f"{self.root}/facts/{place}")
        revenue = dm_monthly_zone_revenue(self.spark.read.parquet(f"{self.root}/facts/{place}"))
        revenue.withColumn("pickup_month", _month("revenue_month")).write.mode("overwrite").parquet(f"{self.root}/revenue/{place}")
        changes.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/changes/{place}")

    def changes(self) -> DataFrame:
        """``load``, ``delivery``, ``service_type``, ``pickup_month`` and ``new_rows``: the months that each delivery changed."""
        return self.spark.read.option("basePath", f"{self.root}/changes").parquet(*self._complete("changes/load=*/delivery=*"))

    def _current(self, name: str) -> DataFrame:
        """Of every pickup month the rows of the load that built it last, even if that left none."""
        newest = self.changes().groupBy("pickup_month").agg(F.max("load").alias("load"))
        return self.spark.read.parquet(f"{self.root}/{name}").join(newest, ["pickup_month", "load"])

    def facts(self) -> DataFrame:
        """The trip facts of all deliveries so far."""
        return self._current("facts").select(*FACT_TRIP_COLUMNS)

    def revenue(self) -> DataFrame:
        """Monthly zone revenue over all deliveries so far; ``refreshed_in`` is the latest that brought the service trips of the month."""
        latest = self.changes().groupBy("service_type", "pickup_month").agg(F.max("delivery").alias("refreshed_in"))
        return self._current("revenue").drop("load", "delivery").join(latest, ["service_type", "pickup_month"]).select(*REVENUE_COLUMNS, "refreshed_in")
