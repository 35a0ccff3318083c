"""Questions about the fleet: how many taxis are out at once, how long free ones wait, and which trips could share one.

Each question follows events through time.  Time is cut into hours, every hour
is followed on its own, and what stands at its beginning is carried over from a
small table with one row per hour, so no task holds a whole service, zone or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.sources.files import read_table

SHARING_MINUTES = 5


def _hour(at: str) -> list[Column]:
    """Calendar day and hour of a zoneless time, which together order hours."""
    return [F.to_date(at).alias("day"), F.hour(at).alias("hour")]


def trip_times(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """``service_type``, ``pickup`` and ``dropoff`` of every trip; rows equal in all columns are one trip."""
    timed = lambda trips, service, prefix: trips.distinct().select(
        F.lit(service).alias("service_type"),
        F.col(f"{prefix}_pickup_datetime").cast("timestamp_ntz").alias("pickup"),
        F.col(f"{prefix}_dropoff_datetime").cast("timestamp_ntz").alias("dropoff"),
    )
    return timed(yellow, "Yellow", "tpep").unionByName(timed(green, "Green", "lpep"))


def peak_taxis_under_way(trips: DataFrame) -> DataFrame:
    """Per service and date the largest number of ``trips`` under way at one moment, and its first moment.

    A trip is under way from its pickup up to, not including, its dropoff.
    """
    service = Window.partitionBy("service_type")
    steps = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("pickup", 1), ("dropoff", -1))]))
    changes = trips.where("dropoff > pickup").select("service_type", steps.alias("step")).groupBy("service_type", "step.at")
    changes = changes.agg(F.sum("step.change").alias("change"))
    # Trips from the day before count from midnight on, also on days without any event of their own.
    days = changes.groupBy("service_type", F.to_date("at").alias("day")).agg(F.sum("change").alias("change"))
    days = days.withColumn("open", F.sum("change").over(service.orderBy("day"))).withColumn("next", F.lead("day").over(service.orderBy("day")))
    until = F.when(F.col("open") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    midnights = days.select("service_type", F.explode(F.sequence("day", until)).alias("at"))
    midnights = midnights.select("service_type", F.col("at").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    events = changes.unionByName(midnights).groupBy("service_type", "at").agg(F.sum("change").alias("change")).select("*", *_hour("at"))

    keys = ["service_type", "day", "hour"]
    before = service.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*keys).agg(F.sum("change").alias("sum")).select(*keys, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried"))
    taxis = F.col("carried") + F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
    levels = events.join(hours, keys).select("service_type", F.col("day").alias("trip_date"), "at", taxis.alias("taxis"))
    peaks = levels.groupBy("service_type", "trip_date").agg(F.min(F.struct((-F.col("taxis")).alias("less"), "at")).alias("peak"))
    return peaks.where("peak.less < 0").select(
        "service_type", "trip_date", (-F.col("peak.less")).cast("long").alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def run_peak_taxis_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest number of trips under way at once on each day, per service, to size the fleet."""
    return peak_taxis_under_way(trip_times(read_table(spark, source_dir, "yellow_trips"), read_table(spark, source_dir, "green_trips")))


def last_dropoff_before_pickup(trips: DataFrame) -> DataFrame:
    """For every pickup the latest time by which a taxi had become free in its zone, and how long ago that was.

    A trip frees a taxi where and when it ends, unless it ends at or before its
    pickup.  Both results are NULL where no taxi had become free by then.
    """
    pickup, dropoff = (F.col(f"tpep_{c}_datetime").cast("timestamp_ntz") for c in ("pickup", "dropoff"))
    asked = trips.select(F.col("PULocationID").alias("zone"), pickup.alias("at"), F.lit(None).cast("timestamp_ntz").alias("freed"))
    freed = trips.where((dropoff > pickup) & F.col("DOLocationID").isNotNull()).select(F.col("DOLocationID").alias("zone"), dropoff.alias("at"), dropoff.alias("freed")).distinct()
    events = asked.unionByName(freed).select("*", *_hour("at"), F.col("freed").isNull().alias("asks"))
    keys = ["zone", "day", "hour"]
    before = Window.partitionBy("zone").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*keys).agg(F.max("freed").alias("last")).select(*keys, F.max("last").over(before).alias("carried"))
    # Events at the same time see each other, so a taxi that becomes free at the pickup counts.
    latest = F.coalesce(F.max("freed").over(Window.partitionBy(*keys).orderBy("at")), "carried")
    seen = events.join(hours, keys, "left").withColumn("last", latest)
    return seen.where("asks").select(
        F.col("zone").alias("pickup_locationid"), F.col("at").alias("pickup_datetime"), F.col("last").alias("last_dropoff_at"), (F.col("at") - F.col("last")).alias("free_for")
    )


def run_last_dropoff_before_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long a free taxi may have waited in the zone of each yellow pickup."""
    return last_dropoff_before_pickup(read_table(spark, source_dir, "yellow_trips"))


def shareable_trips(trips: DataFrame, zones: DataFrame, minutes: int = SHARING_MINUTES) -> DataFrame:
    """Per pair of known zones its trips, and how many could be saved if two with close pickups shared a taxi.

    Pickups in order form runs without a gap of more than ``minutes``; in a run
    each trip can share with its neighbour, which saves half of them.  Trips with
    one pickup time are counted together first, so a busy route stays small.
    """
    pair = ["PULocationID", "DOLocationID"]
    times = trips.distinct().groupBy(*pair, F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("at")).agg(F.count("*").alias("trips"))
    in_order = Window.partitionBy(*pair).orderBy("at")
    apart = F.col("at") - F.lag("at").over(in_order) > F.expr(f"interval '{minutes}' minute")
    runs = times.withColumn("apart", apart.cast("int")).withColumn("run", F.coalesce(F.sum("apart").over(in_order), F.lit(0)))
    lengths = runs.groupBy(*pair, "run").agg(F.sum("trips").alias("trips"))
    routes = lengths.groupBy(*pair).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).cast("long").alias("saved_trips"))
    known = zones.where("Borough != 'Unknown'")
    named = lambda end: known.select(F.col("LocationID").alias(f"{end}_locationid"), F.col("Zone").alias(f"{end}_zone"))
    routes = routes.withColumnsRenamed({"PULocationID": "pickup_locationid", "DOLocationID": "dropoff_locationid"})
    return routes.join(named("pickup"), "pickup_locationid").join(named("dropoff"), "dropoff_locationid").select(
        "pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone", "trips", "saved_trips"
    )


def run_shareable_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips that each route could save if two with pickups within five minutes shared a taxi."""
    return shareable_trips(read_table(spark, source_dir, "yellow_trips"), read_table(spark, source_dir, "zones"))
