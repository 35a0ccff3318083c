"""Results that a stream of trip messages keeps current: unique trips, totals per destination, and the busiest zones.

Messages are told apart by their place in the topic, so a repeated envelope row
counts once and a message that was delivered again counts as such.  That, the
counts and the stored tables all follow the checkpoint: a run that was stopped
goes on without losing or repeating a message.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.joins import join_zone
from fareline.operators.selection import top_k
from fareline.plans.analytics import DEFAULT_RECENT_HOURS, DEFAULT_TOP_ZONES
from fareline.sources.files import read_table
from fareline.storage import stream_dir
from fareline.streaming.jobs import landed_trips, run_to_end, trip_topic
from fareline.streaming.messages import event_time, parse_trip_messages
from fareline.streaming.sinks import AppendOnce, KeyedUpsert, Overwrite, latest_version

log = logging.getLogger(__name__)

TRIP_COLUMNS = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "tip_amount"]


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per place in the topic; the stream's state remembers all places."""
    return envelopes.dropDuplicates(["topic", "partition", "offset"])


def _stored(table: DataFrame | None, rows: DataFrame) -> DataFrame:
    """A stored table, or before the first message an empty one with the columns of ``rows``."""
    return rows.sparkSession.createDataFrame([], rows.schema) if table is None else table.select(*rows.columns)


# -- each trip once -------------------------------------------------------------


def unique_trips(envelopes: DataFrame) -> DataFrame:
    """Trips with a readable pickup time, each once, with its first arrival and the number of messages that reported it."""
    readable = landed_trips(distinct_messages(envelopes)).where("pickup_datetime is not null")
    return readable.groupBy(*TRIP_COLUMNS).agg(F.min("arrived_at").alias("first_arrived_at"), F.count("*").alias("deliveries"))


def unreadable_messages(envelopes: DataFrame) -> DataFrame:
    """Place and raw value of the messages without a readable pickup time."""
    parsed = parse_trip_messages(envelopes, keep=["partition", "offset", "value"])
    return parsed.where(event_time().isNull()).select("partition", "offset", "value")


def unique_trips_to(stream: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Keep the tables of unique trips and of messages set aside under ``out`` current; returns both."""
    trips, aside = unique_trips(stream), unreadable_messages(stream)
    kept = KeyedUpsert(f"{out}/trips", TRIP_COLUMNS, partition_by=F.to_date("pickup_datetime"))
    run_to_end(trips, f"{out}/_checkpoint-trips", "update", sink=kept)
    left = AppendOnce(f"{out}/unreadable")
    run_to_end(aside, f"{out}/_checkpoint-unreadable", sink=left)
    spark = stream.sparkSession
    return _stored(kept.table(spark), trips), _stored(left.table(spark), aside)


def run_stream_unique_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip of the topic once, however often its message was delivered; unreadable messages are stored apart."""
    return unique_trips_to(trip_topic(spark, source_dir), stream_dir(spark, source_dir, "trip_messages", "stream-unique"))[0]


# -- totals that grow -----------------------------------------------------------


def monthly_destination_counts(envelopes: DataFrame) -> DataFrame:
    """Messages per month of arrival and dropoff location; those without a readable one count under NULL."""
    month = F.trunc(F.to_date("timestamp"), "month").alias("run_month")
    parsed = parse_trip_messages(distinct_messages(envelopes), keep=["timestamp"])
    return parsed.groupBy(month, "DOLocationID").agg(F.count("*").alias("new_trips"))


def destination_totals(counts: DataFrame) -> DataFrame:
    """For every month with messages, each location counted by then: its new trips and its total so far.

    ``counts`` has one row per month and location, so this is small whatever the topic holds.
    """
    months = counts.select("run_month").distinct()
    last = months.agg(F.max("run_month")).scalar()
    each = Window.partitionBy("DOLocationID").orderBy("run_month")
    known = counts.where("DOLocationID is not null").select(
        "*", F.sum("new_trips").over(each).alias("total_trips"), F.coalesce(F.add_months(F.lead("run_month").over(each), -1), last).alias("until")
    )
    # A total stands until the location's next month with trips.
    filled = known.withColumn("month", F.explode(F.sequence("run_month", "until", F.expr("interval 1 month"))))
    new = F.when(F.col("month") == F.col("run_month"), F.col("new_trips")).otherwise(F.lit(0).cast("long"))
    shown = filled.select(F.col("month").alias("run_month"), "DOLocationID", new.alias("new_trips"), "total_trips")
    return shown.join(months, "run_month", "left_semi")


def catch_up_destinations(stream: DataFrame, out: str) -> DataFrame:
    """Count the messages that no earlier run has counted into the totals stored under ``out``, and return all totals."""
    counts = monthly_destination_counts(stream)
    sink = KeyedUpsert(f"{out}/counts", ["run_month", "DOLocationID"])
    run_to_end(counts, f"{out}/_checkpoint", "update", sink=sink)
    stored = _stored(sink.table(stream.sparkSession), counts)
    for r in stored.groupBy("run_month").agg(F.sum("new_trips").alias("n")).orderBy("run_month").collect():
        log.info("%s: %d messages", r.run_month, r.n)
    return destination_totals(stored)


def run_stream_destination_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip totals per dropoff location and month of arrival, continued with the messages that are new since the last run."""
    return catch_up_destinations(trip_topic(spark, source_dir), stream_dir(spark, source_dir, "trip_messages", "stream-totals"))


# -- the busiest zones of the last hours --------------------------------------------


class RecentPickups:
    """``foreachBatch`` sink that keeps pickups of the last ``hours`` before the latest one, and the zones with most of them.

    Pickups are counted per location and time.  What falls out of the range can
    never come back, because the latest pickup only moves forward.  A replayed
    batch finds its version stored and changes nothing.
    """

    def __init__(self, root: str, zones: DataFrame, hours: int = DEFAULT_RECENT_HOURS, k: int = DEFAULT_TOP_ZONES):
        self._root, self._zones, self._hours, self._k = root, zones, hours, k
        self._pickups, self._ranking = Overwrite(f"{root}/pickups"), Overwrite(f"{root}/ranking")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("pickup_datetime", "PULocationID").agg(F.count("*").alias("trips")).persist()
        try:
            before = latest_version(spark, f"{self._root}/pickups")
            known = new if before is None else before.unionByName(new)
            latest = known.agg(F.max("pickup_datetime")).scalar()
            recent = known.where(F.col("pickup_datetime") >= latest - F.expr(f"interval '{self._hours}' hour"))
            self._pickups(recent.groupBy("pickup_datetime", "PULocationID").agg(F.sum("trips").alias("trips")), batch_id)
        finally:
            new.unpersist()
        kept = self._pickups.table(spark)
        if kept is not None:
            self._ranking(self.rank(kept), batch_id)

    def rank(self, pickups: DataFrame) -> DataFrame:
        """The zone names with most of ``pickups``; ids that share a name count together."""
        by_id = pickups.groupBy("PULocationID").agg(F.sum("trips").alias("n"))
        named = join_zone(by_id, self._zones, "PULocationID", {"Zone": "pickup_zone"})
        return top_k(named.groupBy("pickup_zone").agg(F.sum("n").cast("long").alias("number_trips")), "number_trips", self._k, ["pickup_zone"])

    def table(self, spark: SparkSession) -> DataFrame | None:
        """The ranking after the last batch."""
        return self._ranking.table(spark)


def busiest_recent_zones_to(stream: DataFrame, zones: DataFrame, out: str, hours: int = DEFAULT_RECENT_HOURS, k: int = DEFAULT_TOP_ZONES) -> DataFrame:
    """Keep the ranking under ``out`` current and return it."""
    pickups = landed_trips(distinct_messages(stream)).where("pickup_datetime is not null").select("pickup_datetime", "PULocationID")
    sink = RecentPickups(out, zones, hours, k)
    run_to_end(pickups, f"{out}/_checkpoint", sink=sink)
    ranking = sink.table(stream.sparkSession)
    if ranking is None:
        return stream.sparkSession.createDataFrame([], "pickup_zone string, number_trips long")
    return ranking.select("pickup_zone", "number_trips").orderBy(F.desc("number_trips"), "pickup_zone")


def run_stream_busiest_recent_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest pickup zones of the last 17 hours, kept up to date as trip messages land."""
    zones = read_table(spark, source_dir, "zones")
    return busiest_recent_zones_to(trip_topic(spark, source_dir), zones, stream_dir(spark, source_dir, "trip_messages", "stream-busiest"))
