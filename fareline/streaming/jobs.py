"""Streaming jobs over the trips topic and the yellow trip feed.

Every job checkpoints its progress, so a restart from the same checkpoint
neither loses nor repeats input, and every sink is idempotent per
micro-batch.  The ``run_*`` functions process everything available
(``availableNow``) into a fresh folder and return the stored result.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.casts import parse_timestamp
from fareline.operators.aggregates import duration_parts, finish_duration_stats
from fareline.operators.joins import join_both_zones
from fareline.sources.files import read_table, table_path
from fareline.storage import fresh_dir, path_exists, stream_dir
from fareline.streaming.messages import TRIP_FIELDS, encode_trip_message, event_time, parse_trip_messages
from fareline.streaming.sinks import AppendOnce, KeyedUpsert, Overwrite
from fareline.streaming.sources import file_stream, topic_stream

log = logging.getLogger(__name__)

# Name of the topic green trips are published to.
TRIPS_TOPIC = "green-trips"

# Tumbling window length of the dropoff counts.
WINDOW = "5 minutes"

ROUTE_KEYS = ["pickup_zone", "dropoff_zone"]


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    sink=None,
    path: str | None = None,
    trigger: dict | None = None,
):
    """Run a streaming query; by default over all available input, then stop.

    ``sink`` is a ``foreachBatch`` function; without one the rows go to a
    Parquet file sink at ``path``, whose commit log makes it exactly-once.
    ``trigger`` takes ``writeStream.trigger`` arguments; with a continuing
    trigger such as ``{"processingTime": "1 minute"}`` the running query is
    returned instead of waited for.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    settings = trigger or {"availableNow": True}
    query = writer.trigger(**settings).start()
    if settings.get("availableNow") or settings.get("once"):
        query.awaitTermination()
        return None
    return query


def _table_of(sink, rows: DataFrame) -> DataFrame:
    """What ``sink`` has stored; before the first message an empty table with the columns of ``rows``."""
    spark = rows.sparkSession
    stored = sink.table(spark)
    return spark.createDataFrame([], rows.schema) if stored is None else stored


# -- parsing and landing -------------------------------------------------------


def trip_topic(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trips topic as stored in the feed folder, read from its earliest offset."""
    return topic_stream(spark, TRIPS_TOPIC, files=table_path(source_dir, "trip_messages"), max_files_per_trigger=max_files_per_trigger)


def stream_parse_trips(envelopes: DataFrame) -> DataFrame:
    """Typed trip fields of every message; unreadable messages give NULL fields."""
    return parse_trip_messages(envelopes)


def parse_trips_to(stream: DataFrame, out: str) -> DataFrame:
    run_to_end(stream_parse_trips(stream), f"{out}/_checkpoint", path=f"{out}/rows")
    return stream.sparkSession.read.parquet(f"{out}/rows")


def run_stream_parse_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_trips_to(trip_topic(spark, source_dir), stream_dir(spark, source_dir, "trip_messages", "stream-parse"))


LANDED_COLUMNS = [
    "partition",
    "offset",
    "arrived_at",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
]


def landed_trips(envelopes: DataFrame) -> DataFrame:
    """Parsed messages with their topic position and arrival time, datetimes as timestamps."""
    parsed = parse_trip_messages(envelopes, keep=["partition", "offset", "timestamp"])
    return parsed.select(
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        parse_timestamp(F.col("lpep_pickup_datetime")).alias("pickup_datetime"),
        parse_timestamp(F.col("lpep_dropoff_datetime")).alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "tip_amount",
    )


def land_trips_to(stream: DataFrame, out: str) -> DataFrame:
    sink = AppendOnce(f"{out}/trips")
    landed = landed_trips(stream)
    run_to_end(landed, f"{out}/_checkpoint", sink=sink)
    return _table_of(sink, landed).select(*LANDED_COLUMNS)


def run_stream_land_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every message once per (partition, offset) into a stored table and return it."""
    return land_trips_to(trip_topic(spark, source_dir), stream_dir(spark, source_dir, "trip_messages", "stream-land"))


# Lateness buckets: (label, upper bound in hours, exclusive); the last has no bound.
LATENESS_BUCKETS = [
    ("before dropoff", 0),
    ("under 1 hour", 1),
    ("1 to 6 hours", 6),
    ("6 to 24 hours", 24),
    ("1 to 7 days", 168),
    ("7 days or more", None),
]


def message_lateness(envelopes: DataFrame) -> DataFrame:
    """Messages per lateness bucket: arrival time minus the trip's dropoff time.

    Messages without a readable dropoff time form the bucket ``unreadable``.
    The profile shows how long a windowed stream must wait for late trips,
    that is, what watermark keeps nearly all of them.
    """
    landed = landed_trips(envelopes)
    late = (F.col("arrived_at") - F.col("dropoff_datetime")).cast("decimal(38,6)")
    bucket = F.when(F.col("dropoff_datetime").isNull() | F.col("arrived_at").isNull(), F.lit("unreadable"))
    order = F.when(F.col("dropoff_datetime").isNull() | F.col("arrived_at").isNull(), F.lit(len(LATENESS_BUCKETS)))
    for i, (label, hours) in enumerate(LATENESS_BUCKETS):
        if hours is None:
            bucket = bucket.otherwise(F.lit(label))
            order = order.otherwise(F.lit(i))
        else:
            bucket = bucket.when(late < F.lit(hours * 3600), F.lit(label))
            order = order.when(late < F.lit(hours * 3600), F.lit(i))
    counted = landed.groupBy(bucket.alias("lateness_bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counted.orderBy("bucket_order").select("lateness_bucket", "messages")


def run_message_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness profile of the trips topic."""
    return message_lateness(read_table(spark, source_dir, "trip_messages"))


# -- inspecting arriving data ---------------------------------------------------


class PeekBatches:
    """``foreachBatch`` sink keeping the first row of each non-empty micro-batch, raw and parsed."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sample = batch.limit(1)
        rows = parse_trip_messages(sample, keep=["partition", "offset", "timestamp", "value"]).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "partition",
            "offset",
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("raw_value"),
            *TRIP_FIELDS,
        )
        spark = batch.sparkSession
        seen = 0
        if path_exists(spark, self.path):
            seen = spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).limit(1).count()
        if not seen:
            rows.write.mode("append").parquet(self.path)
        for r in spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).collect():
            log.info("batch %d sample: %s", batch_id, r.asDict())


def run_stream_peek_batches(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sample one message per micro-batch of the trips topic, as received and as parsed."""
    out = fresh_dir(spark, "stream-peek")
    run_to_end(trip_topic(spark, source_dir, max_files_per_trigger), f"{out}/_checkpoint", sink=PeekBatches(f"{out}/samples"))
    if path_exists(spark, f"{out}/samples"):
        return spark.read.parquet(f"{out}/samples")
    return spark.createDataFrame([], "batch_id bigint")


# -- windowed counts ----------------------------------------------------------------


def tumbling_count(df: DataFrame, time_column: str | Column, key: str, size: str = WINDOW) -> DataFrame:
    """Rows per tumbling window of ``size`` on ``time_column`` and ``key``; works on streams and batches."""
    t = F.col(time_column) if isinstance(time_column, str) else time_column
    return df.groupBy(F.window(t, size).alias("window"), key).count()


def stream_window_dropoff_counts(envelopes: DataFrame, watermark: str | None = None) -> DataFrame:
    """Messages per 5-minute window of pickup time and dropoff location.

    By default every message counts however late it arrives, so the state
    keeps every window.  For long runs a ``watermark`` (say ``"2 days"``)
    lets Spark drop windows older than the latest pickup minus that delay,
    and messages later than that are no longer counted.
    """
    parsed = parse_trip_messages(envelopes).withColumn("pickup_time", event_time())
    readable = parsed.where(F.col("pickup_time").isNotNull())
    if watermark is not None:
        # Watermarks need zoned timestamps; the window bounds are turned back into zoneless ones.
        zoned = readable.withColumn("pickup_time", F.col("pickup_time").cast("timestamp")).withWatermark("pickup_time", watermark)
        counts = zoned.groupBy(F.window("pickup_time", WINDOW).alias("window"), "DOLocationID").count()
        return counts.withColumn(
            "window",
            F.struct(
                F.col("window.start").cast("timestamp_ntz").alias("start"),
                F.col("window.end").cast("timestamp_ntz").alias("end"),
            ),
        )
    return readable.groupBy(F.window("pickup_time", WINDOW).alias("window"), "DOLocationID").count()


def window_counts_to(stream: DataFrame, out: str) -> DataFrame:
    sink = KeyedUpsert(f"{out}/counts", ["window", "DOLocationID"], partition_by=F.to_date(F.col("window.start")))
    counts = stream_window_dropoff_counts(stream)
    run_to_end(counts, f"{out}/_checkpoint", "update", sink=sink)
    return _table_of(sink, counts).select("window", "DOLocationID", "count")


def run_stream_window_dropoff_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_counts_to(trip_topic(spark, source_dir), stream_dir(spark, source_dir, "trip_messages", "stream-windows"))


def stream_popular_destinations(envelopes: DataFrame) -> DataFrame:
    """Messages per 5-minute processing-time window and dropoff location, most frequent first."""
    stamped = parse_trip_messages(envelopes).withColumn("processed_at", F.current_timestamp())
    counts = stamped.groupBy(F.window("processed_at", WINDOW).alias("window"), "DOLocationID").count()
    return counts.orderBy(F.desc("count"))


class ShowRanking(Overwrite):
    """Stores each micro-batch's complete ranking and logs its top rows, like a console sink."""

    def __init__(self, root: str, top: int = 20):
        super().__init__(root)
        self.top = top

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        for r in batch.orderBy(F.desc("count")).limit(self.top).collect():
            log.info("batch %d: %s", batch_id, r.asDict())


def run_stream_popular_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-emit the full dropoff ranking on every micro-batch; returns the last ranking."""
    out = stream_dir(spark, source_dir, "trip_messages", "stream-popular")
    sink = ShowRanking(f"{out}/ranking")
    counts = stream_popular_destinations(trip_topic(spark, source_dir))
    run_to_end(counts, f"{out}/_checkpoint", "complete", sink=sink)
    return _table_of(sink, counts).select("window", "DOLocationID", "count").orderBy(F.desc("count"), "DOLocationID")


# -- yellow trips with zones --------------------------------------------------------

TRIP_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def yellow_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(source_dir, "yellow_trips")
    schema = spark.read.parquet(path).schema
    return file_stream(spark, path, schema, max_files_per_trigger)


def stream_join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Arriving trips with both zone names; trips whose ids are not in the zone table drop."""
    return join_both_zones(trips.select(*TRIP_TIME_COLUMNS), zones)


def join_zones_to(stream: DataFrame, zones: DataFrame, out: str) -> DataFrame:
    run_to_end(stream_join_zones(stream, zones), f"{out}/_checkpoint", path=f"{out}/rows")
    return stream.sparkSession.read.parquet(f"{out}/rows")


def run_stream_join_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_zones_to(yellow_stream(spark, source_dir), read_table(spark, source_dir, "zones"), stream_dir(spark, source_dir, "yellow_trips", "stream-join"))


def stream_route_parts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running count and trip-time parts per pair of zone names; state holds one row per pair."""
    joined = stream_join_zones(trips, zones)
    return duration_parts(joined, ROUTE_KEYS, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def route_stats_to(stream: DataFrame, zones: DataFrame, out: str, with_count: bool) -> DataFrame:
    sink = KeyedUpsert(
        f"{out}/routes", ROUTE_KEYS, transform=lambda b: finish_duration_stats(b, ROUTE_KEYS, with_count)
    )
    parts = stream_route_parts(stream, zones)
    run_to_end(parts, f"{out}/_checkpoint", "update", sink=sink)
    return _table_of(sink, finish_duration_stats(parts, ROUTE_KEYS, with_count))


def run_stream_route_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep mean, least and greatest trip time per zone-name pair in a stored table."""
    zones = read_table(spark, source_dir, "zones")
    return route_stats_to(yellow_stream(spark, source_dir), zones, stream_dir(spark, source_dir, "yellow_trips", "stream-route-times"), False)


def run_stream_route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """As route times, with trip counts, changed pairs upserted into a stored table."""
    zones = read_table(spark, source_dir, "zones")
    return route_stats_to(yellow_stream(spark, source_dir), zones, stream_dir(spark, source_dir, "yellow_trips", "stream-route-counts"), True)


# -- publishing ------------------------------------------------------------------------------


def publish_trips(
    trips: DataFrame,
    topic: str = TRIPS_TOPIC,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    partitions: int = 4,
) -> float:
    """Send one keyless JSON message per trip; returns the seconds the whole publish took.

    With ``bootstrap_servers`` the messages go to Kafka; otherwise they are
    appended to ``folder`` in the record layout, spread over ``partitions``
    topic partitions with increasing offsets.
    """
    if not bootstrap_servers and folder is None:
        raise ValueError("give Kafka bootstrap servers or a topic folder")
    started = time.perf_counter()
    values = trips.select(F.lit(None).cast("binary").alias("key"), encode_trip_message(trips).alias("value"))
    if bootstrap_servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    else:
        envelopes = values.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.localtimestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        envelopes.write.mode("append").parquet(folder)
    elapsed = time.perf_counter() - started
    log.info("published to %s in %.2f s", topic, elapsed)
    return elapsed


def run_stream_publish_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the green trips to a topic folder and return the fields decoded from the sent values."""
    folder = fresh_dir(spark, "topic-green-trips")
    publish_trips(read_table(spark, source_dir, "green_trips"), folder=folder)
    return parse_trip_messages(spark.read.parquet(folder))
