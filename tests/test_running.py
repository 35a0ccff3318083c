"""Results kept current over a stream, in any cut into batches, against DuckDB statements over the whole topic."""

from __future__ import annotations

import pytest

from fareline.storage import fresh_dir
from fareline.streaming import jobs, running
from fareline.streaming import streaming_sql as ref
from fareline.streaming.messages import ENVELOPE_SCHEMA
from fareline.streaming.sources import file_stream
from tests.compare import assert_same_rows, duck_rows


@pytest.fixture(scope="module")
def topic_in_parts(spark, small):
    """The topic in three files that each hold messages of all times, some of them twice."""
    folder = fresh_dir(spark, "topic-parts")
    messages = spark.read.parquet(f"{small}/trip_messages.parquet")
    messages.union(messages.limit(9)).repartition(3).write.parquet(folder)
    return folder


def test_running_results_match_the_whole_topic(spark, small, topic_in_parts):
    """The first run sees one file; the others arrive before the next run."""
    growing = fresh_dir(spark, "topic-growing")
    files = sorted(spark.read.parquet(topic_in_parts).inputFiles())
    outs = {name: fresh_dir(spark, name) for name in ("unique", "totals", "busiest")}
    zones = spark.read.parquet(f"{small}/zones.parquet")
    for part in (files[:1], files[1:], []):
        if part:
            spark.read.parquet(*part).repartition(len(part)).write.mode("append").parquet(growing)
        stream = file_stream(spark, growing, ENVELOPE_SCHEMA, max_files_per_trigger=1)
        trips, unreadable = running.unique_trips_to(stream, outs["unique"])
        totals = running.catch_up_destinations(stream, outs["totals"])
        busiest = running.busiest_recent_zones_to(stream, zones, outs["busiest"])
    for got, sql in (
        (trips, ref.STREAM_UNIQUE_TRIPS_SQL), (totals, ref.STREAM_DESTINATION_TOTALS_SQL), (busiest, ref.STREAM_BUSIEST_RECENT_ZONES_SQL),
    ):
        columns, rows = duck_rows(small, sql)
        assert got.columns == columns
        assert_same_rows(got.collect(), rows)
    messages = spark.read.parquet(growing).select("partition", "offset").distinct().count()
    assert sum(r.deliveries for r in trips.collect()) + unreadable.count() == messages


def test_a_replaced_feed_gives_only_its_own_rows(spark, small):
    feeds = fresh_dir(spark, "replaced-feeds")
    topic = spark.read.parquet(f"{small}/trip_messages.parquet").limit(60).cache()
    path = f"{feeds}/trip_messages.parquet"
    topic.limit(40).write.parquet(path)
    assert jobs.run_stream_parse_trips(spark, feeds).count() == 40
    topic.limit(10).write.mode("append").parquet(path)
    assert jobs.run_stream_parse_trips(spark, feeds).count() == 50
    topic.write.mode("overwrite").parquet(path)
    for _ in range(2):
        assert jobs.run_stream_parse_trips(spark, feeds).count() == 60
