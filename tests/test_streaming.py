"""Streaming jobs: final results against DuckDB statements, several micro-batches, and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.sources.files import read_table
from fareline.storage import fresh_dir
from fareline.streaming import jobs
from fareline.streaming import streaming_sql as ref
from fareline.streaming.messages import ENVELOPE_SCHEMA, parse_trip_messages
from fareline.streaming.sources import file_stream
from tests.compare import assert_same_rows, duck_rows

STREAMS = {
    "stream_parse_trips": (jobs.run_stream_parse_trips, ref.STREAM_PARSE_TRIPS_SQL),
    "stream_land_trips": (jobs.run_stream_land_trips, ref.STREAM_LAND_TRIPS_SQL),
    "stream_window_dropoff_counts": (jobs.run_stream_window_dropoff_counts, ref.STREAM_WINDOW_DROPOFF_COUNTS_SQL),
    "stream_join_zones": (jobs.run_stream_join_zones, ref.STREAM_JOIN_ZONES_SQL),
    "stream_route_times": (jobs.run_stream_route_times, ref.STREAM_ROUTE_TIMES_SQL),
    "stream_route_counts": (jobs.run_stream_route_counts, ref.STREAM_ROUTE_COUNTS_SQL),
    "stream_publish_trips": (jobs.run_stream_publish_trips, ref.STREAM_PUBLISH_TRIPS_SQL),
    "message_lateness": (jobs.run_message_lateness, ref.MESSAGE_LATENESS_SQL),
}


@pytest.mark.parametrize("name", list(STREAMS))
def test_stream_matches_duckdb(spark, small, name):
    job, sql = STREAMS[name]
    got = job(spark, small)
    cols, rows = duck_rows(small, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), rows)


@pytest.mark.parametrize("name", list(STREAMS))
def test_stream_on_odd_rows(spark, odd, name):
    job, sql = STREAMS[name]
    _, rows = duck_rows(odd, sql)
    assert_same_rows(job(spark, odd).collect(), rows)


def _split_topic(spark, source_dir, parts):
    """Copy the topic into several files so a stream sees several micro-batches."""
    folder = fresh_dir(spark, "topic-split")
    msgs = spark.read.parquet(f"{source_dir}/trip_messages.parquet")
    msgs.repartition(parts).write.parquet(folder)
    return folder, msgs


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, small):
    folder, msgs = _split_topic(spark, small, 4)
    files = sorted(spark.read.parquet(folder).inputFiles())
    # First run sees two files; the rest arrive before the restart.
    staged = fresh_dir(spark, "topic-staged")
    spark.read.parquet(*files[:2]).write.parquet(f"{staged}/a")
    out = fresh_dir(spark, "stream-restart")
    stream = file_stream(spark, f"{staged}/*", ENVELOPE_SCHEMA, max_files_per_trigger=1)
    jobs.land_trips_to(stream, out)
    spark.read.parquet(*files[2:]).write.parquet(f"{staged}/b")
    stream = file_stream(spark, f"{staged}/*", ENVELOPE_SCHEMA, max_files_per_trigger=1)
    landed = jobs.land_trips_to(stream, out)
    expected = jobs.landed_trips(msgs).dropDuplicates(["partition", "offset"])
    assert_same_rows(landed.collect(), expected.collect())


def test_window_counts_over_many_batches_equal_batch(spark, small):
    folder, msgs = _split_topic(spark, small, 5)
    stream = file_stream(spark, folder, ENVELOPE_SCHEMA, max_files_per_trigger=1)
    got = jobs.window_counts_to(stream, fresh_dir(spark, "stream-windows-many"))
    batch = jobs.stream_window_dropoff_counts(msgs)
    assert_same_rows(got.collect(), batch.collect())


def test_route_counts_over_many_batches_equal_batch(spark, small):
    yellow = read_table(spark, small, "yellow_trips")
    folder = fresh_dir(spark, "yellow-split")
    yellow.repartition(4).write.parquet(folder)
    stream = file_stream(spark, folder, yellow.schema, max_files_per_trigger=1)
    zones = read_table(spark, small, "zones")
    got = jobs.route_stats_to(stream, zones, fresh_dir(spark, "stream-routes-many"), True)
    from fareline.operators.aggregates import route_time_stats

    assert_same_rows(got.collect(), route_time_stats(yellow, zones).collect())


def test_peek_keeps_one_row_per_batch(spark, small):
    folder, _ = _split_topic(spark, small, 3)
    out = fresh_dir(spark, "stream-peek-many")
    stream = file_stream(spark, folder, ENVELOPE_SCHEMA, max_files_per_trigger=1)
    jobs.run_to_end(stream, f"{out}/_checkpoint", sink=jobs.PeekBatches(f"{out}/samples"))
    samples = spark.read.parquet(f"{out}/samples")
    assert samples.count() == 3
    assert samples.select("batch_id").distinct().count() == 3


def test_popular_destinations_ranks_by_count(spark, small):
    ranking = jobs.run_stream_popular_destinations(spark, small).collect()
    counts = [r["count"] for r in ranking]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == spark.read.parquet(f"{small}/trip_messages.parquet").count()


def test_whole_cut_and_missing_messages_parse(spark):
    # A made-up message.
    value = (
        '{"lpep_pickup_datetime": "2021-02-03 04:05:06", "lpep_dropoff_datetime": "2021-02-03 04:25:00", '
        '"PULocationID": 7, "DOLocationID": 230, "passenger_count": 2, "trip_distance": 3.25, "tip_amount": 1.5}'
    )
    df = spark.createDataFrame([(value.encode(),), (value[:40].encode(),), (None,)], "value binary")
    rows = parse_trip_messages(df).collect()
    assert tuple(rows[0]) == ("2021-02-03 04:05:06", "2021-02-03 04:25:00", 7, 230, 2.0, 3.25, 1.5)
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_watermarked_counts_match_when_nothing_is_late(spark, small):
    folder, msgs = _split_topic(spark, small, 1)
    stream = file_stream(spark, folder, ENVELOPE_SCHEMA)
    out = fresh_dir(spark, "stream-windows-wm")
    from fareline.streaming.sinks import KeyedUpsert

    sink = KeyedUpsert(f"{out}/counts", ["window", "DOLocationID"])
    jobs.run_to_end(jobs.stream_window_dropoff_counts(stream, watermark="3650 days"), f"{out}/_checkpoint", "update", sink=sink)
    assert_same_rows(sink.table(spark).collect(), jobs.stream_window_dropoff_counts(msgs).collect())


def test_lateness_buckets_cover_every_message(spark, small):
    got = jobs.run_message_lateness(spark, small).collect()
    assert sum(r.messages for r in got) == spark.read.parquet(f"{small}/trip_messages.parquet").count()
    labels = [r.lateness_bucket for r in got]
    order = [b for b, _ in jobs.LATENESS_BUCKETS] + ["unreadable"]
    assert labels == [b for b in order if b in labels]


def test_wrong_kind_fields_spoil_only_themselves(spark):
    # Made-up message values with fields of the wrong kind.
    values = [
        '{"PULocationID": 74.0, "DOLocationID": 5, "passenger_count": null, "pulocationid": 3, "trip_distance": 2}',
        '{"PULocationID": "74", "tip_amount": 1.5}',
        '{"lpep_pickup_datetime": "2021-01-01 00:00:00", "trip_distance": "x", "DOLocationID": 9}',
        '{"PULocationID": 12345678901234}',
        "{}",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = [tuple(r) for r in parse_trip_messages(df).collect()]
    assert rows == [
        (None, None, None, 5, None, 2.0, None),
        (None, None, None, None, None, None, 1.5),
        ("2021-01-01 00:00:00", None, None, 9, None, None, None),
        (None,) * 7,
        (None,) * 7,
    ]


def test_sinks_keep_only_recent_versions(spark, small):
    import glob as _glob

    yellow = read_table(spark, small, "yellow_trips")
    folder = fresh_dir(spark, "yellow-versions")
    yellow.repartition(5).write.parquet(folder)
    stream = file_stream(spark, folder, yellow.schema, max_files_per_trigger=1)
    out = fresh_dir(spark, "stream-versions")
    got = jobs.route_stats_to(stream, read_table(spark, small, "zones"), out, True)
    versions = _glob.glob(f"{out}/routes/batch_id=*")
    assert len(versions) == 2
    from fareline.operators.aggregates import route_time_stats

    assert_same_rows(got.collect(), route_time_stats(yellow, read_table(spark, small, "zones")).collect())
    assert not _glob.glob(f"{out}/routes_staging/*")


def test_replayed_batch_changes_nothing(spark, small):
    from fareline.streaming.sinks import KeyedUpsert

    root = fresh_dir(spark, "replay")
    sink = KeyedUpsert(root, ["k"])
    first = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    sink(first, 0)
    second = spark.createDataFrame([(2, 25), (3, 30)], "k bigint, v bigint")
    sink(second, 1)
    sink(second, 1)  # replay after a failure
    assert sorted(tuple(r) for r in sink.table(spark).collect()) == [(1, 10), (2, 25), (3, 30)]


def test_continuing_trigger_returns_the_running_query(spark, small):
    out = fresh_dir(spark, "stream-continuing")
    stream = jobs.trip_topic(spark, small)
    query = jobs.run_to_end(jobs.stream_parse_trips(stream), f"{out}/_checkpoint", path=f"{out}/rows", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{out}/rows").count() == spark.read.parquet(f"{small}/trip_messages.parquet").count()


def test_text_fields_and_numbers_of_the_wrong_kind_are_null(spark):
    # Made-up message values: numbers, lists and objects where text belongs, text where a number belongs.
    values = [
        '{"lpep_pickup_datetime": 20210101, "DOLocationID": 5}',
        '{"lpep_pickup_datetime": {"a": 1}, "lpep_dropoff_datetime": [10,-1,-1], "DOLocationID": 6}',
        '{"trip_distance": "NaN", "DOLocationID": 7, "lpep_pickup_datetime": "soon"}',
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert [tuple(r) for r in parse_trip_messages(df).collect()] == [
        (None, None, None, 5, None, None, None),
        (None, None, None, 6, None, None, None),
        ("soon", None, None, 7, None, None, None),
    ]


def test_an_interrupted_batch_of_a_partitioned_table_starts_again(spark):
    from fareline.streaming.sinks import KeyedUpsert

    root = fresh_dir(spark, "replay-days")
    rows = lambda *r: spark.createDataFrame(list(r), "k bigint, day string, v bigint")
    sink = KeyedUpsert(root, ["k", "day"], partition_by=F.to_date("day"))
    sink(rows((1, "2021-01-01", 10), (2, "2021-01-02", 20)), 0)
    second = rows((3, "2021-01-01", 30), (2, "2021-01-02", 25))
    # The batch stops after it has written only one of its two days.
    KeyedUpsert(root, ["k", "day"], partition_by=F.to_date("day"))(second.where("k = 3"), 1)
    KeyedUpsert(root, ["k", "day"], partition_by=F.to_date("day"))(second, 1)
    assert sorted((r.k, r.v) for r in sink.table(spark).collect()) == [(1, 10), (2, 25), (3, 30)]


def test_jobs_on_an_empty_topic_give_empty_tables_and_go_on(spark, small):
    feeds = fresh_dir(spark, "growing-feeds")
    topic = spark.read.parquet(f"{small}/trip_messages.parquet")
    topic.limit(0).write.parquet(f"{feeds}/trip_messages.parquet")
    runs = (jobs.run_stream_land_trips, jobs.run_stream_window_dropoff_counts, jobs.run_stream_popular_destinations)
    columns = [(run(spark, feeds).count(), run(spark, feeds).columns) for run in runs]
    assert [n for n, _ in columns] == [0, 0, 0]
    half = topic.where("offset % 2 = 0")
    messages = lambda rows: rows.select("partition", "offset").distinct().count()
    half.write.mode("append").parquet(f"{feeds}/trip_messages.parquet")
    assert runs[0](spark, feeds).count() == messages(half)
    topic.where("offset % 2 = 1").write.mode("append").parquet(f"{feeds}/trip_messages.parquet")
    assert runs[0](spark, feeds).count() == messages(topic)
    assert_same_rows(runs[1](spark, feeds).collect(), jobs.stream_window_dropoff_counts(topic).collect())
    assert [run(spark, feeds).columns for run in runs] == [c for _, c in columns]
