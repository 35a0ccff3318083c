"""Hot keys: a third of the rows on one key must not land in one task or change results."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from fareline.operators.aggregates import route_time_stats
from fareline.operators.dedup import first_per_key
from fareline.sinks.files import sink_partitioned
from fareline.storage import fresh_dir


def _trips(spark, n=9000):
    """Made-up trips: a third on one date and one pickup zone, the rest spread out."""
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.when(hot, F.lit(161)).otherwise(F.col("id") % 50 + 1).cast("bigint").alias("PULocationID"),
        (F.col("id") % 40 + 1).cast("bigint").alias("DOLocationID"),
        F.when(hot, F.lit("2021-01-15 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("id") % 86400).cast("decimal(18,6)")))
        .otherwise(F.lit("2021-02-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval((F.col("id") % 28).cast("int")))
        .alias("tpep_pickup_datetime"),
    ).withColumn("tpep_dropoff_datetime", F.col("tpep_pickup_datetime") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("DOLocationID") % 30).cast("int")))


def test_hot_date_is_split_across_tasks(spark):
    trips = _trips(spark).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    out = fresh_dir(spark, "skew-partitioned")
    # A small advisory size makes this small test data count as skewed, as a large date would at scale.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        sink_partitioned(trips, out, "pickup_date", cluster_by=["PULocationID"])
    finally:
        spark.conf.set(key, before)
    hot_files = glob.glob(f"{out}/pickup_date=2021-01-15/*.parquet")
    assert len(hot_files) > 1
    assert spark.read.parquet(out).count() == 9000


def test_hot_block_of_copies_is_split_across_tasks(spark):
    copies = spark.range(400000).select(
        F.lit("2021-01-15").cast("date").alias("pickup_date"), F.lit(161).alias("PULocationID"), F.lit("same").alias("payload")
    )
    out = fresh_dir(spark, "skew-copies")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    # Identical rows compress to little in the shuffle; a tiny advisory size still marks the block oversized.
    spark.conf.set(key, "1k")
    try:
        sink_partitioned(copies, out, "pickup_date", cluster_by=["PULocationID"])
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{out}/pickup_date=2021-01-15/*.parquet")) > 1
    assert spark.read.parquet(out).count() == 400000


def test_hot_duplicate_key_keeps_one_row(spark):
    # A third of the rows repeat one key with differing values.
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), (F.col("id") % 7).alias("v")
    )
    kept = first_per_key(df.repartition(8), ["k"])
    assert kept.count() == 6001
    assert kept.where("k = 0").first().v == 0


def test_hot_zone_route_statistics_match_a_direct_aggregate(spark, small):
    trips = _trips(spark)
    zones = spark.read.parquet(f"{small}/zones.parquet")
    got = {(r.pickup_zone, r.dropoff_zone): r.number_trips for r in route_time_stats(trips, zones).collect()}
    named = trips.join(zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("p")), "PULocationID").join(
        zones.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("d")), "DOLocationID"
    )
    direct = {(r.p, r.d): r["count"] for r in named.groupBy("p", "d").count().collect()}
    assert got == direct
    assert sum(got.values()) == 9000
