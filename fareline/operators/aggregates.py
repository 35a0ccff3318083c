"""Aggregations: counts, sums, ranges and route time statistics.

Aggregations over trips that then look up zone names aggregate by the
integer ids first and join the names afterwards, so the join sees one row
per id (or id pair) rather than one per trip, and a hot zone costs one
partial aggregate on each map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.times import duration_micros, micros_to_interval
from fareline.operators.joins import join_both_zones


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


@contextmanager
def parquet_footer_aggregates(spark: SparkSession):
    """Within the block, Parquet reads use the reader that answers COUNT(*) from file footers.

    Spark pushes aggregates into Parquet only through its V2 file source
    with ``spark.sql.parquet.aggregatePushdown`` on; both settings are
    restored on exit.
    """
    v1_key = "spark.sql.sources.useV1SourceList"
    agg_key = "spark.sql.parquet.aggregatePushdown"
    before = {k: spark.conf.get(k) for k in (v1_key, agg_key)}
    v1 = [x for x in before[v1_key].split(",") if x.strip().lower() != "parquet"]
    spark.conf.set(v1_key, ",".join(v1))
    spark.conf.set(agg_key, "true")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def count_rows_from_footers(spark: SparkSession, path: str) -> int:
    """Rows of a Parquet table, summed from its file footers; no row data is read."""
    with parquet_footer_aggregates(spark):
        return int(spark.read.parquet(path).agg(F.count(F.lit(1))).first()[0])


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def approx_count_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values in one pass.

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate
    well inside 5 percent.  The estimate hashes values, so repeats and row
    order do not change it.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("bigint").alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column; NULL, if present, is one row."""
    return df.select(column).distinct()


def column_min_max(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Least and greatest of each column in one pass; ``columns`` maps column to output prefix-free names."""
    aggs = []
    for col, label in columns.items():
        aggs += [F.min(col).alias(f"min_{label}"), F.max(col).alias(f"max_{label}")]
    return df.agg(*aggs)


def column_sum(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Sum of a column, to reconcile a load; NULL when every value is NULL."""
    return df.agg(F.sum(column).alias(name or f"sum_{column}"))


def group_measures(
    df: DataFrame,
    keys: Sequence[str | Column],
    sums: dict[str, str],
    avgs: dict[str, str],
    count_name: str | None = None,
) -> DataFrame:
    """Several sums, a row count and averages per group in one pass.

    ``sums`` and ``avgs`` map input columns to output names.
    """
    aggs = [F.sum(src).alias(dst) for src, dst in sums.items()]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs += [F.avg(src).alias(dst) for src, dst in avgs.items()]
    return df.groupBy(*keys).agg(*aggs)


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "count", column: str | None = None) -> DataFrame:
    """Rows (or non-NULL values of ``column``) per group."""
    agg = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(agg.alias(name))


def group_sum_having(df: DataFrame, keys: Sequence[str], column: str, above: float, name: str) -> DataFrame:
    """Sum per group, keeping sums strictly above ``above``."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name)).where(F.col(name) > F.lit(above))


def group_max(df: DataFrame, keys: Sequence[str | Column], column: str | Column, name: str) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(*keys).agg(F.max(c).alias(name))


def duration_parts(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group: rows, and count, exact sum, least and greatest of trip time in microseconds."""
    d = duration_micros(F.col(start), F.col(end))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(d).alias("n_dur"),
        F.sum(d.cast("decimal(38,0)")).alias("sum_dur"),
        F.min(d).alias("min_dur"),
        F.max(d).alias("max_dur"),
    )


def merge_duration_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine duration parts of finer groups into coarser ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_dur").alias("n_dur"),
        F.sum("sum_dur").cast("decimal(38,0)").alias("sum_dur"),
        F.min("min_dur").alias("min_dur"),
        F.max("max_dur").alias("max_dur"),
    )


def finish_duration_stats(df: DataFrame, keys: Sequence[str], with_count: bool = True) -> DataFrame:
    """Count and mean (rounded to the microsecond, halves away from zero), least and greatest trip time as intervals."""
    # Rounded once, from the whole quotient and its remainder.
    rest = F.expr("sum_dur % n_dur")
    up = F.when(2 * F.abs(rest) >= F.col("n_dur"), F.signum(rest)).otherwise(0).cast("bigint")
    avg_micros = F.expr("sum_dur div n_dur").cast("bigint") + up
    cols = [F.col(k) for k in keys]
    if with_count:
        cols.append(F.col("n_rows").cast("bigint").alias("number_trips"))
    cols += [
        micros_to_interval(avg_micros).alias("avg_trip_time"),
        micros_to_interval(F.col("min_dur")).alias("min_trip_time"),
        micros_to_interval(F.col("max_dur")).alias("max_trip_time"),
    ]
    return df.select(*cols)


def route_time_stats(
    trips: DataFrame,
    zones: DataFrame,
    pickup_ts: str = "tpep_pickup_datetime",
    dropoff_ts: str = "tpep_dropoff_datetime",
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    with_count: bool = True,
) -> DataFrame:
    """Trip count and mean, least and greatest trip time per pair of pickup and dropoff zone names.

    Trips aggregate by id pair first; only those pairs meet the (broadcast)
    zone table, and pairs whose names coincide merge in a second, tiny
    aggregation.
    """
    by_ids = duration_parts(trips, [pickup_key, dropoff_key], pickup_ts, dropoff_ts)
    named = join_both_zones(by_ids, zones, pickup_key, dropoff_key)
    by_names = merge_duration_parts(named, ["pickup_zone", "dropoff_zone"])
    return finish_duration_stats(by_names, ["pickup_zone", "dropoff_zone"], with_count)
