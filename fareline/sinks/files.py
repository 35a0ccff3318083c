"""File sinks."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def sink_parquet(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write Parquet; ``single_file`` funnels the data through one task and is meant for small outputs only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).parquet(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False, compression: str | None = None) -> None:
    """Write CSV with a header row; ``single_file`` (small outputs only) funnels the rows through one task."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def sink_repartitioned(df: DataFrame, path: str, n: int = 6) -> None:
    """Write exactly ``n`` Parquet files of near-equal row counts; fails if ``path`` exists.

    Round-robin repartitioning deals rows out evenly, so file sizes differ
    by at most one row per file.
    """
    df.repartition(n).write.mode("errorifexists").parquet(path)


def sink_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    cluster_by: list[str] | None = None,
) -> None:
    """Write one folder per value of ``partition_column``, replacing only the folders written.

    Rows are rebalanced on the partition column: AQE sizes the shuffle
    partitions near its advisory size, merging small ones and splitting any
    that is too large by size alone, so a date holding a third of the rows,
    even a third made of identical copies, is written by many tasks.  Each
    task sorts by the partition and clustering columns, so its file for a
    date is ordered by them and Parquet statistics can skip row groups.
    """
    keys = [partition_column, *(cluster_by or [])]
    laid_out = df.hint("rebalance", partition_column).sortWithinPartitions(*keys)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


@contextmanager
def side_by_side(spark: SparkSession, files: int):
    """Temporarily let each task of a partitioned write keep so many files open.

    Otherwise a task sorts its rows to write one folder after the other, which
    takes memory for all rows of the task.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, files)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def parquet_timestamp_type(spark: SparkSession, kind: str = "TIMESTAMP_MICROS"):
    """Temporarily choose how zoned timestamps are written to Parquet.

    Zoneless timestamps are always written as 64-bit microseconds; this
    setting decides zoned ones, which Spark writes as INT96 by default.
    """
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, kind)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def sink_parquet_micros(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet with every timestamp stored as 64-bit microseconds."""
    with parquet_timestamp_type(df.sparkSession):
        df.write.mode(mode).parquet(path)
