"""Exactly-once stream sinks built on ``foreachBatch``.

Spark replays a micro-batch after a failure, so every sink here is
idempotent: writing the same batch twice leaves the same table.

* ``KeyedUpsert`` keeps one row per key.  Each batch's changed rows replace
  the stored rows with the same key; the merged table is written as the
  version of that batch id (a ``batch_id=`` folder, replaced on replay),
  or, for tables partitioned by day, only the touched days get a new version.
  Versions this run wrote are deleted once two newer ones exist.
* ``AppendOnce`` appends rows whose key is not stored yet; a replayed batch
  finds its rows stored and adds nothing.  Keys are (topic partition,
  offset), and the lookup only reads stored rows in the batch's offset
  range per partition, so it stays cheap as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.storage import path_exists, remove_own_output

VERSION_COLUMN = "batch_id"

# Partition column of keyed tables rewritten partition by partition.
PART_COLUMN = "part"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def drop_superseded(spark: SparkSession, root: str, written: list[int], batch_id: int) -> None:
    """Remember the version just written; delete this run's versions older than the previous one.

    The newest two stay, so a reader that listed the table a moment ago
    still finds its files.  Versions left by earlier runs are not touched.
    """
    if batch_id not in written:
        written.append(batch_id)
    while len(written) > 2:
        old = written.pop(0)
        remove_own_output(spark, f"{root}/{VERSION_COLUMN}={old}")


def _version_exists(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{root}/{VERSION_COLUMN}={batch_id}")


def stored_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The partitioned files under ``root``; None before any rows have been written."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/*=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return spark.read.parquet(root) if found else None


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a keyed table, or None before the first batch."""
    versions = stored_versions(spark, root)
    if versions is None:
        return None
    newest = versions.agg(F.max(VERSION_COLUMN)).scalar()
    return versions.where(F.col(VERSION_COLUMN) == newest).drop(VERSION_COLUMN)


def latest_parts(versions: DataFrame) -> DataFrame:
    """Of every partition the rows of its newest version."""
    newest = versions.groupBy(PART_COLUMN).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    return versions.join(newest, [PART_COLUMN, VERSION_COLUMN]).drop(VERSION_COLUMN)


class KeyedUpsert:
    """``foreachBatch`` sink that upserts each batch's rows into a table keyed by ``keys``.

    Rows arriving in update mode carry the key's current absolute values, so
    replacing stored rows by key is idempotent.  Without ``partition_by`` the
    merged table is written as the version of the batch (for tables bounded
    by their key space, such as zone pairs).  With ``partition_by`` (a
    column expression, e.g. the window's day) only the partitions the batch
    touches are read, merged and written as new versions, so a batch costs what
    it changes, not the size of the table.  The earlier version stays until the
    new one is complete, so a batch that was interrupted starts again from it.
    """

    def __init__(self, root: str, keys: Sequence[str], transform=None, partition_by: Column | None = None):
        self.root = root
        self.keys = list(keys)
        self.transform = transform
        self.partition_by = partition_by
        self._written: list[int] = []
        self._parts: dict[str, list[int]] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.transform is not None:
            batch = self.transform(batch)
        if self.partition_by is None:
            self._rewrite_version(batch, batch_id)
        else:
            self._rewrite_partitions(batch, batch_id)

    def _merge(self, current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        kept = current.join(batch, _null_safe_on(current, batch, self.keys), "left_anti")
        return kept.unionByName(batch)

    def _rewrite_version(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _version_exists(spark, self.root, batch_id):
            # A version folder appears only when its write commits: this batch is already
            # applied, possibly by an earlier run, so it is left alone.
            return
        merged = self._merge(latest_version(spark, self.root), batch)
        (
            merged.withColumn(VERSION_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION_COLUMN)
            .parquet(self.root)
        )
        drop_superseded(spark, self.root, self._written, batch_id)

    def _rewrite_partitions(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn(PART_COLUMN, self.partition_by).persist()
        try:
            # Partitions touched by this batch: one value per day it covers.
            touched = [r[0] for r in tagged.select(PART_COLUMN).distinct().collect()]
            current = stored_versions(spark, self.root)
            if current is not None:
                # A replayed batch starts from what stood before it.
                before = current.where(F.col(PART_COLUMN).isin(touched) & (F.col(VERSION_COLUMN) < batch_id))
                current = latest_parts(before)
            merged = self._merge(current, tagged).withColumn(VERSION_COLUMN, F.lit(batch_id).cast("bigint"))
            # One task per partition value keeps one file per day; a day of keyed
            # rows (windows x zones) is small.
            (
                merged.repartition(F.col(PART_COLUMN))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART_COLUMN, VERSION_COLUMN)
                .parquet(self.root)
            )
        finally:
            tagged.unpersist()
        for part in touched:
            drop_superseded(spark, f"{self.root}/{PART_COLUMN}={part}", self._parts.setdefault(str(part), []), batch_id)

    def table(self, spark: SparkSession) -> DataFrame | None:
        if self.partition_by is None:
            return latest_version(spark, self.root)
        versions = stored_versions(spark, self.root)
        return None if versions is None else latest_parts(versions).drop(PART_COLUMN)


class Overwrite:
    """``foreachBatch`` sink that replaces the table with each batch's complete result."""

    def __init__(self, root: str):
        self.root = root
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if _version_exists(batch.sparkSession, self.root, batch_id):
            return
        batch.withColumn(VERSION_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(VERSION_COLUMN).parquet(self.root)
        drop_superseded(batch.sparkSession, self.root, self._written, batch_id)

    def table(self, spark: SparkSession) -> DataFrame | None:
        return latest_version(spark, self.root)


class AppendOnce:
    """``foreachBatch`` sink appending rows whose (partition, offset) is not stored yet."""

    def __init__(self, path: str, partition: str = "partition", offset: str = "offset"):
        self.path = path
        self.partition = partition
        self.offset = offset

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = [self.partition, self.offset]
        fresh = batch.dropDuplicates(keys)
        stored = stored_versions(spark, self.path)
        if stored is not None:
            # Offset range of this batch per topic partition: one row per partition.
            ranges = fresh.groupBy(self.partition).agg(F.min(self.offset).alias("lo"), F.max(self.offset).alias("hi")).collect()
            window = F.lit(False)
            for r in ranges:
                window = window | (
                    (F.col(self.partition) == r[self.partition]) & F.col(self.offset).between(r["lo"], r["hi"])
                )
            seen = stored.where(window).select(*keys)
            fresh = fresh.join(seen, keys, "left_anti")
        fresh.write.mode("append").partitionBy(self.partition).parquet(self.path)

    def table(self, spark: SparkSession) -> DataFrame | None:
        return stored_versions(spark, self.path)
