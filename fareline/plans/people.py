"""Person-record loads: appending with schema evolution and merging by id.

The feed holds several loads stacked together, each tagged ``load_no``.
A load's columns are the ones that have arrived by then: a column with no
value in this or any earlier load is not part of it yet, so the first
load that carries it widens the stored table.  Loads are applied in
order, each as one distributed write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.dedup import first_per_key
from fareline.sinks.tables import append_evolving, merge_upsert, read_widened
from fareline.sources.files import read_table
from fareline.storage import Warehouse, fresh_dir, remove_own_output

log = logging.getLogger(__name__)

# Stored column names, in table order.
PEOPLE_COLUMNS = ["id", "name", "age", "city", "occupation", "load_no"]

# Feed columns every load carries.
KEY_COLUMNS = ["id", "load_no"]


def person_records(batches: DataFrame) -> DataFrame:
    """The feed with lower-cased names and only the stored columns."""
    lowered = batches.toDF(*[c.lower() for c in batches.columns])
    return lowered.select(*[c for c in PEOPLE_COLUMNS if c in lowered.columns])


def split_loads(batches: DataFrame) -> list[tuple[int, DataFrame]]:
    """Each load in order, with the columns that have arrived by that load.

    One aggregation counts non-NULL values per load and column; the result
    has one row per load.
    """
    records = person_records(batches)
    optional = [c for c in records.columns if c not in KEY_COLUMNS]
    filled = (
        records.groupBy("load_no")
        .agg(*[F.count(F.col(c)).alias(c) for c in optional])
        .orderBy("load_no")
        .collect()
    )
    arrived: set[str] = set()
    loads = []
    for row in filled:
        arrived |= {c for c in optional if row[c] > 0}
        cols = [c for c in records.columns if c in KEY_COLUMNS or c in arrived]
        loads.append((row["load_no"], records.where(F.col("load_no") == row["load_no"]).select(*cols)))
    return loads


def _ordered(df: DataFrame, records: DataFrame) -> DataFrame:
    """All person columns; one that no load brought is NULL, with its type in ``records``."""
    missing = lambda c: F.lit(None).cast(records.schema[c].dataType).alias(c)
    return df.select(*[F.col(c) if c in df.columns else missing(c) for c in PEOPLE_COLUMNS])


def people_append_evolving(spark: SparkSession, batches: DataFrame, path: str) -> tuple[DataFrame, list[tuple[int, int | None]]]:
    """Append every load to the table at ``path``; returns the table and the age sum after each load."""
    records = person_records(batches)
    ages = {r.load_no: r.age for r in records.groupBy("load_no").agg(F.sum("age").alias("age")).collect()}
    sums = []
    total = None
    for load_no, frame in split_loads(batches):
        append_evolving(spark, path, frame)
        if ages[load_no] is not None:
            total = (total or 0) + ages[load_no]
        sums.append((load_no, total))
        log.info("after load %s: age sum %s", load_no, total)
    return _ordered(read_widened(spark, path), records), sums


def people_merge_upsert(spark: SparkSession, batches: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Merge every load into a table keyed by id under ``root``; returns the table and its current folder.

    Each load's merged table is a new folder; the folder it replaces was
    written earlier in this same call and is deleted once the new one is
    complete.
    """
    current, path = None, None
    for _, frame in split_loads(batches):
        previous = path
        current, path = merge_upsert(spark, root, current, frame, ["id"])
        if previous is not None:
            remove_own_output(spark, previous)
    return _ordered(current, person_records(batches)), path


def run_people_append_evolving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the person loads, in order, to a new stored table and return it."""
    path = fresh_dir(spark, "people-append")
    table, _ = people_append_evolving(spark, read_table(spark, source_dir, "person_batches"), path)
    return table


def run_people_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the person loads, in order, into a new stored table keyed by id; the catalog table ``people`` points at it."""
    root = fresh_dir(spark, "people-merge")
    table, path = people_merge_upsert(spark, read_table(spark, source_dir, "person_batches"), root)
    Warehouse.for_input(spark, source_dir).repoint("people", path)
    return table


# What makes up a version of a person's record.
VERSION_VALUES = ["name", "age", "city", "occupation"]


def _applied(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the loads that are completely in the history at ``root``, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/load=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("load=")) for f in found)


def _history(spark: SparkSession, root: str, loads: list[int]) -> DataFrame:
    """Versions closed by any of ``loads``, and those current after the last."""
    stored = spark.read.option("basePath", root).parquet(*[f"{root}/load={n}" for n in loads])
    return stored.where((F.col("is_current") == 0) | (F.col("load") == loads[-1]))


def versions(records: DataFrame) -> DataFrame:
    """Runs of equal values in the ``records`` of each id, by time, with ``valid_from`` and ``valid_to``.

    Of differing records with one id and time, the smallest by its values counts.
    """
    once = first_per_key(records, ["id", "valid_from"])
    in_order = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*VERSION_VALUES)
    begins = once.withColumn("begins", (F.row_number().over(in_order) == 1) | ~values.eqNullSafe(F.lag(values).over(in_order)))
    return begins.where("begins").select("id", *VERSION_VALUES, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def people_history(spark: SparkSession, batches: DataFrame, root: str) -> DataFrame:
    """Apply the loads of ``batches``, one by one, to the history table at ``root`` and return it.

    One row per version of a person's record: its values, ``valid_from``, and
    ``valid_to``, NULL for the current one.  A load continues the versions that
    are current, and writes those it closes and those current after it into a
    folder of its own, which counts once it is complete.  So a load that was
    interrupted is repeated, and one that is given again changes nothing.
    """
    lowered = batches.toDF(*[c.lower() for c in batches.columns])
    records = lowered.select("id", *VERSION_VALUES, F.col("loaded_at").cast("timestamp_ntz").alias("valid_from"), "load_no")
    applied = _applied(spark, root)
    new = records.where(~F.col("load_no").isin(applied)) if applied else records
    # Each load is read from its own folder, not from the whole feed.
    staged = fresh_dir(spark, "people-loads")
    new.write.partitionBy("load_no").parquet(staged)
    written = []
    for load in sorted(r.load_no for r in new.select("load_no").distinct().collect()):
        incoming = spark.read.schema(records.drop("load_no").schema).parquet(f"{staged}/load_no={load}")
        if applied:
            current = _history(spark, root, applied).where("is_current = 1")
            incoming = incoming.unionByName(current.select(*incoming.columns))
        made = versions(incoming).withColumn("is_current", F.col("valid_to").isNull().cast("int"))
        made.write.mode("overwrite").partitionBy("is_current").parquet(f"{root}/load={load}")
        applied.append(load)
        written.append(load)
        if len(written) > 2:
            # Two later tables of current versions exist.
            remove_own_output(spark, f"{root}/load={written[-3]}/is_current=1")
    if not applied:
        return versions(records.drop("load_no"))
    return _history(spark, root, applied).select("id", *VERSION_VALUES, "valid_from", "valid_to")


def run_people_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each person's record, with the time from which it held and the time it was replaced."""
    return people_history(spark, read_table(spark, source_dir, "person_batches"), fresh_dir(spark, "people-history"))


def age_total(df: DataFrame, mode: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum("age").cast("bigint").alias("age_total")).select(
        F.lit(mode).alias("mode"), "rows", "age_total"
    )


def run_people_age_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and age sum after appending all loads and after merging them by id."""
    appended = run_people_append_evolving(spark, source_dir)
    merged = run_people_merge_upsert(spark, source_dir)
    return age_total(appended, "append").unionByName(age_total(merged, "merge"))
