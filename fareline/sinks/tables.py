"""Catalog tables: create, append by position, conform names, widen on append, merge by key.

Tables are plain Parquet folders registered in the catalog.  Without a
table format there is no ``MERGE`` or in-place rewrite of a table that is
being read, so a merge writes the new content to a fresh folder and then
repoints the table at it; that is safe for one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.operators.dedup import first_per_key
from fareline.storage import path_exists, remove_own_output

# Conformed names for raw trip columns exported under other names.
CONFORMED_NAMES = {
    "vendor_id": "VendorID",
    "rate_code": "RatecodeID",
    "imp_surcharge": "improvement_surcharge",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
}


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_as(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Create (or replace) table ``name`` holding ``df``, its files at ``path``; the namespace is created if missing."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def insert_append(spark: SparkSession, name: str, df: DataFrame, path: str) -> None:
    """Append ``df`` to table ``name`` (files at ``path``) matching columns by position.

    The catalog entry is pointed at ``path`` first, so rows written earlier,
    by this or another session, stay, and an entry left pointing elsewhere
    is never appended to.  The table is created on first use.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if path_exists(spark, path):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        df.write.insertInto(name)
    else:
        create_table_as(spark, name, df, path)


def conform_trip_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename exported trip columns to the names staging expects; ``prefix`` is ``lpep_`` or ``tpep_``."""
    mapping = dict(CONFORMED_NAMES)
    mapping["pickup_datetime"] = f"{prefix}pickup_datetime"
    mapping["dropoff_datetime"] = f"{prefix}dropoff_datetime"
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder whose files may carry different columns, read with the union of them."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_evolving(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path``, widening its schema for new columns.

    Columns the table already has are cast to the stored types; rows stored
    before a column arrived read NULL in it.  Returns the table afterwards.
    """
    types = dict(read_widened(spark, path).dtypes) if path_exists(spark, path) else {}
    aligned = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    aligned.write.mode("append").parquet(path)
    return read_widened(spark, path)


def merge_upsert(
    spark: SparkSession,
    table_root: str,
    current: DataFrame | None,
    updates: DataFrame,
    key: Sequence[str],
) -> tuple[DataFrame, str]:
    """Replace whole rows whose ``key`` matches, insert the rest, widen the schema.

    NULL keys are rejected; repeated keys within ``updates`` keep one row
    (the smallest by all other columns), so reapplying the same updates
    changes nothing.  The merged table is written to a new folder under
    ``table_root``; returns it and its path.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    # NULL keys are counted while the merge is written, so the check costs no extra pass.
    check = Observation(f"merge_keys_{uuid.uuid4().hex[:8]}")
    incoming = first_per_key(updates.observe(check, F.count_if(any_null).alias("null_keys")), list(key))
    if current is None:
        merged = incoming
    else:
        kept = current.join(incoming.select(*key), list(key), "left_anti")
        merged = kept.unionByName(incoming, allowMissingColumns=True)
    path = f"{table_root}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(path)
    if check.get["null_keys"]:
        remove_own_output(spark, path)
        raise ValueError(f"merge keys {list(key)} must not be NULL")
    return spark.read.parquet(path), path


def external_table(spark: SparkSession, name: str, uri: str, fmt: str = "parquet") -> DataFrame:
    """Drop and recreate table ``name`` over files that stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{uri}'")
    return spark.table(name)


def load_replace(
    spark: SparkSession,
    name: str,
    uri: str | list[str],
    path: str,
    fmt: str = "parquet",
    schema=None,
) -> DataFrame:
    """Replace table ``name`` (files at ``path``) with the content of Parquet files or globbed CSV files.

    CSV is read with ``schema`` applied by position, its header skipped.
    """
    if fmt == "csv":
        if schema is None:
            raise ValueError("a CSV load needs a schema")
        df = spark.read.schema(schema).option("header", True).csv(uri)
    else:
        df = spark.read.format(fmt).load(uri)
    return create_table_as(spark, name, df, path)


def rename_table_columns(spark: SparkSession, name: str, mapping: dict[str, str], root: str) -> DataFrame:
    """Conform a stored table's column names.

    Plain Parquet tables cannot rename columns in place, and a table cannot
    be overwritten while it is read, so the renamed rows are written to a
    new folder under ``root`` and the table is repointed there.
    """
    current = spark.table(name)
    present = {k: v for k, v in mapping.items() if k in current.columns}
    renamed = current.withColumnsRenamed(present) if present else current
    path = f"{root}/v-{uuid.uuid4().hex[:12]}"
    renamed.write.mode("errorifexists").parquet(path)
    return external_table(spark, name, path)


def materialize(spark: SparkSession, name: str, df: DataFrame, kind: str = "view", path: str | None = None) -> DataFrame:
    """Keep a model as a ``view`` (re-run on every read) or a stored ``table`` (files at ``path``)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a stored table needs a path")
        return create_table_as(spark, name, df, path)
    raise ValueError("kind must be 'view' or 'table'")
