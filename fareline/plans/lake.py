"""Load pipelines and table layouts: from raw files to the lake and the warehouse.

Each pipeline is one lazy plan per output.  The checks a load must pass
(rows loaded, no zero passengers left, renamed columns) are gathered with
``observe`` while the data is being written, so they cost no extra pass.
Outputs that must read back equal to what was returned are returned by
reading them back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from fareline.functions.casts import lenient_int, parse_timestamp, strict_int
from fareline.functions.names import lower_underscore, snake_case
from fareline.operators.aggregates import count_rows_from_footers, distinct_values
from fareline.operators.cleaning import filter_pickup_dates, filter_valid_trips, positive
from fareline.operators.medians import impute_median
from fareline.operators.quality import DataTestFailure, require_not_empty
from fareline.plans.analytics import MANIFEST_NUMERIC
from fareline.sinks.files import sink_csv, sink_parquet, sink_parquet_micros, sink_partitioned, sink_repartitioned
from fareline.sinks.jdbc import sink_jdbc
from fareline.sinks.tables import conform_trip_columns, create_table_as, external_table, insert_append, table_exists
from fareline.sources.files import read_table, rows_per_file, table_path
from fareline.storage import Warehouse, dataset_tag, fresh_dir, storage_root

log = logging.getLogger(__name__)


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """The lake folder for outputs derived from the feeds in ``source_dir``."""
    return f"{storage_root(spark)}/lake/{dataset_tag(source_dir)}"


def rename_columns(df: DataFrame, rule) -> tuple[DataFrame, int]:
    """Rename every column by ``rule``; returns the frame and how many names changed."""
    names = [rule(c) for c in df.columns]
    changed = sum(a != b for a, b in zip(df.columns, names))
    return df.toDF(*names), changed


# -- load into a database ------------------------------------------------------


def load_trips_to_database(
    spark: SparkSession,
    trips: DataFrame,
    table: str,
    mode: str = "replace",
    url: str | None = None,
    properties: dict[str, str] | None = None,
    path: str | None = None,
) -> tuple[DataFrame, int]:
    """Load trips into a database table and report the rows loaded.

    With a JDBC ``url`` the rows go to that database in batches; without one
    they go to the catalog table ``table`` stored at ``path``.  ``replace``
    (the default) replaces the table, ``append`` adds the rows again.  The
    count is observed during the write itself.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    obs = Observation("loaded")
    counted = trips.observe(obs, F.count(F.lit(1)).alias("rows"))
    if url is not None:
        sink_jdbc(counted, url, table, mode, properties)
    elif mode == "replace":
        create_table_as(spark, table, counted, path)
    else:
        insert_append(spark, table, counted, path)
    rows = int(obs.get["rows"])
    log.info("loaded %d rows into %s", rows, table)
    return trips, rows


def etl_csv_to_database(
    spark: SparkSession,
    path: str,
    table: str,
    if_exists: str = "replace",
    datetime_fields: tuple[str, ...] = ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    url: str | None = None,
    properties: dict[str, str] | None = None,
    table_path_: str | None = None,
) -> int:
    """Load a plain or gzip CSV trip file into a database table and return the rows loaded.

    Types are inferred over the whole file and the named columns parsed as
    timestamps; a gzip file is read by one task, then spread over the
    cluster before the write.
    """
    from fareline.sources.files import scan_csv_inferred

    trips = scan_csv_inferred(spark, path, datetime_fields)
    if path.endswith(".gz"):
        trips = trips.repartition(spark.sparkContext.defaultParallelism)
    _, rows = load_trips_to_database(spark, trips, table, if_exists, url, properties, table_path_)
    return rows


def run_load_trips_to_database(spark: SparkSession, source_dir: str, mode: str = "replace") -> DataFrame:
    """Load the green trip file into the table ``trips_db.green_taxi_data`` and return the loaded rows."""
    raw = read_table(spark, source_dir, "green_trips")
    trips = raw.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime")})
    wh = Warehouse.for_input(spark, source_dir, database="trips_db")
    name = wh.qualified("green_taxi_data")
    load_trips_to_database(spark, trips, name, mode, path=wh.path("green_taxi_data"))
    stored = spark.table(name)
    return stored if mode == "replace" else trips


# -- clean into the lake ---------------------------------------------------------


@dataclass
class CleanReport:
    """Figures of one clean load; per-file rows and vendor ids are stored as small tables."""

    files: int = 0
    rows_in: int = 0
    rows_out: int = 0
    renamed_columns: int = 0
    vendor_ids: int = 0
    files_path: str = ""
    vendor_ids_path: str = ""


def clean_green_trips(raw: DataFrame) -> tuple[DataFrame, int]:
    """Trips with passengers and distance, snake-case names, and the pickup date added."""
    valid = filter_valid_trips(raw)
    renamed, changed = rename_columns(valid, snake_case)
    return renamed.withColumn("lpep_pickup_date", F.to_date("lpep_pickup_datetime")), changed


def etl_clean_trips(
    spark: SparkSession, raw: DataFrame, out_dir: str, partitioned: bool = True
) -> tuple[DataFrame, CleanReport]:
    """Clean trips and write a flat and a pickup-date-partitioned Parquet copy under ``out_dir``.

    Fails when the load is empty or when a zero or missing passenger count
    or distance survives the filter.  With ``partitioned=False`` only the
    flat copy is written.  A rerun replaces the date folders it
    writes and leaves the others.
    """
    require_not_empty(raw, "trip load")
    report = CleanReport(files_path=f"{out_dir}/_report/rows_per_file", vendor_ids_path=f"{out_dir}/_report/vendor_ids")
    rows_per_file(raw).write.mode("overwrite").parquet(report.files_path)
    files = spark.read.parquet(report.files_path).agg(F.count(F.lit(1)), F.sum("rows")).first()
    report.files, report.rows_in = int(files[0]), int(files[1] or 0)
    cleaned, report.renamed_columns = clean_green_trips(raw)
    obs = Observation("clean")
    watched = cleaned.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~positive(F.col("passenger_count")) | ~positive(F.col("trip_distance"))).alias("bad"),
    )
    flat = f"{out_dir}/flat"
    sink_parquet(watched, flat)
    m = obs.get
    report.rows_out = int(m["rows"])
    if m["bad"]:
        raise DataTestFailure(f"{m['bad']} rows with zero or missing passengers or distance remain")
    stored = spark.read.parquet(flat)
    distinct_values(stored, "vendor_id").write.mode("overwrite").parquet(report.vendor_ids_path)
    report.vendor_ids = spark.read.parquet(report.vendor_ids_path).count()
    if partitioned:
        sink_partitioned(stored, f"{out_dir}/by_date", "lpep_pickup_date")
    log.info("clean load: %s", report)
    return stored, report


def run_clean_green_trips_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the green trips into the lake, flat and by pickup date; returns the cleaned rows."""
    raw = read_table(spark, source_dir, "green_trips")
    stored, _ = etl_clean_trips(spark, raw, f"{lake_root(spark, source_dir)}/green_clean")
    return stored


# -- lake to warehouse -------------------------------------------------------------


def etl_lake_to_warehouse(spark: SparkSession, uri: str, table: str, path: str) -> DataFrame:
    """Read trip Parquet from ``uri``, lower-case its names with underscores, append to ``table`` by position.

    The table (files at ``path``) is created on first use; appends never
    deduplicate, so a rerun adds the rows again.  Returns the appended rows.
    """
    renamed, _ = rename_columns(spark.read.parquet(uri), lower_underscore)
    insert_append(spark, table, renamed, path)
    return renamed


def run_lake_trips_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the green trip Parquet, names lower-cased, to ``trips_dw.green_taxi_lake``; returns the appended rows.

    The append is by column position and never deduplicates, so each run
    adds another full copy.
    """
    wh = Warehouse.for_input(spark, source_dir)
    return etl_lake_to_warehouse(
        spark, table_path(source_dir, "green_trips"), wh.qualified("green_taxi_lake"), wh.path("green_taxi_lake")
    )


# -- consolidate a year ------------------------------------------------------------


def etl_consolidate_year(spark: SparkSession, paths: list[str], out_path: str) -> tuple[DataFrame, dict]:
    """Stack monthly files by name (widening differing types), snake-case the names,
    profile both timestamp ranges and write one dataset with microsecond timestamps."""
    from fareline.sources.files import scan_parquet_months

    months = scan_parquet_months(spark, paths)
    require_not_empty(months, "year load")
    renamed, _ = rename_columns(months, snake_case)
    # The timestamp profile is gathered while the dataset is written: no extra pass.
    obs = Observation("year_profile")
    watched = renamed.observe(
        obs,
        F.min("lpep_pickup_datetime").alias("min_pickup"),
        F.max("lpep_pickup_datetime").alias("max_pickup"),
        F.min("lpep_dropoff_datetime").alias("min_dropoff"),
        F.max("lpep_dropoff_datetime").alias("max_dropoff"),
    )
    sink_parquet_micros(watched, out_path)
    profile = dict(obs.get)
    log.info("timestamp profile: %s", profile)
    return spark.read.parquet(out_path), profile


def etl_consolidate_year_files(spark: SparkSession, template: str, year: int, out_path: str) -> tuple[DataFrame, dict]:
    """Consolidate the twelve monthly files of ``year`` named by ``template`` (``{year}``, ``{month:02d}``)."""
    from fareline.sources.files import month_paths

    return etl_consolidate_year(spark, month_paths(template, year, range(1, 13)), out_path)


def run_consolidate_green_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate the green trip files into one dataset in the lake and return its rows."""
    out = f"{lake_root(spark, source_dir)}/green_year"
    stored, _ = etl_consolidate_year(spark, [table_path(source_dir, "green_trips")], out)
    return stored


# -- monthly CSV exports --------------------------------------------------------------

# Declared types of the yellow exports, by column name.
YELLOW_CSV_TYPES = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}


def csv_months_to_lake(
    spark: SparkSession, paths: str | list[str], out_path: str, dtypes: dict[str, str] = YELLOW_CSV_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Load monthly CSV exports, plain or gzip, into one Parquet dataset at ``out_path``, a new folder.

    Returns the stored rows and the rows of each file, which are logged.  The
    load fails, and leaves no dataset, when there is nothing to load and when a
    value does not fit its declared type.
    """
    from fareline.sources.files import scan_csv_typed

    trips = scan_csv_typed(spark, paths, dtypes)
    files = spark.createDataFrame(rows_per_file(trips).collect(), "file_path string, rows long")
    require_not_empty(files, "CSV load")
    for r in files.collect():
        log.info("%d rows in %s", r.rows, r.file_path)
    trips.select(*dtypes).write.parquet(out_path)
    return spark.read.parquet(out_path), files


# -- raw warehouse tables -----------------------------------------------------------

# Warehouse names and types of the for-hire columns, in file order.
FHV_WAREHOUSE_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("lpep_pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "timestamp"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("sr_flag", "string"),
    ("affiliated_base_number", "string"),
]


def fhv_warehouse_layout(raw: DataFrame) -> DataFrame:
    """For-hire rows by position with the warehouse's names and declared types."""
    cols = []
    for (name, kind), src in zip(FHV_WAREHOUSE_COLUMNS, raw.columns):
        c = F.col(src)
        if kind == "timestamp":
            c = parse_timestamp(c)
        elif kind == "bigint":
            c = lenient_int(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def run_build_raw_trip_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the raw green, yellow and for-hire tables in ``trips_dw``; returns rows per table."""
    wh = Warehouse.for_input(spark, source_dir)
    tables = {
        "green_tripdata": conform_trip_columns(read_table(spark, source_dir, "green_trips"), "lpep_"),
        "yellow_tripdata": conform_trip_columns(read_table(spark, source_dir, "yellow_trips"), "tpep_"),
        "fhv_tripdata": fhv_warehouse_layout(read_table(spark, source_dir, "fhv_trips")),
    }
    counts = []
    for name, df in tables.items():
        wh.save_table(df, name)
        # Stored row counts come from the Parquet footers, so no table is scanned again.
        counts.append((name, count_rows_from_footers(spark, wh.folder(name))))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# -- six even files -------------------------------------------------------------------

# The for-hire schema applied by position.
FHV_BATCH_SCHEMA = StructType(
    [
        StructField("dispatching_base_num", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("SR_Flag", StringType()),
        StructField("Affiliated_base_number", StringType()),
    ]
)


def apply_schema_by_position(raw: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns by position and convert text to the declared types; unreadable values give NULL."""
    cols = []
    for f, src in zip(schema.fields, raw.columns):
        c = F.col(src)
        if isinstance(f.dataType, TimestampNTZType):
            c = parse_timestamp(c)
        elif isinstance(f.dataType, IntegerType):
            c = strict_int(c).try_cast("int")
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def run_fhv_even_file_export(spark: SparkSession, source_dir: str, files: int = 6) -> DataFrame:
    """Write the for-hire feed with its declared schema as six even Parquet files in a new folder."""
    out = fresh_dir(spark, "fhv-export")
    sink_repartitioned(apply_schema_by_position(read_table(spark, source_dir, "fhv_trips"), FHV_BATCH_SCHEMA), out, files)
    return spark.read.parquet(out)


# -- partitioned and clustered layout --------------------------------------------------


PARTITIONED_TRIPS = "green_trips_partitioned"


def partition_cluster_trips(trips: DataFrame, path: str) -> None:
    """Store trips partitioned by pickup date, ordered by pickup location inside each date."""
    dated = trips.withColumn("lpep_pickup_date", F.to_date("lpep_pickup_datetime"))
    sink_partitioned(dated, path, "lpep_pickup_date", cluster_by=["PULocationID", "lpep_pickup_datetime"])


def _files_digest(trips: DataFrame) -> str:
    """A number that changes when a file behind ``trips`` does; reads no columns."""
    files = trips.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def run_partition_cluster_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the green trips partitioned by pickup date and clustered by pickup location; returns its rows.

    The layout is written to a new folder, and the table reads it once it is complete.
    """
    wh = Warehouse.for_input(spark, source_dir)
    trips = read_table(spark, source_dir, "green_trips")
    digest = _files_digest(trips)
    path = f"{fresh_dir(spark, 'green-trips-partitioned')}/rows"
    partition_cluster_trips(trips, path)
    wh.repoint(PARTITIONED_TRIPS, path)
    name = wh.qualified(PARTITIONED_TRIPS)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('source_files' = '{digest}')")
    return spark.table(name)


def partitioned_trips_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date-partitioned green trip table of ``source_dir``; stored anew if it is missing or the feed has changed."""
    name = Warehouse.for_input(spark, source_dir).qualified(PARTITIONED_TRIPS)
    if table_exists(spark, name):
        stored = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'source_files'").first()
        if stored and stored.value == _files_digest(read_table(spark, source_dir, "green_trips")):
            return spark.table(name)
    return run_partition_cluster_trips(spark, source_dir)


def pickup_locations_between(trips: DataFrame, first: str, last: str, date_column: str | None = None) -> DataFrame:
    """Sorted distinct pickup locations of trips picked up from ``first`` to ``last``."""
    within = filter_pickup_dates(trips, "lpep_pickup_datetime", first, last, date_column)
    return within.select("PULocationID").distinct().orderBy(F.col("PULocationID").asc_nulls_first())


def run_pickup_locations_between(spark: SparkSession, source_dir: str, first: str = "2021-03-01", last: str = "2021-03-15") -> DataFrame:
    """Answer on the plain and on the partitioned layout, check they agree, return the partitioned answer."""
    plain = pickup_locations_between(read_table(spark, source_dir, "green_trips"), first, last)
    part = pickup_locations_between(partitioned_trips_table(spark, source_dir), first, last, "lpep_pickup_date")
    left, right = plain.withColumn("plain", F.lit(True)), part.withColumn("part", F.lit(True))
    both = left.join(right, left["PULocationID"].eqNullSafe(right["PULocationID"]), "full")
    if both.where("plain is null or part is null").limit(1).count():
        raise DataTestFailure("the partitioned layout answers differently from the plain table")
    return part


# -- external and native tables -------------------------------------------------------------


def run_external_trips_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the green trip files as an external table, load a native copy, and profile both."""
    wh = Warehouse.for_input(spark, source_dir)
    ext = wh.qualified("green_trips_external")
    external_table(spark, ext, table_path(source_dir, "green_trips"))
    native = wh.save_table(spark.table(ext), "green_trips_native")
    out = None
    for kind, df in (("external", spark.table(ext)), ("native", native)):
        prof = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("PULocationID").alias("pickup_locations")
        ).select(F.lit(kind).alias("table_kind"), "rows", "pickup_locations")
        out = prof if out is None else out.unionByName(prof)
    return out


# -- imputation --------------------------------------------------------------------------------


def etl_impute_numeric(spark: SparkSession, manifest: DataFrame, columns: list[str], out_path: str) -> DataFrame:
    """Keep ``columns``, fill their gaps with upper medians, write CSV with a header; returns the rows read back."""
    numeric = manifest.select(*columns)
    filled = impute_median(numeric, columns)
    sink_csv(filled, out_path)
    ddl = ", ".join(f"`{c}` {t}" for c, t in numeric.dtypes)
    return spark.read.schema(ddl).option("header", True).csv(out_path)


def etl_impute_numeric_csv(spark: SparkSession, path: str, columns: list[str], out_path: str) -> DataFrame:
    """Read a CSV with inferred types, keep ``columns``, fill gaps with upper medians and write CSV."""
    from fareline.sources.files import scan_csv_inferred

    return etl_impute_numeric(spark, scan_csv_inferred(spark, path), columns, out_path)


def run_impute_manifest_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the manifest's numeric gaps with upper medians and write them as CSV in the lake."""
    out = f"{lake_root(spark, source_dir)}/manifest_filled_csv"
    return etl_impute_numeric(spark, read_table(spark, source_dir, "passenger_manifest"), MANIFEST_NUMERIC, out)
