"""Load pipelines and table layouts: results against DuckDB statements, and the files they leave."""

from __future__ import annotations

import glob
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.operators.quality import DataTestFailure
from fareline.plans import lake
from fareline.plans import lake_sql as ref
from fareline.sources.files import read_table
from fareline.storage import fresh_dir
from tests.compare import assert_same_rows, duck_rows

PIPELINES = {
    "load_trips_to_database": (lake.run_load_trips_to_database, ref.LOAD_TRIPS_TO_DATABASE_SQL),
    "clean_green_trips_to_lake": (lake.run_clean_green_trips_to_lake, ref.CLEAN_GREEN_TRIPS_TO_LAKE_SQL),
    "lake_trips_to_warehouse": (lake.run_lake_trips_to_warehouse, ref.LAKE_TRIPS_TO_WAREHOUSE_SQL),
    "consolidate_green_year": (lake.run_consolidate_green_year, ref.CONSOLIDATE_GREEN_YEAR_SQL),
    "build_raw_trip_tables": (lake.run_build_raw_trip_tables, ref.BUILD_RAW_TRIP_TABLES_SQL),
    "fhv_even_file_export": (lake.run_fhv_even_file_export, ref.FHV_EVEN_FILE_EXPORT_SQL),
    "partition_cluster_trips": (lake.run_partition_cluster_trips, ref.PARTITION_CLUSTER_TRIPS_SQL),
    "external_trips_table": (lake.run_external_trips_table, ref.EXTERNAL_TRIPS_TABLE_SQL),
    "pickup_locations_between": (lake.run_pickup_locations_between, ref.PICKUP_LOCATIONS_BETWEEN_SQL),
    "impute_manifest_medians": (lake.run_impute_manifest_medians, ref.IMPUTE_MANIFEST_MEDIANS_SQL),
}


@pytest.mark.parametrize("name", list(PIPELINES))
def test_pipeline_matches_duckdb(spark, small, name):
    job, sql = PIPELINES[name]
    got = job(spark, small)
    cols, rows = duck_rows(small, sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    assert_same_rows(got.collect(), rows)


@pytest.mark.parametrize("name", list(PIPELINES))
def test_pipeline_on_odd_rows(spark, odd, name):
    job, sql = PIPELINES[name]
    _, rows = duck_rows(odd, sql)
    assert_same_rows(job(spark, odd).collect(), rows)


def test_clean_writes_one_folder_per_date(spark, small):
    raw = read_table(spark, small, "green_trips")
    out = fresh_dir(spark, "clean-test")
    stored, report = lake.etl_clean_trips(spark, raw, out)
    dates = {r[0] for r in stored.select("lpep_pickup_date").distinct().collect()}
    folders = {os.path.basename(p) for p in glob.glob(f"{out}/by_date/lpep_pickup_date=*")}
    assert folders == {f"lpep_pickup_date={d}" for d in dates}
    assert report.renamed_columns == 4
    assert report.rows_in == raw.count()
    back = spark.read.parquet(f"{out}/by_date")
    assert back.count() == stored.count()


def test_clean_fails_on_empty_load(spark, small):
    raw = read_table(spark, small, "green_trips").where(F.lit(False))
    with pytest.raises(Exception):
        lake.etl_clean_trips(spark, raw, fresh_dir(spark, "clean-empty"))


def test_six_even_files_and_no_overwrite(spark, small):
    df = lake.run_fhv_even_file_export(spark, small)
    files = sorted(set(df.inputFiles()))
    assert len(files) == 6
    counts = [pq.ParquetFile(f.replace("file://", "")).metadata.num_rows for f in files]
    assert max(counts) - min(counts) <= max(1, 0.01 * sum(counts))
    target = os.path.dirname(files[0].replace("file://", ""))
    with pytest.raises(Exception):
        lake.sink_repartitioned(df, target, 6)


def test_partitioned_read_prunes_dates(spark, small):
    lake.run_partition_cluster_trips(spark, small)
    table = lake.partitioned_trips_table(spark, small)
    q = lake.pickup_locations_between(table, "2021-03-01", "2021-03-15", "lpep_pickup_date")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(lpep_pickup_date" in plan
    # Rows inside each date folder are ordered by pickup location.
    one = glob.glob(f"{table.inputFiles()[0].replace('file://', '').rsplit('/', 1)[0]}/*.parquet")[0]
    locs = pq.read_table(one, columns=["PULocationID"]).column(0).to_pylist()
    assert locs == sorted(locs)


def test_consolidated_timestamps_are_microseconds(spark, small):
    stored = lake.run_consolidate_green_year(spark, small)
    f = sorted(set(stored.inputFiles()))[0].replace("file://", "")
    t = pq.ParquetFile(f).schema_arrow.field("lpep_pickup_datetime").type
    assert str(t).startswith("timestamp[us")


def test_append_mode_doubles_rows(spark, small):
    first = lake.run_load_trips_to_database(spark, small, "replace").count()
    lake.run_load_trips_to_database(spark, small, "append")
    assert spark.table("trips_db.green_taxi_data").count() == 2 * first


def test_imputed_csv_has_header(spark, small):
    lake.run_impute_manifest_medians(spark, small)
    files = glob.glob(f"{lake.lake_root(spark, small)}/manifest_filled_csv/*.csv")
    with open(sorted(files)[0]) as fh:
        assert fh.readline().strip() == "Age,Fare,Parch,Pclass,SibSp,Survived"


def test_csv_file_to_catalog_table(spark, small):
    folder = fresh_dir(spark, "csv-to-db")
    read_table(spark, small, "green_trips").write.option("header", True).csv(folder)
    rows = lake.etl_csv_to_database(spark, folder, "trips_db.green_from_csv", table_path_=f"{folder}_table")
    stored = spark.table("trips_db.green_from_csv")
    assert rows == stored.count() == read_table(spark, small, "green_trips").count()
    assert dict(stored.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"


def test_year_profile_is_observed_during_the_write(spark, small):
    stored, profile = lake.etl_consolidate_year(spark, [f"{small}/green_trips.parquet"], fresh_dir(spark, "year"))
    raw = read_table(spark, small, "green_trips")
    r = raw.agg(F.min("lpep_pickup_datetime"), F.max("lpep_pickup_datetime"), F.min("lpep_dropoff_datetime"), F.max("lpep_dropoff_datetime")).first()
    assert (profile["min_pickup"], profile["max_pickup"], profile["min_dropoff"], profile["max_dropoff"]) == tuple(r)
    assert stored.count() == raw.count()


def test_tables_of_different_feed_folders_stay_apart(spark, small, medium):
    lake.run_lake_trips_to_warehouse(spark, small)
    lake.run_lake_trips_to_warehouse(spark, medium)
    medium_rows = spark.table("trips_dw.green_taxi_lake").count()
    lake.run_lake_trips_to_warehouse(spark, small)
    small_rows = spark.table("trips_dw.green_taxi_lake").count()
    n_small = read_table(spark, small, "green_trips").count()
    n_medium = read_table(spark, medium, "green_trips").count()
    assert medium_rows % n_medium == 0 and small_rows % n_small == 0
    got = lake.run_pickup_locations_between(spark, medium).count()
    lake.run_pickup_locations_between(spark, small)
    assert lake.run_pickup_locations_between(spark, medium).count() == got


def test_flat_only_clean_writes_no_partitioned_copy(spark, small):
    out = fresh_dir(spark, "clean-flat-only")
    stored, report = lake.etl_clean_trips(spark, read_table(spark, small, "green_trips"), out, partitioned=False)
    assert os.path.isdir(f"{out}/flat") and not os.path.exists(f"{out}/by_date")
    assert report.rows_out == stored.count()
    assert report.vendor_ids == stored.select("vendor_id").distinct().count()


def test_partitioned_layout_follows_its_feed(spark, small):
    feeds = fresh_dir(spark, "shrinking-feed")
    trips = read_table(spark, small, "green_trips")
    trips.write.parquet(f"{feeds}/green_trips.parquet")
    lake.run_pickup_locations_between(spark, feeds)
    fewer = trips.where("lpep_pickup_datetime < timestamp_ntz'2021-03-05'")
    fewer.write.mode("overwrite").parquet(f"{feeds}/green_trips.parquet")
    got = lake.run_pickup_locations_between(spark, feeds).collect()
    assert got == lake.pickup_locations_between(fewer, "2021-03-01", "2021-03-15").collect()
    assert lake.run_partition_cluster_trips(spark, feeds).count() == fewer.count()


def test_csv_months_keep_every_value_or_stop(spark):
    # Made-up exports with the layouts that spreadsheets and other tools write.
    types = {"id": "bigint", "at": "timestamp_ntz", "amount": "double", "note": "string"}
    folder = fresh_dir(spark, "csv-months")
    os.makedirs(folder)

    def export(name, *lines):
        with gzip.open(f"{folder}/{name}.csv.gz", "wt", newline="") as f:
            f.write("\n".join(["id,at,amount,note", *lines]) + "\n")
        return f"{folder}/{name}.csv.gz"

    good = [
        export("2021-03", '1.0,2021-03-14 02:30:00.000001,1.5,"a ""b"", \n c"', "2,2021-03-14 02:30:00,NaN, x ", ",,,"),
        export("2021-04", '-3,2021-04-01 00:00:00,1e3,""'),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored, files = lake.csv_months_to_lake(spark, good, f"{folder}/lake", types)
        got = {r.id: (r.at, r.amount, r.note) for r in stored.select("id", F.col("at").cast("string").alias("at"), "amount", "note").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        1: ("2021-03-14 02:30:00.000001", 1.5, 'a "b", \n c'), 2: ("2021-03-14 02:30:00", None, " x "), None: (None, None, None),
        -3: ("2021-04-01 00:00:00", 1000.0, None),
    }
    assert sorted((r.file_path[-14:-7], r.rows) for r in files.collect()) == [("2021-03", 3), ("2021-04", 1)]
    for i, line in enumerate(["1.5,,,", "x,,,", "99999999999999999999,,,", "1,soon,,", "1,2021-02-30 00:00:00,,", "1,,much,"]):
        with pytest.raises(Exception, match="not a"):
            lake.csv_months_to_lake(spark, [*good, export(f"bad{i}", line)], f"{folder}/lake{i}", types)
        assert not glob.glob(f"{folder}/lake{i}/*.parquet")
    with pytest.raises(DataTestFailure):
        lake.csv_months_to_lake(spark, export("none"), f"{folder}/none", types)
    with pytest.raises(ValueError, match="tip"):
        lake.csv_months_to_lake(spark, good, f"{folder}/tips", {**types, "tip": "double"})
