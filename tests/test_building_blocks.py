"""Small literal cases for the column functions, readers, writers and relational helpers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fareline.functions import (
    default_zero,
    lenient_int,
    lower_underscore,
    payment_description,
    replace_text,
    snake_case,
    strict_int,
)
from fareline.functions.casts import parse_timestamp, to_money
from fareline.functions.keys import surrogate_key
from fareline.functions.times import duration_hours, micros_to_interval, month_start
from fareline.operators.aggregates import finish_duration_stats
from fareline.operators.cleaning import filter_compare, filter_pickup_dates, filter_valid_trips
from fareline.operators.dedup import first_per_key
from fareline.operators.selection import concat_by_name, select_columns, tag_constant, top_k, union_all
from fareline.sinks.tables import (
    append_evolving,
    create_table_as,
    external_table,
    insert_append,
    load_replace,
    materialize,
    rename_table_columns,
)
from fareline.sources import (
    load_seed,
    month_paths,
    scan_csv_inferred,
    scan_csv_months,
    scan_csv_schema,
    scan_csv_strings,
    scan_records,
    sql_over_frames,
)
from fareline.storage import Warehouse, fresh_dir


def test_integer_text_conversions(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("x",), ("",), (None,), ("2.5",), ("-2.5",)], "c string")
    rows = df.select(strict_int("c").alias("s"), lenient_int("c").alias("l")).collect()
    assert [r.s for r in rows] == [1, None, None, None, None, None, None]
    assert [r.l for r in rows] == [1, 1, None, None, None, 3, -3]


def test_payment_descriptions(spark):
    df = spark.createDataFrame([("1.0",), ("6",), ("7",), (None,)], "c string")
    got = [r[0] for r in df.select(payment_description(lenient_int("c"))).collect()]
    assert got == ["Credit card", "Voided trip", "EMPTY", "EMPTY"]


def test_money_and_defaults(spark):
    df = spark.createDataFrame([(1.005,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(to_money("x").cast("string")).collect()] == ["1.005000000", None, None]
    t = spark.createDataFrame([("",), (None,), ("3",)], "c string")
    assert [r[0] for r in t.select(default_zero("c")).collect()] == [0.0, 0.0, 3.0]
    z = spark.createDataFrame([("Boro Zone",), ("N/A",), ("boro",)], "c string")
    assert [r[0] for r in z.select(replace_text("c", "Boro", "Green")).collect()] == ["Green Zone", "N/A", "boro"]


def test_name_rules():
    assert [snake_case(c) for c in ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "trip_distance"]] == [
        "vendor_id", "ratecode_id", "pulocation_id", "dolocation_id", "trip_distance"
    ]
    assert lower_underscore("VendorID") == "vendorid" and lower_underscore("Pickup Zone") == "pickup_zone"


def test_valid_trip_filter(spark):
    rows = [(1, 2.0), (0, 2.0), (None, 2.0), (1, 0.0), (1, -1.0), (1, float("nan"))]
    df = spark.createDataFrame(rows, "passenger_count bigint, trip_distance double")
    assert [tuple(r) for r in filter_valid_trips(df).collect()] == [(1, 2.0)]


def test_time_helpers(spark):
    df = spark.createDataFrame([("2021-03-14 01:50:00", "2021-03-14 03:10:00")], "a string, b string").select(
        parse_timestamp(F.col("a")).alias("a"), parse_timestamp(F.col("b")).alias("b")
    )
    r = df.select(
        duration_hours(F.col("a"), F.col("b")).alias("h"),
        month_start(F.col("a")).cast("string").alias("m"),
        micros_to_interval(F.lit(-1500000)).alias("iv"),
    ).first()
    assert r.h == pytest.approx(80 / 60) and r.m == "2021-03-01 00:00:00"
    assert r.iv.total_seconds() == -1.5
    bad = spark.createDataFrame([("2021-02-30 10:00:00",), ("2021-01-15",)], "t string")
    assert [r[0] for r in bad.select(parse_timestamp(F.col("t"))).collect()] == [None, None]


def test_filters_and_top_k(spark):
    df = spark.createDataFrame(
        [("2021-03-01 00:00:00", 5, None), ("2021-03-15 23:59:59", 7, "a"), ("2021-03-16 00:00:00", 7, "b")],
        "t string, v bigint, s string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    assert filter_pickup_dates(df, "t", "2021-03-01", "2021-03-15").count() == 2
    assert filter_compare(df, "s", "<>", "a").count() == 1  # NULL never passes
    assert [r.s for r in top_k(df, "v", 1, ["s"]).collect()] == ["a"]


def test_first_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "c")], "k bigint, v string")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"]).collect()) == [(1, "a"), (2, "c")]


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, s string")
    b = spark.createDataFrame([(2,)], "id bigint")
    assert select_columns(a, {"s": "label"}).columns == ["label"]
    assert tag_constant(a, service_type="Green").first().service_type == "Green"
    assert union_all(a, a).count() == 2
    stacked = concat_by_name(a, b).orderBy("id").collect()
    assert [(r.id, r.s) for r in stacked] == [(1, "x"), (2, None)]


def _write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_csv_readers(spark):
    folder = fresh_dir(spark, "csv-readers")
    # Made-up monthly exports.
    _write_csv(folder, "trips_2020-10.csv", "VendorID,passenger_count,pickup\n1,1,2020-10-01 10:00:00\n2,1.0,2020-10-02 10:00:00\n")
    _write_csv(folder, "trips_2020-11.csv", "VendorID,passenger_count,pickup\n1,,2020-11-01 10:00:00\n")
    paths = month_paths(folder + "/trips_{year}-{month:02d}.csv", 2020, [10, 11])
    df, per_file = scan_csv_months(spark, folder + "/trips_{year}-{month:02d}.csv", 2020, [10, 11],
                                   {"VendorID": "bigint", "passenger_count": "bigint", "pickup": "timestamp_ntz"})
    assert len(paths) == 2 and df.count() == 3
    assert sorted(r.rows for r in per_file.collect()) == [1, 2]
    assert dict(df.dtypes)["pickup"] == "timestamp_ntz"
    assert [r.passenger_count for r in df.orderBy("pickup").collect()] == [1, 1, None]
    inferred = scan_csv_inferred(spark, paths[0], ["pickup"])
    assert dict(inferred.dtypes)["VendorID"] == "int"
    assert set(dict(scan_csv_strings(spark, paths).dtypes).values()) == {"string"}
    schema = StructType([StructField("vendor", IntegerType()), StructField("pax", StringType()), StructField("when", StringType())])
    by_position = scan_csv_schema(spark, paths[0], schema)
    assert by_position.columns == ["vendor", "pax", "when"] and by_position.count() == 2


def test_seed_keeps_text_values(spark):
    folder = fresh_dir(spark, "seed")
    _write_csv(folder, "zones.csv", '"LocationID","Borough","Zone","service_zone"\n264,Unknown,NV,N/A\n265,Unknown,NA,N/A\n')
    seed = load_seed(spark, f"{folder}/zones.csv", {"LocationID": "bigint"})
    rows = seed.orderBy("locationid").collect()
    assert seed.columns == ["locationid", "borough", "zone", "service_zone"]
    assert [(r.locationid, r.zone, r.service_zone) for r in rows] == [(264, "NV", "N/A"), (265, "NA", "N/A")]


def test_records_and_sql(spark):
    folder = fresh_dir(spark, "records")
    _write_csv(folder, "people.jsonl", '{"ID": 1, "Name": "A"}\n{"ID": 2, "Name": "B", "Occupation": "X"}\n')
    people = scan_records(spark, folder)
    assert sorted(people.columns) == ["id", "name", "occupation"]
    out = sql_over_frames(spark, "WITH p AS (SELECT * FROM {t}) SELECT count(*) AS n FROM p WHERE occupation IS NULL", t=people)
    assert out.first().n == 1


def test_catalog_tables(spark, small):
    root = fresh_dir(spark, "tables")
    a = spark.createDataFrame([(1, "x")], "vendor_id bigint, s string")
    t = create_table_as(spark, "blocks_db.t1", a, f"{root}/t1")
    insert_append(spark, "blocks_db.t1", a, f"{root}/t1")
    assert spark.table("blocks_db.t1").count() == 2 and t.columns == ["vendor_id", "s"]
    renamed = rename_table_columns(spark, "blocks_db.t1", {"vendor_id": "VendorID"}, f"{root}/t1r")
    assert renamed.columns == ["VendorID", "s"] and renamed.count() == 2
    ext = external_table(spark, "blocks_db.ext", f"{small}/zones.parquet")
    assert ext.count() == 265
    replaced = load_replace(spark, "blocks_db.zones", f"{small}/zones.parquet", f"{root}/zones")
    assert replaced.count() == 265
    assert materialize(spark, "blocks_view", a).count() == 1
    assert materialize(spark, "blocks_db.mat", a, "table", f"{root}/mat").count() == 1


def test_append_evolving_casts_to_stored_types(spark):
    path = fresh_dir(spark, "evolve")
    append_evolving(spark, path, spark.createDataFrame([(1, 10)], "id bigint, age bigint"))
    table = append_evolving(spark, path, spark.createDataFrame([(2, 20, "Job")], "id int, age int, occupation string"))
    assert dict(table.dtypes)["id"] == "bigint"
    assert sorted((r.id, r.occupation) for r in table.collect()) == [(1, None), (2, "Job")]


def test_generic_aggregates_and_windows(spark):
    from fareline.operators.aggregates import column_sum, group_measures
    from fareline.streaming.jobs import tumbling_count

    df = spark.createDataFrame(
        [("a", 1.0, 2, "2021-01-01 00:04:59"), ("a", 3.0, None, "2021-01-01 00:05:00"), ("b", None, 4, "2021-01-01 00:01:00")],
        "k string, x double, y bigint, t string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    assert column_sum(df, "x").first()[0] == 4.0
    m = {r.k: r for r in group_measures(df, ["k"], {"x": "sx"}, {"y": "ay"}, "n").collect()}
    assert (m["a"].sx, m["a"].n, m["a"].ay, m["b"].sx) == (4.0, 2, 2.0, None)
    counts = sorted((str(r.window.start), r.k, r["count"]) for r in tumbling_count(df, "t", "k", "5 minutes").collect())
    assert counts == [("2021-01-01 00:00:00", "a", 1), ("2021-01-01 00:00:00", "b", 1), ("2021-01-01 00:05:00", "a", 1)]


def test_impute_from_csv(spark):
    folder = fresh_dir(spark, "impute-csv")
    # Made-up manifest rows.
    _write_csv(folder, "m.csv", "Age,Fare,Name\n1.0,10.0,a\n,20.0,b\n3.0,,c\n4.0,40.0,d\n")
    out = fresh_dir(spark, "impute-csv-out")
    from fareline.plans.lake import etl_impute_numeric_csv

    rows = etl_impute_numeric_csv(spark, f"{folder}/m.csv", ["Age", "Fare"], out).collect()
    assert [(r.Age, r.Fare) for r in rows] == [(1.0, 10.0), (3.0, 20.0), (3.0, 20.0), (4.0, 40.0)]


def test_storage_on_a_local_session_without_checkpoint_setting(tmp_path):
    import subprocess
    import sys as _sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from fareline.storage import storage_root\n"
        "a = storage_root(spark); b = storage_root(spark)\n"
        "print('same' if a == b else 'differ', spark.range(3).checkpoint().count())\n"
    ) % repo
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([_sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "same 3" in out.stdout, out.stderr[-2000:]


def test_append_finds_rows_written_before_the_catalog_knew_the_table(spark):
    root = fresh_dir(spark, "append-known")
    a = spark.createDataFrame([(1, "x")], "id bigint, s string")
    insert_append(spark, "blocks_db.appended", a, f"{root}/t")
    spark.sql("DROP TABLE blocks_db.appended")  # the files stay, as in a new session
    insert_append(spark, "blocks_db.appended", a, f"{root}/t")
    assert spark.table("blocks_db.appended").count() == 2


def test_gzip_csv_round_trip(spark, small):
    from fareline.sinks.files import sink_csv

    trips = spark.read.parquet(f"{small}/green_trips.parquet")
    out = fresh_dir(spark, "gzip-csv")
    sink_csv(trips, out, single_file=True, compression="gzip")
    files = glob.glob(f"{out}/*.csv.gz")
    assert len(files) == 1
    back = scan_csv_inferred(spark, files[0], ["lpep_pickup_datetime", "lpep_dropoff_datetime"])
    assert back.count() == trips.count()
    assert dict(back.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"


def test_jdbc_sink_rejects_unknown_modes(spark):
    from fareline.sinks.jdbc import sink_jdbc

    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        sink_jdbc(df, "jdbc:unused://nowhere", "t", if_exists="upsert")


def test_connector_arguments_are_checked(spark):
    from fareline.sources.jdbc import scan_jdbc
    from fareline.streaming.jobs import publish_trips
    from fareline.streaming.sources import topic_stream

    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:unused://nowhere", "t", partition_column="id")
    with pytest.raises(ValueError):
        topic_stream(spark, "green-trips")
    trips = spark.createDataFrame([(1,)], "PULocationID bigint")
    with pytest.raises(ValueError):
        publish_trips(trips)


def test_small_relational_operators(spark):
    from fareline.operators.aggregates import count_distinct, distinct_values, group_count, group_max, group_sum_having
    from fareline.operators.cleaning import filter_equals_max, filter_not_null
    from fareline.operators.selection import bottom_k, limit_rows, sort_rows

    df = spark.createDataFrame(
        [("a", 5.0), ("b", 5.0), ("c", float("nan")), ("a", 1.0), (None, 2.0), ("b", None)],
        "k string, d double",
    )
    assert sorted(r.k for r in filter_equals_max(df, "d").collect()) == ["a", "b"]  # NaN ignored, ties kept
    assert {r.k: r.s for r in group_sum_having(df.where(~F.isnan("d")), ["k"], "d", 3.0, "s").collect()} == {"a": 6.0, "b": 5.0}
    assert {r.k: r.m for r in group_max(df.where(~F.isnan("d")), ["k"], "d", "m").collect()}["a"] == 5.0
    assert {r.k: r.n for r in group_count(df, ["k"], "n", column="d").collect()}["b"] == 1
    assert distinct_values(df, "k").count() == 4  # NULL is one value
    assert count_distinct(df, "k", "n").first().n == 3
    assert filter_not_null(df, "k").count() == 5
    assert [r.k for r in bottom_k(df.where(F.col("k").isNotNull() & ~F.isnan("d")), "d", 1, ["k"]).collect()] == ["a"]
    assert limit_rows(df, 2).count() == 2 and limit_rows(df, 2, enabled=False).count() == 6
    assert [r.d for r in sort_rows(df.where(F.col("k") == "a"), [F.col("d").desc()]).collect()] == [5.0, 1.0]


def test_command_line_writes_results(spark, small):
    from fareline.__main__ import main

    out = fresh_dir(spark, "cli-out")
    assert main(["run", "trip_duration_faults", "--feeds", small, "--show", "0", "--out", out]) == 0
    assert sorted(r.feed for r in spark.read.parquet(out).collect()) == ["fhv", "green", "yellow"]


def test_monthly_parquet_types_widen(spark):
    from fareline.sources.files import scan_parquet_months

    folder = fresh_dir(spark, "months-drift")
    spark.createDataFrame([(1, 2)], "VendorID bigint, passenger_count bigint").write.parquet(f"{folder}/2021-01")
    spark.createDataFrame([(2, 1.0, "x")], "VendorID bigint, passenger_count double, extra_col string").write.parquet(f"{folder}/2021-02")
    both = scan_parquet_months(spark, [f"{folder}/2021-01", f"{folder}/2021-02"])
    types = dict(both.dtypes)
    assert types["passenger_count"] == "double" and types["extra_col"] == "string"
    assert sorted((r.VendorID, r.passenger_count, r.extra_col) for r in both.collect()) == [(1, 2.0, None), (2, 1.0, "x")]


def test_conformed_trip_column_names(spark):
    from fareline.sinks.tables import conform_trip_columns

    exported = spark.createDataFrame(
        [(1, 2, 0.3, 4, 5, "2021-01-01 00:00:00", "2021-01-01 00:10:00", 9.5)],
        "vendor_id bigint, rate_code bigint, imp_surcharge double, pickup_location_id bigint, dropoff_location_id bigint, "
        "pickup_datetime string, dropoff_datetime string, fare_amount double",
    )
    assert conform_trip_columns(exported, "tpep_").columns == [
        "VendorID", "RatecodeID", "improvement_surcharge", "PULocationID", "DOLocationID",
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount",
    ]


def test_number_text_is_decimal_only(spark):
    df = spark.createDataFrame([("74.0",), (" 7e1 ",), ("74d",), ("74F",), ("0x1p3",), ("NaN",)], "c string")
    assert [r[0] for r in df.select(lenient_int("c")).collect()] == [74, 70, None, None, None, None]


def test_keys_differ_around_1970(spark):
    df = spark.sql("SELECT * FROM VALUES ('B1-', TIMESTAMP_NTZ'1970-01-01 00:00:05'), ('B1', TIMESTAMP_NTZ'1969-12-31 23:59:55') AS t(base, at)")
    assert df.select(surrogate_key(F.col("base"), (F.col("at"), True)).alias("k")).distinct().count() == 2


def test_mean_duration_is_rounded_once(spark):
    parts = spark.sql("SELECT 'a' AS k, 1999999L AS sum_dur, 4000000L AS n_dur, 4000000L AS n_rows, 0L AS min_dur, 1L AS max_dur")
    assert finish_duration_stats(parts, ["k"]).first().avg_trip_time.total_seconds() == 0


def test_failed_rewrite_keeps_the_earlier_table(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "store"), "rewrite_db")
    store.ensure_namespace()
    store.save_table(spark.range(3), "kept")
    with pytest.raises(Exception):
        store.save_table(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), "kept")
    assert store.table("kept").count() == 3
