"""Person loads: appends that widen the schema, merges by id, and their reconciliation."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareline.plans import people
from fareline.plans import people_sql as ref
from fareline.sinks.tables import merge_upsert
from fareline.storage import fresh_dir
from tests.compare import assert_same_rows, duck_rows

JOBS = {
    "people_append_evolving": (people.run_people_append_evolving, ref.PEOPLE_APPEND_EVOLVING_SQL),
    "people_merge_upsert": (people.run_people_merge_upsert, ref.PEOPLE_MERGE_UPSERT_SQL),
    "people_history": (people.run_people_history, ref.PEOPLE_HISTORY_SQL),
    "people_age_total": (people.run_people_age_total, ref.PEOPLE_AGE_TOTAL_SQL),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_job_matches_duckdb(spark, small, name):
    job, sql = JOBS[name]
    got = job(spark, small)
    cols, rows = duck_rows(small, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), rows)


@pytest.mark.parametrize("name", list(JOBS))
def test_job_on_odd_rows(spark, odd, name):
    job, sql = JOBS[name]
    _, rows = duck_rows(odd, sql)
    assert_same_rows(job(spark, odd).collect(), rows)


def _two_loads(spark):
    # Made-up records: no ages at first, an id twice in one load, and a NULL that overwrites a name.
    rows = [
        (11, "Ines", None, "Port", None, 1),
        (12, "Olaf", None, None, None, 1),
        (12, "Olaf", 61, "Quay", "Pilot", 2),
        (11, None, 40, "Port", "Cook", 2),
        (13, "Uma", 7, "Hill", None, 2),
        (13, "Uma", 7, "Hill", None, 2),
    ]
    return spark.createDataFrame(rows, "ID bigint, Name string, Age bigint, City string, Occupation string, load_no bigint")


def test_append_widens_and_sums(spark):
    path = fresh_dir(spark, "people-literal")
    table, sums = people.people_append_evolving(spark, _two_loads(spark), path)
    assert sums == [(1, None), (2, 115)]
    assert table.count() == 6
    assert table.where(F.col("occupation").isNull()).count() == 4


def test_merge_replaces_whole_rows(spark):
    table, _ = people.people_merge_upsert(spark, _two_loads(spark), fresh_dir(spark, "people-merge-literal"))
    rows = {r.id: r for r in table.collect()}
    assert {i: (r.name, r.age, r.occupation) for i, r in rows.items()} == {
        11: (None, 40, "Cook"), 12: ("Olaf", 61, "Pilot"), 13: ("Uma", 7, None),
    }


def test_loads_without_any_age_keep_its_type(spark):
    loads = _two_loads(spark).where("load_no = 1")
    for table, _ in (
        people.people_append_evolving(spark, loads, fresh_dir(spark, "people-ageless")),
        people.people_merge_upsert(spark, loads, fresh_dir(spark, "people-ageless")),
    ):
        assert dict(table.dtypes)["age"] == "bigint"


def test_merge_is_idempotent(spark):
    loads = _two_loads(spark)
    root = fresh_dir(spark, "people-idem")
    once, _ = merge_upsert(spark, root, None, loads.toDF(*[c.lower() for c in loads.columns]), ["id"])
    again, _ = merge_upsert(spark, root, once, loads.toDF(*[c.lower() for c in loads.columns]), ["id"])
    assert_same_rows(once.collect(), again.collect())


def test_merge_rejects_null_keys(spark):
    df = spark.createDataFrame([(None, "x")], "id bigint, name string")
    with pytest.raises(ValueError):
        merge_upsert(spark, fresh_dir(spark, "people-null"), None, df, ["id"])


def test_history_keeps_returns_and_ignores_loads_given_again(spark):
    # Made-up records: one returns to earlier values, one pauses for a load, one has a NULL that matters.
    at = lambda day: datetime(2021, 3, day)
    rows = [
        (1, "Ines", 30, "Port", None, at(1), 1), (2, "Olaf", 61, None, "Pilot", at(1), 1),
        (1, "Ines", 31, "Port", None, at(2), 2), (1, "Ines", 31, "Port", None, at(2), 2),
        (1, "Ines", 30, "Port", None, at(3), 3), (2, "Olaf", 61, None, "Pilot", at(3), 3), (3, None, None, None, None, at(3), 3),
        (2, "Olaf", 61, "", "Pilot", at(4), 4),
    ]
    feed = spark.createDataFrame(
        rows, "ID bigint, Name string, Age bigint, City string, Occupation string, loaded_at timestamp_ntz, load_no bigint"
    )
    root = fresh_dir(spark, "people-history-literal")
    expected = [
        (1, 30, at(1), at(2)), (1, 30, at(3), None), (1, 31, at(2), at(3)),
        (2, 61, at(1), at(4)), (2, 61, at(4), None), (3, None, at(3), None),
    ]
    key = lambda r: (r[0], r[1] or 0, r[2])
    people.people_history(spark, feed.where("load_no < 3"), root)
    # A load that was interrupted leaves files without the mark of a complete one.
    feed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/load=3")
    for batches in (feed, feed.where("ID = 1")):
        got = [(r.id, r.age, r.valid_from, r.valid_to) for r in people.people_history(spark, batches, root).collect()]
        assert sorted(got, key=key) == expected
    assert people.people_history(spark, feed.limit(0), fresh_dir(spark, "people-history-empty")).count() == 0
