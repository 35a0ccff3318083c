"""The whole warehouse build, in dependency order, followed by its data tests.

Seed, dimension, facts and marts are stored tables replaced on every run;
staging models are views over the feeds.  The build stores the rows of the
deduplicating ones once, so that facts and data tests share one shuffle, and
deletes these copies when it ends.  Each stored model is read back from storage by
the models after it, so later steps do not recompute earlier ones and a
lost executor only repeats the step it was running.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import warehouse as wh
from fareline.plans.quality import data_tests, report_failures
from fareline.sources.files import read_table
from fareline.storage import Warehouse, fresh_dir, remove_own_output

log = logging.getLogger(__name__)


@dataclass
class BuildResult:
    """Stored marts, data-test results, and whether an error-level test failed."""

    revenue: DataFrame
    rides: DataFrame
    tests: DataFrame
    failed: bool


def build_warehouse(spark: SparkSession, source_dir: str, is_test_run: bool = False) -> BuildResult:
    """Build every model from the raw feeds in ``source_dir`` and run the data tests.

    Warn-level failures are logged; an error-level failure marks the result
    failed and leaves the tables in place.
    """
    store = Warehouse.for_input(spark, source_dir)
    zones = read_table(spark, source_dir, "zones")
    seed = store.save_table(wh.load_zone_seed(zones), "taxi_zone_lookup")
    copies = fresh_dir(spark, "staged")

    def staged(model: DataFrame, name: str) -> DataFrame:
        store.save_view(model, name).write.parquet(f"{copies}/{name}")
        return spark.read.parquet(f"{copies}/{name}")

    stg_green = staged(wh.stg_green_tripdata(read_table(spark, source_dir, "green_trips"), is_test_run), "stg_green_tripdata")
    stg_yellow = staged(wh.stg_yellow_tripdata(read_table(spark, source_dir, "yellow_trips"), is_test_run), "stg_yellow_tripdata")
    stg_fhv = store.save_view(wh.stg_fhv_tripdata(read_table(spark, source_dir, "fhv_trips"), is_test_run), "stg_fhv_tripdata")
    dim = store.save_table(wh.dim_zones(seed), "dim_zones")
    facts = store.save_table(wh.fact_trips(stg_green, stg_yellow, dim), "fact_trips")
    fhv_facts = store.save_table(wh.fact_fhv(stg_fhv, dim), "fact_fhv")
    revenue = store.save_table(wh.dm_monthly_zone_revenue(facts), "dm_monthly_zone_revenue")
    rides = store.save_table(wh.dm_monthly_zone_rides(facts, fhv_facts), "dm_monthly_zone_rides")
    models = {
        "stg_green_tripdata": stg_green,
        "stg_yellow_tripdata": stg_yellow,
        "stg_fhv_tripdata": stg_fhv,
        "dm_monthly_zone_revenue": revenue,
    }
    tests = store.save_table(data_tests(models, seed.withColumnRenamed("locationid", "LocationID")), "data_test_results")
    remove_own_output(spark, copies)
    failed = report_failures(tests)
    if failed:
        log.error("warehouse build failed its error-level data tests; tables are kept")
    return BuildResult(revenue, rides, tests, failed)


def run_build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from the raw feeds and return the monthly zone revenue mart."""
    return build_warehouse(spark, source_dir).revenue
