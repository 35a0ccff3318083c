"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

import pytest

from fareline.jobs import all_jobs
from fareline.operators.aggregates import route_time_stats
from fareline.sources.files import read_table
from fareline.streaming.messages import parse_trip_messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_statistics_aggregate_ids_before_the_lookup(spark, small):
    plan = _plan(route_time_stats(read_table(spark, small, "yellow_trips"), read_table(spark, small, "zones")))
    # Trips are grouped by id pair (the exchange below the joins); names join the small result.
    assert "Exchange hashpartitioning(PULocationID" in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(PULocationID")


def test_message_parsing_stays_in_the_jvm(spark, small):
    plan = _plan(parse_trip_messages(spark.read.parquet(f"{small}/trip_messages.parquet")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "name",
    ["route_time_stats", "impute_manifest_medians", "orphan_zone_references", "busiest_recent_zones"],
)
def test_no_python_in_job_plans(spark, small, name):
    plan = _plan(all_jobs()[name](spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
