"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import analytics, build, demand, fleet, lake, people, quality, route_quantiles, warehouse
from fareline.streaming import jobs as streaming, running

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name to its function of (session, feed folder)."""
    found: dict[str, Job] = {}
    for module in (warehouse, build, quality, analytics, fleet, route_quantiles, demand, lake, people, streaming, running):
        for attr in dir(module):
            if attr.startswith("run_") and attr != "run_to_end":
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))
