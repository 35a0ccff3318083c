"""Lookups of trips against the zone dimension.

The zone table is small (a few hundred rows), so Spark broadcasts it and trips
never shuffle for a lookup, whatever their skew.  Spark decides by the size of
the table each time, so one that has grown is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def zone_lookup(
    zones: DataFrame,
    key: str,
    columns: dict[str, str],
    zone_key: str = "LocationID",
    key_expr: Column | None = None,
) -> DataFrame:
    """A renamed copy of the zone table for one join role.

    ``columns`` maps zone columns to their names in this role, and the zone
    key is renamed to ``key``.
    """
    k = key_expr if key_expr is not None else F.col(zone_key)
    cols = [k.alias(key)] + [F.col(src).alias(dst) for src, dst in columns.items()]
    return zones.select(*cols)


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str,
    columns: dict[str, str],
    how: str = "inner",
    zone_key: str = "LocationID",
) -> DataFrame:
    """Add zone columns to trips by ``trip_key = zone_key``; ``how`` is ``inner`` or ``left``."""
    lookup = zone_lookup(zones, "__zone_key", columns, zone_key)
    joined = trips.join(lookup, trips[trip_key] == lookup["__zone_key"], how)
    return joined.drop("__zone_key")


def join_both_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    name_column: str = "Zone",
    how: str = "inner",
    zone_key: str = "LocationID",
) -> DataFrame:
    """Join the zone table twice, in the pickup and the dropoff role, adding both zone names."""
    out = join_zone(trips, zones, pickup_key, {name_column: "pickup_zone"}, how, zone_key)
    return join_zone(out, zones, dropoff_key, {name_column: "dropoff_zone"}, how, zone_key)
