"""Row filters and gap filling for trip data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import ntz


def positive(c: Column) -> Column:
    """True only for a number above zero; NULL and NaN fail."""
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def filter_valid_trips(df: DataFrame, passengers: str = "passenger_count", distance: str = "trip_distance") -> DataFrame:
    """Trips with passengers and a distance: both above zero, so missing, NaN and negative values go."""
    return df.where(positive(F.col(passengers)) & positive(F.col(distance)))


def filter_trip_within(df: DataFrame, pickup: str, dropoff: str, start: str, end: str) -> DataFrame:
    """Trips with ``pickup >= start`` and ``dropoff < end``; the two bounds use different columns."""
    return df.where((F.col(pickup) >= ntz(start)) & (F.col(dropoff) < ntz(end)))


def filter_pickup_dates(df: DataFrame, pickup: str, first: str, last: str | None = None, date_column: str | None = None) -> DataFrame:
    """Trips picked up on ``first`` .. ``last`` inclusive (one day when ``last`` is omitted).

    With ``date_column`` (the partition column of a date-partitioned table) the
    filter is on it, so only those dates' folders are read; otherwise it is a
    half-open timestamp range on ``pickup``, which the Parquet scan can use.
    """
    last = last or first
    if date_column is not None:
        return df.where(F.col(date_column).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    end = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(pickup) >= ntz(first)) & (F.col(pickup) < end))


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """``column op value`` for ``=``, ``<>`` or ``!=``; a NULL never passes."""
    c = F.col(column)
    if op == "=":
        return df.where(c == F.lit(value))
    if op in ("<>", "!="):
        return df.where(c != F.lit(value))
    raise ValueError(f"unsupported comparison {op!r}")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_equals_max(df: DataFrame, column: str) -> DataFrame:
    """Every row tied at the column's maximum, NULL and NaN ignored.

    The maximum is a scalar subquery: one partial aggregation, then a
    filter with no join.
    """
    c = F.col(column)
    valid = F.when(~F.isnan(c.cast("double")), c) if dict(df.dtypes)[column] in ("double", "float") else c
    m = df.agg(F.max(valid)).scalar()
    return df.where(c == m)


def filter_trailing(df: DataFrame, ts: str, hours: int) -> DataFrame:
    """Rows within ``hours`` before the latest ``ts``, both ends included."""
    m = df.agg(F.max(ts)).scalar()
    span = F.make_dt_interval(F.lit(0), F.lit(hours))
    return df.where(F.col(ts).between(m - span, m))
