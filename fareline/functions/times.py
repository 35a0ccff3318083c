"""Calendar and duration expressions on zoneless timestamps.

All of them work on ``timestamp_ntz`` values as written, without passing
through a session time zone, so results do not depend on where a job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A zoneless timestamp literal from ``'YYYY-MM-DD[ HH:MM:SS]'``."""
    return F.lit(text).cast("timestamp_ntz")


def pickup_date(c: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(c)


def month_start(c: Column) -> Column:
    """First instant of the timestamp's month, as a zoneless timestamp."""
    return F.trunc(F.to_date(c), "month").cast("timestamp_ntz")


def duration_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when ``end`` is earlier.

    Subtracting zoneless timestamps gives a zone-free interval, read here
    as seconds with a six-digit fraction, so a trip across a daylight-saving
    change keeps its wall-clock length whatever the session time zone.
    """
    seconds = (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("decimal(38,6)")
    return (seconds * F.lit(1000000)).cast("bigint")


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("decimal(38,6)").cast("bigint")


def duration_hours(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` divided by 3600."""
    return duration_seconds(start, end) / F.lit(3600.0)


def epoch_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless timestamp, as written."""
    return duration_micros(ntz("1970-01-01 00:00:00"), c)


def micros_to_interval(micros: Column) -> Column:
    """A day-to-second interval of the given number of microseconds."""
    secs = (micros.cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
