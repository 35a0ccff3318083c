"""Surrogate keys for trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.times import epoch_micros

# Stand-in for a NULL part, so (NULL, x) and ('', x) get different keys.
NULL_PART = "_fareline_null_"


def _part(c: Column, is_timestamp: bool) -> Column:
    if is_timestamp:
        text = epoch_micros(c).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_PART))


def surrogate_key(*parts: tuple[Column, bool] | Column) -> Column:
    """MD5 hex of the parts joined by ``|``, which no time or number contains.

    Each part is a column, or ``(column, is_timestamp)``.  Timestamps use one
    count microseconds from 1970-01-01 as written and NULLs use a sentinel,
    so equal inputs always give equal keys and keys do not depend on the
    session time zone.
    """
    cols = []
    for p in parts:
        if isinstance(p, tuple):
            cols.append(_part(p[0], p[1]))
        else:
            cols.append(_part(p, False))
    return F.md5(F.concat_ws("|", *cols))

