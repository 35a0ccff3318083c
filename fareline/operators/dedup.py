"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys``.

    Without ``order_by`` the survivor is the smallest row by all other
    columns (ascending, NULLs last), so a rerun or a lost task picks the same
    row.  Spark plans this as a per-key top-1 (``WindowGroupLimit``), which
    already drops losers before the shuffle.
    """
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    if not order_by:
        order_by = [F.col(c) for c in keys]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
