"""Data-quality checks.

Each check returns a DataFrame of failures or failure counts rather than
raising, so one job can report every check.  Checks over the same table
are fused into one aggregation, so a suite costs one pass (plus one
shuffle for uniqueness) per table however many checks it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class DataTestFailure(RuntimeError):
    """An error-level data test failed."""


def check_not_empty(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; reads at most one row."""
    return df.limit(1).count() > 0


def require_not_empty(df: DataFrame, what: str = "load") -> None:
    if not check_not_empty(df):
        raise DataTestFailure(f"the {what} returned no rows")


def check_zero_or_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows equal to zero and rows NULL (or NaN); negatives count in neither."""
    aggs = []
    types = dict(df.dtypes)
    for c in columns:
        col = F.col(c)
        missing = col.isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(col)
        aggs += [
            F.count_if(col == 0).alias(f"zero_{c}"),
            F.count_if(missing).alias(f"null_{c}"),
        ]
    return df.agg(*aggs)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is absent from ``parent.field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(keys, F.col(column) == keys["__parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL ``column`` is not one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def missing_flag(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: 1 when non-NULL ``column`` has no match in the one-column ``parent_keys``."""
    keys = parent_keys.toDF("__pk").distinct()
    joined = df.join(keys, df[column] == keys["__pk"], "left")
    return joined.withColumn(flag, (F.col(column).isNotNull() & F.col("__pk").isNull()).cast("int")).drop("__pk")

