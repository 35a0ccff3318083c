"""Ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Pick and order columns; a mapping renames them (source to output name)."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def tag_constant(df: DataFrame, **values) -> DataFrame:
    """Add constant columns, such as a service tag."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column position, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def concat_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing from a frame reads NULL there, types widen."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, enabled: bool = True) -> DataFrame:
    """An unordered preview of ``n`` rows when ``enabled``."""
    return df.limit(n) if enabled else df


def top_k(df: DataFrame, by: str, k: int, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_breaks`` ascending, NULLs last.

    Planned as a per-partition top-k merged on one task, so only ``k`` rows
    per partition move.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie_breaks]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``by``."""
    order = [F.col(by).asc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie_breaks]
    return df.orderBy(*order).limit(k)
