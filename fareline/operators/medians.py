"""Upper medians of numeric columns, exact or approximate, and gap filling.

The upper median of values ``v`` sorted ascending is ``v[n // 2]`` (on 1, 2,
3, 4 it is 3).  NULL and NaN are not values.

The exact form never sorts a whole column in one task.  It narrows each
column to a value range holding rank ``n // 2`` by cutting at approximate
quantiles (fixed-size sketches) and counting rows per bucket, until the
range is small, and only then orders the distinct values in it.  A value
that fills a third of the column is one distinct row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Quantile grid for the bucket bounds of the exact median.
BUCKETS = 512


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs with value a double; NULL and NaN kept as NULL."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "value")
    v = F.col("value")
    return long.select("column_name", F.when(~F.isnan(v), v).alias("value"))


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def approx_upper_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate upper median per column, always a value present in the column.

    The rank error is at most ``n / accuracy``.  Negating the values makes
    Spark's lower-side pick land on the upper median.
    """
    long = _long_values(df, columns)
    med = long.groupBy("column_name").agg((-F.percentile_approx(-F.col("value"), 0.5, accuracy)).alias("median"))
    # One row per column name: bounded by the column list, so broadcast without a count.
    return _names(df, columns).join(F.broadcast(med), "column_name", "left")


# Most rows whose distinct values are ordered in one task per column.
FINAL_RANGE_ROWS = 5_000_000


def _in_range(long: DataFrame, ranges: DataFrame) -> DataFrame:
    """Values inside each column's current range ``(lo, hi]``; NULL bounds are open."""
    joined = long.join(F.broadcast(ranges), "column_name")
    inside = (F.col("lo").isNull() | (F.col("value") > F.col("lo"))) & (
        F.col("hi").isNull() | (F.col("value") <= F.col("hi"))
    )
    return joined.where(inside).select("column_name", "value", "before", "target")


def upper_medians(df: DataFrame, columns: Sequence[str], final_rows: int = FINAL_RANGE_ROWS) -> DataFrame:
    """Exact upper median per column; NULL for a column with no values.

    Each column keeps a value range ``(lo, hi]`` known to hold rank
    ``n // 2``, and the number of values below it.  While a range holds more
    than ``final_rows`` values it is cut at approximate quantiles (one pass)
    and narrowed to the bucket holding the rank (one pass over bucket
    counts); every round divides it by about ``BUCKETS``.  Then the distinct
    values of each range are ordered and the one covering the rank is
    picked.  Ranges are tracked in a table of one row per column.
    """
    spark = df.sparkSession
    long = _long_values(df, columns).where(F.col("value").isNotNull())
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    ranges = [(r["column_name"], None, None, 0, r["n"] // 2, r["n"]) for r in totals]
    schema = "column_name string, lo double, hi double, before bigint, target bigint, rows bigint"
    grid = [i / BUCKETS for i in range(1, BUCKETS)]
    while ranges and max(r[5] for r in ranges) > final_rows:
        state = spark.createDataFrame(ranges, schema)
        inside = _in_range(long, state.drop("rows"))
        bounds = inside.groupBy("column_name").agg(F.percentile_approx("value", grid, 2 * BUCKETS).alias("bounds"))
        # Bucket = number of bounds strictly below the value, so equal values share a bucket.
        bucketed = inside.join(F.broadcast(bounds), "column_name").select(
            "column_name",
            "before",
            "target",
            "bounds",
            F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket"),
        )
        per_bucket = bucketed.groupBy("column_name", "before", "target", "bounds", "bucket").agg(
            F.count(F.lit(1)).alias("rows")
        )
        w = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        located = (
            per_bucket.withColumn("start", F.col("before") + F.coalesce(F.sum("rows").over(w), F.lit(0)))
            .where((F.col("start") <= F.col("target")) & (F.col("target") < F.col("start") + F.col("rows")))
            .select(
                "column_name",
                F.when(F.col("bucket") > 0, F.element_at("bounds", F.col("bucket"))).alias("lo"),
                F.when(F.col("bucket") < F.size("bounds"), F.element_at("bounds", F.col("bucket") + 1)).alias("hi"),
                F.col("start").alias("before"),
                "target",
                "rows",
            )
            .collect()
        )
        narrowed = {r["column_name"]: tuple(r) for r in located}
        if all(narrowed[c][5] >= old[5] for c, old in ((r[0], r) for r in ranges)):
            break  # no range shrank: each holds one repeated value
        ranges = [narrowed[r[0]] for r in ranges]
    if not ranges:
        return _names(df, columns).withColumn("median", F.lit(None).cast("double"))
    state = spark.createDataFrame(ranges, schema).drop("rows")
    candidates = _in_range(long, state).groupBy("column_name", "value", "before", "target").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w_val = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = candidates.withColumn("start", F.col("before") + F.coalesce(F.sum("rows").over(w_val), F.lit(0)))
    med = ranked.where(
        (F.col("start") <= F.col("target")) & (F.col("target") < F.col("start") + F.col("rows"))
    ).select("column_name", F.col("value").alias("median"))
    # One row per column name: bounded by the column list, so broadcast without a count.
    return _names(df, columns).join(F.broadcast(med), "column_name", "left")


def impute_median(df: DataFrame, columns: Sequence[str], medians: DataFrame | None = None) -> DataFrame:
    """Fill NULL and NaN in ``columns`` with each column's upper median; other values stay.

    The medians (one row per column) become one scalar subquery holding a
    small map, evaluated once and read by every fill, so ``df`` is neither
    joined nor shuffled.
    """
    meds = medians if medians is not None else upper_medians(df, columns)
    fill_map = meds.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "median"))).alias("fills")
    ).scalar()
    # One projected copy of the subquery, read by every fill expression.
    with_fills = df.withColumn("__fills", fill_map)
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            col = F.col(c)
            missing = col.isNull() | F.isnan(col.cast("double"))
            fill = F.element_at(F.col("__fills"), F.lit(c)).cast(types[c])
            out.append(F.when(missing, fill).otherwise(col).alias(c))
        else:
            out.append(F.col(c))
    return with_fills.select(*out)
