"""File sources.

A feed is either one Parquet table per name inside a folder
(``<folder>/<name>.parquet``), monthly files given by a path template, or CSV
exports.  Readers stay lazy: Catalyst pushes filters and column choices into
the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.casts import declared, or_fail


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the feed folder ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Rows read from each input file, to report a load; reads no data columns."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))


# Quotes inside a value are doubled, and a quoted value may hold line breaks.
CSV_LAYOUT = {"header": "true", "quote": '"', "escape": '"'}


def scan_csv_inferred(spark: SparkSession, path: str | list[str], datetime_fields: Iterable[str] = ()) -> DataFrame:
    """CSV with a header, types inferred over all rows; named columns parsed as timestamps.

    Text in a named column that is no date and time stops the job.  Plain and
    gzip files are both read; a gzip file is one task until repartitioned.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    parsed = {name: or_fail(name, F.col(name).cast("string").try_cast("timestamp_ntz"), "a date and time") for name in datetime_fields}
    return df.withColumns(parsed) if parsed else df


def scan_csv_typed(spark: SparkSession, path: str | list[str], dtypes: Mapping[str, str]) -> DataFrame:
    """CSV with a header, with types declared by column name (see ``declared``); other columns are text.

    A value that does not fit its type stops the job, and so does a declared
    column that the files lack.  Plain and gzip files are both read.
    """
    df = spark.read.options(**CSV_LAYOUT).option("multiLine", True).csv(path)
    missing = set(dtypes) - set(df.columns)
    if missing:
        raise ValueError(f"columns not in the files: {', '.join(sorted(missing))}")
    return df.select(*[declared(c, dtypes.get(c, "string")).alias(c) for c in df.columns])


def scan_csv_schema(spark: SparkSession, path: str | list[str], schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """CSV read with a full schema applied by position; the header's names are replaced.

    Accepts a glob.  ``mode`` decides what a malformed row does: ``PERMISSIVE``
    gives NULLs, ``FAILFAST`` stops the job.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", mode)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def scan_csv_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with a header; every column is text."""
    return spark.read.option("header", True).csv(path)


def scan_parquet_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Monthly Parquet files as one table, aligned by column name.

    A month whose numeric type differs (say bigint against double) is widened
    to the common type; a column missing from a month reads NULL there.
    """
    if not paths:
        raise ValueError("no input files")
    frames = [spark.read.parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def month_paths(template: str, year: int, months: Iterable[int]) -> list[str]:
    """Paths of monthly files from a template with ``{year}`` and ``{month:02d}`` fields."""
    return [template.format(year=year, month=m) for m in months]


def scan_csv_months(
    spark: SparkSession,
    template: str,
    year: int,
    months: Iterable[int],
    dtypes: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A range of monthly CSV files read as one table, and the rows read from each file.

    All files go into one read, so Spark splits them into tasks together;
    the per-file report reads no data columns.
    """
    df = scan_csv_typed(spark, month_paths(template, year, months), dtypes or {})
    return df, rows_per_file(df)


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Parquet from a local folder, a cluster file system or an object store."""
    return spark.read.parquet(uri)


def scan_parquet_month_range(spark: SparkSession, template: str, year: int, months: Iterable[int]) -> DataFrame:
    """Monthly Parquet files from a path template, aligned by column name (see ``scan_parquet_months``)."""
    return scan_parquet_months(spark, month_paths(template, year, months))


def load_seed(spark: SparkSession, path: str, column_types: Mapping[str, str]) -> DataFrame:
    """A lookup CSV as a table: names lower-cased, listed columns cast, every other value kept as text.

    Values such as ``NA`` or ``N/A`` stay text rather than becoming NULL.
    """
    df = spark.read.option("header", True).csv(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    casts = {c.lower(): F.col(c.lower()).cast(t) for c, t in column_types.items() if c.lower() in df.columns}
    return df.withColumns(casts) if casts else df


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs included) over DataFrames passed by name, e.g. ``{trips}`` in the text."""
    return spark.sql(query, **frames)


def scan_records(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """JSON-lines records as a table with lower-cased column names."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.json(path)
    return df.toDF(*[c.lower() for c in df.columns])
