"""Readers for trip feeds: Parquet tables, CSV in its several typing modes,
JSON records and database tables."""

from fareline.sources.files import (
    load_seed,
    month_paths,
    read_table,
    rows_per_file,
    scan_csv_inferred,
    scan_csv_schema,
    scan_csv_strings,
    scan_csv_months,
    scan_csv_typed,
    scan_parquet,
    scan_parquet_month_range,
    scan_parquet_months,
    scan_records,
    sql_over_frames,
    table_path,
)
from fareline.sources.jdbc import scan_jdbc

__all__ = [
    "load_seed",
    "month_paths",
    "read_table",
    "rows_per_file",
    "scan_csv_inferred",
    "scan_csv_schema",
    "scan_csv_strings",
    "scan_csv_months",
    "scan_csv_typed",
    "scan_parquet",
    "scan_parquet_month_range",
    "scan_jdbc",
    "scan_parquet_months",
    "scan_records",
    "sql_over_frames",
    "table_path",
]
