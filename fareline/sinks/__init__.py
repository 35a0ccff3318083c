"""Writers: Parquet and CSV files, date-partitioned layouts, catalog tables,
schema-widening appends, key merges and database tables."""
