"""Database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# How each load mode maps onto a Spark save mode.
IF_EXISTS = {"replace": "overwrite", "append": "append"}


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    if_exists: str = "replace",
    properties: dict[str, str] | None = None,
    batch_size: int = 100000,
    column_types: str | None = None,
) -> None:
    """Write a database table in batches, each task over its own connection.

    ``replace`` (the default) recreates the table; ``append`` adds rows
    without deduplication.  ``column_types`` overrides the created column
    types, e.g. to keep nine decimal places on a database that would narrow
    them.
    """
    if if_exists not in IF_EXISTS:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS)}")
    props = {"batchsize": str(batch_size), **(properties or {})}
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.mode(IF_EXISTS[if_exists]).jdbc(url, table, properties=props)
