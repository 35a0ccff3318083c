"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "zones",
    "trip_messages",
    "person_batches",
    "passenger_manifest",
]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each feed table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, places))
    if isinstance(v, (int, Decimal)):
        return ("num", round(float(v), places)) if isinstance(v, Decimal) or abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.timedelta):
        return ("td", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x, places) for x in v.values()))
    if isinstance(v, tuple) or hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x, places) for x in v))
    return ("str", str(v))


def normalize(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, other_rows, places: int = 6) -> None:
    a = normalize(spark_rows, places)
    b = normalize(other_rows, places)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"first difference at sorted row {i}:\n spark {x}\n other {y}"
