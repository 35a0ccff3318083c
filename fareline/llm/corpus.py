"""Reading corpus tables and tokenizer files, and remembering results for words."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def held(make: Callable, *given):
    """``make(*given)``, kept for the next tasks of this process.

    Only one such object is kept: Python workers outlive jobs, and word tables
    of an earlier job would take memory from the present one.  Jobs without
    one call ``held.cache_clear()``.
    """
    return make(*given)


def release_memory() -> None:
    """Give back what Arrow and the C library keep from earlier tasks of this process; Python workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this function, and only it needs it.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def convert_column(docs: DataFrame, column: str, kind: str, prepare: Callable[[], Callable]) -> DataFrame:
    """``docs`` with each value of ``column`` replaced by what the function from ``prepare`` makes of it, ``binary`` or ``string``.

    Rows are converted and handed on a few at a time, so the results of a whole
    batch of long texts never stand in memory together.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        function = prepare()
        for batch in batches:
            place = batch.schema.get_field_index(column)
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                made = pa.array(map(function, part.column(place).to_pylist()), pa.type_for_alias(kind))
                yield part.set_column(place, column, made)
        release_memory()

    return docs.mapInArrow(convert, docs.withColumn(column, F.lit(None).cast(kind)).schema)


class Remembered(dict):
    """Results of ``compute`` for short keys.  When it is full, keys not used since it last filled up go."""

    def __init__(self, compute: Callable, size: int = 300_000, longest: int = 64):
        self._compute, self._size, self._longest, self._older = compute, size, longest, {}

    def unknown(self, keys: Iterable) -> list:
        """Those of ``keys`` whose results would have to be computed, each once."""
        return [key for key in set(keys) if key not in self and key not in self._older]

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value
