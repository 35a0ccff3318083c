"""Finding and removing text that also stands in a benchmark.

Test items are cut into windows of ten words.  Their hashes go to every task,
which looks up each window of each training document, compares the words of
possible hits exactly, and marks the words covered.  A benchmark above
``MAX_BLOCK_BYTES`` is used in blocks of items, one after another, so that what
a task holds stays bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import table
from fareline.llm.words import folded_words, run_hashes, word_hashes

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 2 << 20
_FLAG_BITS = 22


class TestWindows:
    """Windows of test items by length, with the items that each stands in."""

    __test__ = False

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = folded_words(text)
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                self.items[n][b" ".join(words[i : i + n])] |= {item_id} - {None}
        self.items = {n: dict(found) for n, found in self.items.items()}
        self._flags: dict[int, np.ndarray] = {}

    def _flag(self, n: int) -> np.ndarray:
        """Which leading bits of a window hash occur among the windows of ``n`` words."""
        if n not in self._flags:
            flags = np.zeros(1 << _FLAG_BITS, bool)
            for text in self.items[n]:
                flags[run_hashes(word_hashes(text.split()), n) >> np.uint64(64 - _FLAG_BITS)] = True
            self._flags[n] = flags
        return self._flags[n]

    def marks(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of words inside any window, and the items of those windows."""
        hashes = word_hashes(words) if words else np.empty(0, np.uint64)
        hit: set[int] = set()
        items: set[str] = set()
        for n, known in self.items.items():
            for i in np.flatnonzero(self._flag(n)[run_hashes(hashes, n) >> np.uint64(64 - _FLAG_BITS)]).tolist():
                found = known.get(b" ".join(words[i : i + n]))
                if found is not None:
                    hit.update(range(i, i + n))
                    items |= found
        return sorted(hit), sorted(items)


def _marks(windows: Broadcast):
    @F.pandas_udf("n_words long, hit array<int>, items array<string>")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(words), *windows.value.marks(words)) for words in map(folded_words, texts)]
            yield pd.DataFrame(rows, columns=["n_words", "hit", "items"])

    return marks


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, into: str = "leaks", max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``hit`` (word positions) and ``items`` (sorted ids).

    Null texts have no words and null items no windows; an item without id marks
    words and is not listed.  An empty benchmark marks nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // max_block_bytes))
    spark = docs.sparkSession
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast(TestWindows((r.item_id, r.text) for r in part.collect()))
        found = _marks(windows)("text")
        if block:
            docs = docs.withColumn("__more", found).withColumn(
                into,
                F.struct(
                    f"{into}.n_words",
                    F.array_union(f"{into}.hit", "__more.hit").alias("hit"),
                    F.array_sort(F.array_union(f"{into}.items", "__more.items")).alias("items"),
                ),
            ).drop("__more")
        else:
            docs = docs.withColumn(into, found)
        if block < blocks - 1:
            docs = docs.checkpoint()
    return docs


def remove_leaks(docs: DataFrame, benchmark: DataFrame, spans: bool = False) -> DataFrame:
    """Documents without benchmark text, with the columns of ``docs``.

    By default a document with a hit goes; with ``spans`` only the words hit go,
    each with the characters up to the next word.
    """
    marked = mark_leaks(docs, benchmark, into="__leaks")
    clean = F.size("__leaks.hit") == 0
    if not spans:
        return marked.where(clean).drop("__leaks")

    @F.pandas_udf("string")
    def kept(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([_without(text, hit) for text, hit in zip(texts, hits)])

    return marked.withColumn("text", kept("text", "__leaks.hit")).drop("__leaks")


def _without(text: str | None, hit: np.ndarray) -> str | None:
    """``text`` without its words at the positions ``hit``; each goes with the characters up to the next word."""
    if text is None or not len(hit):
        return text
    data = np.frombuffer(text.encode(), np.uint8)
    inside = (data >= 128) | np.isin(data, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
    word = np.cumsum(inside & ~np.r_[False, inside[:-1]]) - 1
    return data[~np.isin(word, hit)].tobytes().decode()


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark windows, and of how many items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, table(spark, folder, "benchmark"))
    n_hit = F.size("leaks.hit").cast("long")
    return marked.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
