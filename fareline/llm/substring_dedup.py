"""Removing passages that an earlier document already has.

A passage is a window of 50 words.  Each window is tied to the smallest hash
among the 25-word runs inside it, its anchor, so equal windows have equal
anchors.  A first pass counts anchors in a count-min sketch.  The sketch never
counts too few, so a window whose anchor it has seen once cannot repeat.  A
second pass groups the other windows exactly by a 128-bit key.  Tasks settle
repeats among their own documents first, so a passage that very many documents
share sends at most one row per block of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import release_memory, table
from fareline.llm.words import joined, mixed, plain_words, run_hashes, word_hashes

WINDOW_WORDS = 50
#: Bounds on the cells in each of the two rows of the sketch; beyond the upper one more windows are grouped exactly.
MIN_CELL_BITS, MAX_CELL_BITS = 22, 30
_ROWS = 2
_SLICE_BITS = 20
_BYTES_PER_CELL = 10
_WORDS_AT_ONCE = 50_000
_BLOCK_WINDOWS = 500_000
_BLOCK_ANCHORS = 1_000_000
_ROWS_AT_ONCE = 256


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where any of ``columns`` differs from the place before; the first place counts as different."""
    out = np.ones(len(columns[0]), bool)
    if len(out):
        out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def anchored_windows(texts: Iterable[str | None], window: int = WINDOW_WORDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Every window of ``texts``: the place of its text, its first word, its hash and its anchor.

    Short texts are hashed together, some thousand words at a time; a text is never divided.
    """

    def windows() -> tuple[np.ndarray, ...]:
        hashes = word_hashes(words)
        half = (window + 1) // 2
        lowest = runs = run_hashes(hashes, half)
        span, width = 1, window - half + 1
        while span * 2 <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        count = len(words) - window + 1
        anchors = np.minimum(lowest[:count], lowest[width - span : width - span + count])
        whole = mixed(joined(runs[:count], runs[window - half :]))
        # Windows over the border of two texts are none.
        lengths = np.array(sizes)
        start = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = np.flatnonzero(start <= np.repeat(lengths - window, lengths))
        return np.repeat(places, lengths)[inside], start[inside], whole[inside], anchors[inside]

    words, sizes, places = [], [], []
    for place, text in enumerate(texts):
        found = plain_words(text)
        if len(found) >= window:
            words += found
            sizes.append(len(found))
            places.append(place)
        if len(words) >= _WORDS_AT_ONCE:
            yield windows()
            words, sizes, places = [], [], []
    if words:
        yield windows()


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mixed(anchors + np.uint64(row)) >> np.uint64(64 - bits)


def _partition_sketches(bits: int):
    """Per task, the cells that its documents count, twice at most, cut into slices of the sketch."""

    def flush(anchors: list[np.ndarray]) -> pd.DataFrame:
        rows = []
        for row in range(_ROWS):
            cells, counts = np.unique(_cells(np.concatenate(anchors), row, bits), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))
            cuts = np.searchsorted(cells, np.arange(1, 1 << (bits - _SLICE_BITS), dtype=np.uint64) << np.uint64(_SLICE_BITS))
            for i, part in enumerate(np.split(cells, cuts)):
                if len(part):
                    rows.append((row << (bits - _SLICE_BITS) | i, (part & np.uint64((1 << _SLICE_BITS) - 1)).astype("<u4").tobytes()))
        return pd.DataFrame(rows, columns=["slice", "cells"])

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        held, size = [], 0
        for batch in batches:
            for place, _, _, anchors in anchored_windows(batch["text"]):
                # A text counts each of its anchors once.  Most repeats follow each other.
                new = _new(place, anchors)
                place, anchors = place[new], anchors[new]
                order = np.lexsort((anchors, place))
                anchors = anchors[order][_new(place[order], anchors[order])]
                held.append(anchors)
                size += len(anchors)
                if size >= _BLOCK_ANCHORS:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    return sketch


def _merge_slice(parts: pd.DataFrame) -> pd.DataFrame:
    """Adds up the parts of one slice of the sketch and returns which cells count two or more, as bits."""
    counts = np.bincount(np.frombuffer(b"".join(parts["cells"]), "<u4"), minlength=1 << _SLICE_BITS)
    return pd.DataFrame({"slice": parts["slice"].iloc[:1], "cells": [np.packbits(counts > 1).tobytes()]})


def repeated_cells(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Merged sketch of ``docs`` as bits of cells that count two or more, with the cell bits of each of its rows."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_CELL_BITS, max(MIN_CELL_BITS, (size // _BYTES_PER_CELL).bit_length()))
    slices = docs.select("text").mapInPandas(_partition_sketches(bits), "slice int, cells binary")
    merged = slices.groupBy("slice").applyInPandas(_merge_slice, "slice int, cells binary").persist(StorageLevel.DISK_ONLY)
    # Fetching merges one partition after the other, so all are merged before, at the same time.
    merged.count()
    flags = np.zeros(_ROWS << (bits - 3), np.uint8)
    step = 1 << (_SLICE_BITS - 3)
    for row in merged.toLocalIterator():
        flags[row.slice * step : (row.slice + 1) * step] = np.frombuffer(row.cells, np.uint8)
    merged.unpersist()
    return bits, flags


def _may_repeat(anchors: np.ndarray, bits: int, flags: np.ndarray) -> np.ndarray:
    out = np.ones(len(anchors), bool)
    for row in range(_ROWS):
        cells = _cells(anchors, row, bits) | np.uint64(row << bits)
        out &= (flags[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return out


_CANDIDATES = "first long, second long, doc_id long, text_key long, start int, length int, known boolean"


def _runs(*same: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs in which ``same`` stay equal and ``start`` rises by one."""
    new = np.r_[True, start[1:] != start[:-1] + 1]
    for column in same:
        new[1:] |= column[1:] != column[:-1]
    places = np.flatnonzero(new)
    return places, np.diff(np.r_[places, len(start)])


def _settled(held: list[tuple]) -> pd.DataFrame:
    """Candidate windows of a block of documents: known repeats within the block, and one document for each other window."""
    held.sort(key=lambda h: h[0])
    sizes = [len(h[2]) for h in held]
    number = np.repeat(np.arange(len(held)), sizes)
    doc_id, text_key = np.array([h[0] for h in held], np.int64), np.array([h[1] for h in held], np.int64)
    hashes, anchors, start = (np.concatenate([h[i] for h in held]) for i in (2, 3, 4))
    order = np.argsort(hashes, kind="stable")
    h, a = hashes[order], anchors[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (a[1:] != a[:-1])]
    earliest = doc_id[number[order[np.flatnonzero(new)]]][np.cumsum(new) - 1]
    repeat = np.empty(len(order), bool)
    repeat[order] = doc_id[number[order]] > earliest

    known_number, known_start = number[repeat], start[repeat]
    places, lengths = _runs(known_number, start=known_start) if len(known_start) else (np.empty(0, int),) * 2
    own = known_number[places]
    # Known repeats need no partner, so a key of their own spreads them evenly.
    keys = mixed(doc_id[own].astype(np.uint64) ^ mixed(known_start[places].astype(np.uint64)))
    known = (keys.view(np.int64), np.zeros(len(own), np.int64), doc_id[own], text_key[own], known_start[places], lengths, np.ones(len(own), bool))

    order = order[~repeat[order]]
    h, a, n, s = hashes[order], anchors[order], number[order], start[order]
    places, lengths = _runs(h, a, n, start=s)
    own = n[places]
    open_ = (h[places].view(np.int64), a[places].view(np.int64), doc_id[own], text_key[own], s[places], lengths, np.zeros(len(own), bool))
    names = [c.split()[0] for c in _CANDIDATES.split(", ")]
    return pd.DataFrame({name: np.concatenate(pair) for name, pair in zip(names, zip(known, open_))})


def _candidates(bits: int, flags: Broadcast):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        held, size = [], 0
        for batch in batches:
            doc_ids, text_keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for place, *windows in anchored_windows(batch["text"]):
                # Neighbours mostly share their anchor, which is looked up once.
                anchors = windows[-1]
                first = np.flatnonzero(_new(anchors))
                seen = np.repeat(_may_repeat(anchors[first], bits, flags.value), np.diff(np.r_[first, len(anchors)]))
                place, start, hashes, anchors = (c[seen] for c in (place, *windows))
                cuts = np.flatnonzero(_new(place))
                for lo, hi in zip(cuts, np.r_[cuts[1:], len(place)]):
                    own = place[lo]
                    held.append((doc_ids[own], text_keys[own], hashes[lo:hi], anchors[lo:hi], start[lo:hi]))
                size += len(place)
                if size >= _BLOCK_WINDOWS:
                    made, held, size = _settled(held), [], 0
                    yield made
        if held:
            made, held = _settled(held), []
            yield made
        release_memory()

    return find


_REPEATS = "struct<n_words:bigint,n_removed:bigint,kept:string>"


def _without(text: str | None, spans: list[dict] | None) -> dict:
    """``text`` without the words under ``spans``, runs of repeated windows."""
    words = plain_words(text)
    kept = words
    if spans:
        # A run of windows covers its own length and the rest of its last window.
        edges = np.zeros(len(words) + 1, np.int64)
        first, length = (np.array([span[name] for span in spans]) for name in ("start", "length"))
        np.add.at(edges, first, 1)
        np.add.at(edges, first + length + (WINDOW_WORDS - 1), -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return {"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, spans, by what they leave of the text; a few rows at a time, as texts can be long."""
    release_memory()
    made_type = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    for batch in batches:
        place, names = batch.schema.get_field_index("text"), batch.schema.names
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            made = pa.array(map(_without, part.column(place).to_pylist(), part.columns[-1].to_pylist()), made_type)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=names)
    release_memory()


def remove_repeats(docs: DataFrame, into: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_removed`` and ``kept``, the words left joined by spaces.

    A word goes if a window over it also stands in a document with a smaller
    ``doc_id``.  Rows with one ``doc_id`` never judge each other.  Rows without
    ``doc_id`` keep all their words, and a null text has none.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    named = keyed.where("doc_id is not null").select("doc_id", F.col("__text_key").alias("text_key"), "text")
    bits, flags = repeated_cells(named)
    shared = docs.sparkSession.sparkContext.broadcast(flags)
    found = named.mapInPandas(_candidates(bits, shared), _CANDIDATES)
    earliest = F.min("doc_id").over(Window.partitionBy("first", "second"))
    repeats = found.withColumn("earliest", earliest).where("known or doc_id > earliest")
    spans = repeats.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "length")).alias("__spans"))
    spans = spans.withColumnsRenamed({"doc_id": "__doc_id", "text_key": "__key"})
    joined = keyed.join(spans, (keyed.doc_id == spans["__doc_id"]) & (keyed["__text_key"] == spans["__key"]), "left")
    others = [c for c in docs.columns if c != into]
    rows = joined.select(*[keyed[c] for c in others], F.col("__spans").alias(into))
    return rows.mapInArrow(_cut, rows.withColumn(into, F.lit(None).cast(_REPEATS)).schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; untouched texts stay as they are, emptied documents go."""
    cut = remove_repeats(docs, into="__repeats")
    changed = F.col("__repeats.n_removed") > 0
    text = F.when(changed, F.col("__repeats.kept")).otherwise(F.col("text"))
    return cut.where(~changed | (F.col("__repeats.kept") != "")).withColumn("text", text).drop("__repeats")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat an earlier document, and a digest of what is left."""
    docs = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(F.col("repeats.kept").cast("binary"), 256).alias("kept_sha256")
    )
