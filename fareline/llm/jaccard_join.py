"""Similarity join of documents: pairs whose five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal shingles are joined first and count as one.  The others
meet where a band of their MinHash values agrees; 32 bands of 4 miss a pair of
similarity 0.8 once in twenty million.  MinHash values of a pair are compared a
few at a time, and the pair is dropped as soon as, given what has agreed, the
probability that it reaches the threshold is below a tolerance.  Groups of pairs
that remain are then compared exactly.  Large groups are compared in blocks, and
tasks return a count per document instead of the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.components import components
from fareline.llm.corpus import table
from fareline.llm.words import folded_words, mixed, run_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 32, 4
#: Chance of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-7
_VALUES = BANDS * BAND_VALUES
_STEP = 16
#: Members of a block whose MinHash values, or whose texts, are compared at once, and bytes of text in a block.
_VALUE_BLOCK, _TEXT_BLOCK, _TEXT_BLOCK_BYTES = 4096, 1024, 8 << 20
# Cells of the table of shingles that is multiplied at a time.
_CELLS = 1 << 22
_SPREADS = mixed(np.arange(1, _VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of every five words; a text of fewer words is one shingle, one of none has none."""
    words = folded_words(text)
    return np.unique(run_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words)))) if words else np.empty(0, np.uint64)


def minhash(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles, 16 bits of each: chance agreement may add a candidate, and none is lost."""
    lowest = np.full(_VALUES, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 2048):
        np.minimum(lowest, (found[i : i + 2048] * _SPREADS[:, None]).min(axis=1), out=lowest)
    # The leading bits of a minimum are mostly zero, so lower ones are kept.
    return (lowest >> np.uint64(16)).astype("<u2")


def least_agreeing(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After how many values compared, how many must agree for a pair to stay.

    With every similarity equally likely beforehand, the chance that it is at
    least ``threshold`` after m of n values agree is that of at most m successes
    in n + 1 trials of that probability.
    """
    out = {}
    for n in range(_STEP, _VALUES + 1, _STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                out[n] = m
                break
    return out


def _lowest_labels(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` places, the lowest one that it is connected with."""
    labels = np.arange(count)
    while True:
        before = labels.copy()
        low = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _likely(group: pd.DataFrame, needed: dict[int, int]) -> pd.DataFrame:
    """Links, as few as connect them, between members of a bucket that may reach the threshold.

    Whoever is reached is compared with those not reached yet, so many near
    copies of one text take far fewer comparisons than they have pairs.
    """
    values = np.frombuffer(b"".join(group["payload"]), "<u2").reshape(len(group), -1)
    side, nodes = group["side"].to_numpy(), group["node"].to_numpy()
    alone = side.all() or not side.any()
    rest, moved, first = np.arange(len(nodes)), [], []
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        reached = [start]
        while reached and len(rest):
            member = reached.pop()
            met = rest if alone else rest[side[rest] != side[member]]
            agree = np.zeros(len(met), np.int64)
            for n, least in needed.items():
                part = slice(n - _STEP, n)
                agree += (values[met, part] == values[member, part]).sum(axis=1)
                stay = agree >= least
                met, agree = met[stay], agree[stay]
                if not len(met):
                    break
            if len(met):
                rest = rest[~np.isin(rest, met)]
                reached += met.tolist()
                moved.append(met)
                first.append(np.full(len(met), start))
    if not moved:
        return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
    return pd.DataFrame({"a": nodes[np.concatenate(moved)], "b": nodes[np.concatenate(first)]})


def _exact(group: pd.DataFrame) -> pd.DataFrame:
    """For each member, the documents linked with it in this comparison, and a node that it is connected with."""
    sets = [shingles(t) for t in group["payload"]]
    sizes = np.array([len(s) for s in sets])
    found, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), (counts > 1)[place]
    columns, owner = (np.cumsum(counts > 1) - 1)[place][shared], owner[shared]
    side = group["side"].to_numpy()
    alone = side.all() or not side.any()
    # Across two blocks only pairs with one member of each are compared.
    left, right = (np.arange(len(sets)),) * 2 if alone else (np.flatnonzero(~side), np.flatnonzero(side))
    common = np.zeros((len(left), len(right)), np.float32)
    slab = max(64, _CELLS // len(sets))
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, slab):
        inside = slice(*np.searchsorted(columns, (start, start + slab)))
        block = np.zeros((len(sets), slab), np.float32)
        block[owner[inside], columns[inside] - start] = 1
        common += block[left] @ block[right].T
    linked = common >= THRESHOLD * (sizes[left][:, None] + sizes[right] - common) - 1e-6
    if alone:
        linked = np.triu(linked, 1)
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    copies, nodes = group["copies"].to_numpy(), group["node"].to_numpy()
    links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    return pd.DataFrame({"a": nodes, "b": nodes[_lowest_labels(a, b, len(nodes))], "links": links.astype(np.int64)})


def _compare_blocks(members: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to every group of ``members`` (``place``, ``blocks``, ``node``, ``payload``, ``copies``).

    A group is dealt into its number of ``blocks``, and every two blocks meet in
    some task, so no task ever holds a whole large group.
    """
    blocks = F.ceil("blocks").cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.select(
        "place", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("side"), "node", "payload", "copies",
    )
    keys = ["place", "low", "high"]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, made, rows = None, [], 0
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = batch[[*keys, "node"]].to_numpy()
            # Repeated rows bring the same member again.
            new = np.r_[True, (key[1:] != key[:-1]).any(axis=1)]
            batch, key = batch[new], key[new][:, :3]
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                made.append(compare(batch.iloc[start:end]))
                rows += end - start
                if rows > 10_000:
                    yield pd.concat(made, ignore_index=True)
                    made, rows = [], 0
            rest = batch.iloc[cuts[-1] :]
        if rest is not None and len(rest):
            made.append(compare(rest))
        if made:
            yield pd.concat(made, ignore_index=True)

    return met.repartition(*keys).sortWithinPartitions(*keys, "node").mapInPandas(stream, schema)


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_bytes``, ``digest`` of the set of shingles and ``values``, its MinHash; both null without words."""

    @F.pandas_udf("digest binary, values binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for found in map(shingles, texts):
            rows.append((hashlib.blake2b(found.tobytes(), digest_size=16).digest(), minhash(found).tobytes()) if len(found) else (None, None))
        return pd.DataFrame(rows, columns=["digest", "values"])

    key, n_bytes = F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes")
    return docs.select("doc_id", key, n_bytes, sign("text").alias("s")).select("doc_id", "text_key", "n_bytes", "s.*")


def _candidate_groups(unique: DataFrame) -> DataFrame:
    """``node`` and ``root`` of documents connected by pairs that may reach the threshold."""
    width = 2 * BAND_VALUES
    band = lambda i: F.xxhash64(i, F.substring("values", i * width + 1, F.lit(width)))
    bands = unique.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("place"))
    buckets = bands.groupBy("place").agg(
        F.count("*").alias("size"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Near copies agree in most bands; buckets with the same members are compared once.
    buckets = buckets.where("size > 1").groupBy("size", "first", "members").agg(F.min("place").alias("place"))
    members = bands.join(buckets.select("place", (F.col("size") / _VALUE_BLOCK).alias("blocks")), "place").join(unique.select("node", F.col("values").alias("payload"), "copies"), "node")
    needed = least_agreeing()
    return components(_compare_blocks(members, lambda group: _likely(group, needed), "a long, b long").checkpoint())


def similarity_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``class_id`` and ``n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents of similarity 0.8 or more, copies
    included; ``class_id`` is the lowest ``doc_id`` connected through such links.
    Documents without words, null texts among them, are alike to none.  Rows
    without ``doc_id`` have no class and no links.
    """
    signed = _signed(docs).checkpoint()
    named = signed.where("doc_id is not null and digest is not null")
    unique = named.groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key", "n_bytes")).alias("first"), F.count("*").alias("copies"), F.first("values").alias("values")
    ).select("digest", "first.*", "copies", "values", F.monotonically_increasing_id().alias("node")).checkpoint()
    groups = _candidate_groups(unique)
    grouped = groups.join(unique.drop("values", "digest"), "node")
    blocks = F.greatest(F.count("*") / _TEXT_BLOCK, F.sum("n_bytes") / _TEXT_BLOCK_BYTES)
    grouped = grouped.join(grouped.groupBy("root").agg(blocks.alias("blocks")), "root").drop("n_bytes").withColumnRenamed("root", "place")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").alias("payload"))
    members = grouped.join(texts, ["doc_id", "text_key"])
    compared = _compare_blocks(members, _exact, "a long, b long, links long").checkpoint()
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = components(compared.select("a", "b")).join(links, "node")
    known = unique.select("digest", "node", "doc_id", "copies").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = known.join(lowest, "root").select("digest", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "text_key", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(known, "digest", "left")
    return found.select("doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each class the document with the lowest ``doc_id`` stays, once.

    Rows without ``doc_id`` all stay.
    """
    classes = similarity_classes(docs)
    copies = classes.where("class_id != doc_id").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    same = (F.col("doc_id") == F.col("__id")) & (F.col("__text_key") == F.col("__key"))
    row = F.row_number().over(Window.partitionBy("doc_id", "__text_key").orderBy("doc_id"))
    first = keyed.join(copies, same, "left_anti").withColumn("__row", row)
    return first.where("doc_id is null or __row = 1").drop("__text_key", "__row")


def run_near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of similar documents, for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return similarity_classes(docs).select("doc_id", "class_id", "n_links")
