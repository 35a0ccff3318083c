"""Phrases of two or three words that stand together more often than their parts suggest.

Most runs of words occur once, so counting all of them exactly would move far
more than the corpus.  A first pass therefore summarises them (Misra and Gries):
hashes of runs are dealt into partitions, and a partition keeps fewer counters
than its runs divided by the least count asked for, lowering all of them when
they run out.  No frequent run can lose its counter that way.  A second pass
counts exactly, by their words, only the runs that still have one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.corpus import release_memory, table
from fareline.llm.words import mixed, word_hashes

MAX_WORDS = 3
MIN_COUNT = 10
#: Percentage of a phrase's occurrences that a longer one must cover to replace it.
COVERED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"
#: Runs of words in a partition, about, and bounds on the bits that tell which runs are counted exactly.
_RUNS_PER_PARTITION = 1 << 22
MIN_BITS, MAX_BITS = 20, 28
_BLOCK_WORDS = 1 << 20
_WORD_BITS = 21
_WORD = (1 << _WORD_BITS) - 1
_SALTS = 64
# Ends a piece of text; this byte is in no UTF-8 text.
_END = b"\xff"
_FOLDED = bytes(255 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPREADS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def pieces(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased, and ``_END`` wherever a piece of it ends."""
    return (text or "").encode().translate(_FOLDED).replace(_END, b" \xff ").split()


class _Numbers(dict):
    """Numbers for the words of one language, from a list that all languages of a block share."""

    def __init__(self, language: str, words: list[tuple[str, bytes]]):
        super().__init__({_END: 0})
        self._language, self._words = language, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self._words)
        self._words.append((self._language, word))
        return number


def _keys(numbers: np.ndarray, starts: int) -> np.ndarray:
    """A key for each run of 1 to ``MAX_WORDS`` words that begins at one of the first ``starts`` places and crosses no end."""
    found, key, inside = [], np.zeros(len(numbers), np.int64), np.ones(len(numbers), bool)
    for i in range(min(MAX_WORDS, len(numbers))):
        last = numbers[i:]
        key, inside = key[: len(last)] | last << _WORD_BITS * (MAX_WORDS - 1 - i), inside[: len(last)] & (last > 0)
        found.append(key[:starts][inside[:starts]])
    return np.concatenate(found)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray, np.ndarray]]:
    """Per block of texts its words, the distinct keys of its runs, and their counts; memory is bounded however long texts are."""
    words, numbers, keys, size = [("", b"")], {}, [], 0
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            found = pieces(text)
            for start in range(0, len(found), _BLOCK_WORDS):
                own = numbers.get(language) or numbers.setdefault(language, _Numbers(language, words))
                part = found[start : start + _BLOCK_WORDS + MAX_WORDS - 1]
                keys.append(_keys(np.fromiter(map(own.__getitem__, part), np.int64, len(part)), _BLOCK_WORDS))
                size += len(part)
                if size >= _BLOCK_WORDS - MAX_WORDS:
                    yield words, *np.unique(np.concatenate(keys), return_counts=True)
                    words, numbers, keys, size = [("", b"")], {}, [], 0
    if keys:
        yield words, *np.unique(np.concatenate(keys), return_counts=True)


def _numbers_of(keys: np.ndarray) -> list[np.ndarray]:
    return [keys >> _WORD_BITS * (MAX_WORDS - 1 - i) & _WORD for i in range(MAX_WORDS)]


def _hashes(words: list[tuple[str, bytes]], keys: np.ndarray) -> np.ndarray:
    """A hash of every run, the same in every block."""
    own = mixed(word_hashes([w for _, w in words[1:]]) ^ mixed(word_hashes([language.encode() + b" " for language, _ in words[1:]])))
    own = np.concatenate([np.zeros(1, np.uint64), own])
    total = np.zeros(len(keys), np.uint64)
    for spread, numbers in zip(_SPREADS, _numbers_of(keys)):
        total += own[numbers] * spread
    return mixed(total)


class FrequentRuns:
    """Misra-Gries summary of numbers with counts, for a known total of counts.

    It has more counters than ``total / least``, so all together they are lowered
    by less than ``least``, and whatever counts ``least`` or more keeps a counter.
    """

    def __init__(self, total: int, least: int):
        self._capacity, self._least, self._lowered = total // least + 1, least, 0
        self._numbers, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, numbers: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((numbers, counts))
        self._size += len(numbers)
        if self._size > self._capacity:
            self._merge()

    def _merge(self) -> None:
        numbers, counts = (np.concatenate(parts) for parts in zip((self._numbers, self._counts), *self._waiting))
        self._waiting, self._size = [], 0
        order = np.argsort(numbers, kind="stable")
        numbers, counts = numbers[order], counts[order]
        first = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
        numbers, counts = numbers[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(numbers) > self._capacity:
            cut = np.partition(counts, len(counts) - self._capacity - 1)[len(counts) - self._capacity - 1]
            self._lowered += int(cut)
            numbers, counts = numbers[counts > cut], counts[counts > cut] - cut
        self._numbers, self._counts = numbers, counts

    def found(self) -> np.ndarray:
        """The numbers that may count ``least`` or more."""
        if self._waiting:
            self._merge()
        return self._numbers[self._counts + self._lowered >= self._least]


def _summarise(partition_bits: int, least: int):
    """Per task and partition, the runs of its texts with their counts, and before them how much they count together."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        for words, keys, counts in _blocks(batches):
            hashes = _hashes(words, keys)
            order = np.argsort(hashes)
            # A count of ``least`` is enough to be frequent.
            hashes, counts = hashes[order], np.minimum(counts[order], min(least, 255))
            part = (hashes >> np.uint64(63 - partition_bits) >> np.uint64(1)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            inside = (hashes >> np.uint64(32 - partition_bits)).astype("<u4")
            ends = [*cuts[1:].tolist(), len(part)]
            rows = [(part[a], int(counts[a:b].sum()), None, None) for a, b in zip(cuts, ends)]
            rows += [(part[a], None, inside[a:b].tobytes(), counts[a:b].astype(np.uint8).tobytes()) for a, b in zip(cuts, ends)]
            yield pd.DataFrame(rows, columns=["part", "total", "runs", "counts"]).astype({"total": "Int64"})

    return summarise


def _merge_summaries(partition_bits: int, bits: int, least: int):
    """Joins the summaries of each partition; returns the bits of the runs that may be frequent."""
    own = bits - partition_bits

    def flags(part: int, total: int, kept: FrequentRuns | None) -> pd.DataFrame:
        marks = np.zeros(1 << own, np.uint8)
        if kept:
            marks[kept.found() >> np.uint32(32 - own)] = 1
        return pd.DataFrame([(part, np.packbits(marks).tobytes())], columns=["part", "flags"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        current, total, kept = None, 0, None
        for batch in batches:
            for part, more, runs, counts in zip(batch["part"], batch["total"], batch["runs"], batch["counts"]):
                if part != current:
                    if current is not None:
                        yield flags(current, total, kept)
                    current, total, kept = part, 0, None
                if runs is None:
                    total += int(more)
                else:
                    kept = kept or FrequentRuns(total, least)
                    kept.add(np.frombuffer(runs, "<u4"), np.frombuffer(counts, np.uint8).astype(np.int64))
        if current is not None:
            yield flags(current, total, kept)

    return merge


def frequent_runs(docs: DataFrame, least: int = MIN_COUNT) -> tuple[int, np.ndarray]:
    """Which hashes may belong to runs that occur ``least`` times or more, as 2 ** (first result) bits.

    There are at most 2 ** ``MAX_BITS`` of them; in a corpus so large that most are
    set, more runs are counted exactly than need be, and none is lost.
    """
    runs = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    bits = min(MAX_BITS, max(MIN_BITS, runs.bit_length()))
    partition_bits = min(bits - 3, max(0, (runs // _RUNS_PER_PARTITION).bit_length()))
    summaries = docs.mapInPandas(_summarise(partition_bits, least), "part long, total long, runs binary, counts binary")
    # The totals of a partition come first and tell how many counters it needs.
    dealt = summaries.repartition("part").sortWithinPartitions("part", F.col("runs").isNotNull())
    flags = np.zeros(1 << (bits - 3), np.uint8)
    size = len(flags) >> partition_bits
    for row in dealt.mapInPandas(_merge_summaries(partition_bits, bits, least), "part long, flags binary").toLocalIterator():
        flags[row.part * size : (row.part + 1) * size] = np.frombuffer(row.flags, np.uint8)
    return bits, flags


def _counted(bits: int, flags: Broadcast):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        for words, keys, counts in _blocks(batches):
            places = _hashes(words, keys) >> np.uint64(64 - bits)
            chosen = flags.value[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1
            single = keys & (1 << _WORD_BITS * (MAX_WORDS - 1)) - 1 == 0
            totals = pd.Series(counts[single]).groupby([words[n][0] for n in _numbers_of(keys[single])[0]]).sum()
            yield pd.DataFrame({"lang": totals.index, "phrase": "", "size": 0, "n": totals.to_numpy()})
            keys, counts = keys[chosen > 0], counts[chosen > 0]
            for start in range(0, len(keys), 100_000):
                part = np.stack(_numbers_of(keys[start : start + 100_000]), axis=1)
                phrases = [b" ".join([words[n][1] for n in run if n]).decode() for run in part.tolist()]
                languages = [words[n][0] for n in part[:, 0]]
                yield pd.DataFrame({"lang": languages, "phrase": phrases, "size": (part > 0).sum(axis=1), "n": counts[start : start + 100_000]})

    return count


def count_phrases(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``n`` for every run of up to three words that occurs ``least`` times or more.

    The empty phrase of each language counts all its words.  Texts without ``lang``
    are ``und``; null texts have no words; repeated rows count again.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits, flags = frequent_runs(texts, least)
    shared = docs.sparkSession.sparkContext.broadcast(flags)
    found = texts.mapInPandas(_counted(bits, shared), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def collocations(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the phrases in ``counts`` that no longer one covers.

    A phrase is cut where that gives the lowest score, a million times its count
    squared over the product of its parts' counts; of equal cuts the first counts.
    """
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    longer = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = lambda column: f"cast({column} as decimal(15, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(2)), lambda i: joined(i, F.col("size") - 1)))).alias("phrase")
    covering = longer.where(f"size = {MAX_WORDS}").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {covered_percent} * a")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each_language(found: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest scores of each ``lang`` with their ``rank``; of equal ones the more frequent, then the first by its bytes.

    A language is ranked in parts first, so that no task sorts all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = found.withColumn("__part", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "__part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    counts = count_phrases(table(spark, folder, "documents")).checkpoint()
    return best_of_each_language(collocations(counts))
