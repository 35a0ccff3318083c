"""Aligning the tokens that two vocabularies make of the same text.

Tokens of both vocabularies are laid over the bytes of a text.  Where a token
of each ends at the same byte, the text can be cut, which gives groups of tokens
that cover the same bytes.  The two tokens that end a group are linked, and how
often a pair is linked in the whole corpus tells which tokens correspond.

Neither vocabulary joins characters over the space before a word, so every word
is aligned once and its result remembered.  Words that are not known yet
are aligned together, as arrays of tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.byte_bpe import SPLIT
from fareline.llm.corpus import Remembered, held, release_memory, table, tokenizer_file
from fareline.storage import fresh_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Words whose alignment a task remembers, twice as many at most.
KNOWN_WORDS = 150_000
_SPACE = "▁"
_ROWS_AT_ONCE = 256
#: Texts of so many characters together, or a single longer one, have their new words aligned at once.
_CHARACTERS_AT_ONCE = 1 << 19
_WORDS_AT_ONCE = 1 << 16
# A word with the white space before it.  Other white space than a space does not end one.
_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*)?|\s+")


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every byte where both sides have a token's end; sizes are in bytes."""
    _, i, j = np.intersect1d(np.cumsum(a_sizes), np.cumsum(b_sizes), assume_unique=True, return_indices=True)
    return i + 1, j + 1


def aligned(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[list[int], list[int]]]:
    """Cut token ids ``a`` and ``b`` of the same bytes into groups at every byte where both have a token's end."""
    groups, a_from, b_from = [], 0, 0
    for i, j in zip(*(ends.tolist() for ends in common_ends(a_sizes, b_sizes))):
        groups.append((a[a_from:i], b[b_from:j]))
        a_from, b_from = i, j
    return groups


class Word(NamedTuple):
    """Alignment of one word; ``links`` holds a 32-bit number per group, its last ids side by side."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class TokenAligner:
    """Aligns a byte-level vocabulary, a file of ranks (a), with a SentencePiece one (b), each of 65,536 tokens at most."""

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        lines = (line.split() for line in byte_vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        if max(*ranks.values(), self._b.vocab_size()) >= 1 << 16:
            raise ValueError("links are kept in 32 bits, so neither vocabulary may have more than 65,536 tokens")
        self._a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._a_bytes[rank] = token
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.vocab_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(_SPACE, " ").encode() for p, is_byte in pieces]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, tokens))) for tokens in (self._a_bytes, self._b_bytes))
        # An id is followed by a comma, or by a bar or semicolon if it is a group's last one of a or b.
        self._names = [f"{i}{sign}" for sign in ",|;" for i in range(1 << 16)]
        self._name_sizes = np.array(list(map(len, self._names)))
        self._lone_space = self._b.piece_to_id(_SPACE)
        self._new: dict[str, Word | None] = {}
        self._seen = Remembered(self._word, KNOWN_WORDS)

    def _word(self, word: str) -> Word | None:
        # A text with very many words can push out one that was known when the text began.
        return self._new[word] if word in self._new else self._words([word])[word]

    def _words(self, words: list[str]) -> dict[str, Word | None]:
        """Alignment of every word; None if one of the vocabularies does not give it back unchanged."""
        a = list(map(self._a.encode_ordinary, words))
        # The library puts the first space there itself.
        b = [ids or [self._lone_space] for ids in self._b.encode([word[1:] for word in words], num_threads=1)]
        a_bytes, b_bytes = self._a_bytes.__getitem__, self._b_bytes.__getitem__
        kept = [b"".join(map(a_bytes, i)) == b"".join(map(b_bytes, j)) == w.encode() for w, i, j in zip(words, a, b)]
        found = dict.fromkeys(words)
        if not all(kept):
            words, a, b = ([x for x, keep in zip(values, kept) if keep] for values in (words, a, b))
        if words:
            found.update(zip(words, self._aligned_words(a, b)))
        return found

    def _aligned_words(self, a: list[list[int]], b: list[list[int]]) -> Iterator[Word]:
        """Align the ids of many words at once: a word ends where both of its last tokens do, so no group reaches over it."""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        a_ends, b_ends = common_ends(self._a_sizes[a], self._b_sizes[b])
        links = (a[a_ends - 1] << 16 | b[b_ends - 1]).astype("<u4").tobytes()

        # Every group's ids of a stand before its ids of b.
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))] = a
        names[np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = b
        names[a_ends + np.append(0, b_ends[:-1]) - 1] += 1 << 16
        names[a_ends + b_ends - 1] += 2 << 16
        groups = "".join(map(self._names.__getitem__, names.tolist()))

        word_ends = np.cumsum(n_a)
        group_ends = np.cumsum(self._name_sizes[names])[word_ends + np.cumsum(n_b) - 1].tolist()
        link_ends = (4 * np.searchsorted(a_ends, word_ends, "right")).tolist()
        group_from = link_from = 0
        for *sizes, group_end, link_end in zip(n_a.tolist(), n_b.tolist(), group_ends, link_ends):
            yield Word(*sizes, groups[group_from : group_end - 1], links[link_from:link_end])
            group_from, link_from = group_end, link_end

    def align(self, texts: list[str | None]) -> Iterator[Word]:
        """Alignment of a space and the text, for every text.

        A text that is null or empty, or that one of the vocabularies does not give back unchanged, has no tokens.
        """
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= _CHARACTERS_AT_ONCE or end == len(texts):
                yield from self._align_part(texts[start:end])
                start, size = end, 0

    def _align_part(self, texts: list[str | None]) -> Iterator[Word]:
        found = [_WORDS.findall(" " + text) if text else [] for text in texts]
        new = self._seen.unknown(chain.from_iterable(found))
        for start in range(0, len(new), _WORDS_AT_ONCE):
            self._new |= self._words(new[start : start + _WORDS_AT_ONCE])
        for text in found:
            words = list(map(self._seen.__getitem__, text))
            if not words or None in words:
                yield Word(0, 0, "", b"")
            else:
                n_a, n_b, groups, links = zip(*words)
                yield Word(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))
        self._new = {}


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links`` for every row of ``docs``.

    ``groups`` reads like ``a1,a2|b1;a3|b2,b3``; ``links`` has the last ids of each
    group as ``a * 65536 + b``, little-endian.  Rows are aligned one by one, so
    repeated rows give repeated results.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        aligner = held(TokenAligner, byte_vocabulary, piece_vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                made = zip(*aligner.align(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, f.type) for c, f in zip(made, list(schema)[1:]))], schema=schema)
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links binary")


def count_links(aligned_docs: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``count``, how often the two ids are linked in all of ``aligned_docs``.

    Linked tokens end with the same bytes, so one is the end of the other.  That bounds the
    rows by the two vocabularies (each token has few ends), however large the corpus is.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                new, times = np.unique(np.frombuffer(b"".join(batch["links"][start : start + _ROWS_AT_ONCE]), "<u4"), return_counts=True)
                both, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
                codes, counts = both, np.bincount(place, np.concatenate([counts, times]), len(both)).astype(np.int64)
        yield pd.DataFrame({"a": (codes >> 16).astype(np.int32), "b": (codes & 0xFFFF).astype(np.int32), "count": counts})

    return aligned_docs.select("links").mapInPandas(count, "a int, b int, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def judge_links(aligned_docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned_docs`` with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of its ``b``, ties
    included; ``count_sum`` adds up the counts of all links.  ``counts`` is what
    ``count_links`` returns, a table that the vocabularies bound, so every task gets it whole.
    """
    known = counts.toPandas()
    known["best"] = known["count"] == known.groupby("b")["count"].transform("max")
    known["code"] = known["a"].to_numpy(np.int64) * 65536 + known["b"]
    known = known.sort_values("code")
    columns = known["code"].to_numpy(np.uint32), known["count"].to_numpy(np.int64), known["best"].to_numpy(bool)
    shared = aligned_docs.sparkSession.sparkContext.broadcast(columns)

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes, count, best = shared.value
        for batch in batches:
            places = (np.searchsorted(codes, np.frombuffer(links, "<u4")) for links in batch)
            yield pd.DataFrame([(len(p), int(best[p].sum()), int(count[p].sum())) for p in places], columns=["n_links", "n_best", "count_sum"])

    return aligned_docs.withColumn("__judged", judge("links")).select(*aligned_docs.columns, "__judged.*")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    made = align_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY))
    groups = F.col("groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)).alias("groups_sha256")
    path = fresh_dir(spark, "token-alignment")
    made.select("doc_id", "n_a", "n_b", "links", digest).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    judged = judge_links(stored, count_links(stored))
    # A group has one link.
    return judged.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
