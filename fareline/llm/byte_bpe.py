"""Encoding texts to byte-level BPE token ids, and decoding ids to text as they arrive.

Merges are compiled into a transducer (``merge_transducer``) that reads each
split piece once.  Pieces repeat a lot, so every task remembers the ids of the
pieces it has seen, in a table of bounded size.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import Remembered, convert_column, held, table, tokenizer_file
from fareline.llm.merge_transducer import MergeTransducer

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DECODE_IDS = 1 << 16
#: Words whose ids a task remembers, twice as many at most.
KNOWN_RUNS = 200_000


class ByteEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.bytes_of = {int(rank): base64.b64decode(token) for token, rank in lines}
        # One character per byte, so that pieces can be looked up as strings.
        self._ranks = {token.decode("latin-1"): rank for rank, token in self.bytes_of.items()}
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in self._ranks.items()}
        self._transducer = MergeTransducer(self._ranks)
        self._split = regex.compile(SPLIT)
        # Runs that the split pattern treats alike wherever they stand: words with one space before, and white space.
        self._runs = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
        self._seen = Remembered(self._encode_run, KNOWN_RUNS)

    def _encode_run(self, run: str) -> bytes:
        pieces = self._split.findall(run)
        if len(pieces) > 1:
            return b"".join(map(self._seen.__getitem__, pieces))
        symbols = run.encode().decode("latin-1")
        # A piece that is a token stands as it is, even if merging would not give it.
        return self._ids.get(symbols) or b"".join(map(self._ids.__getitem__, self._transducer.pieces(symbols)))

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._seen.__getitem__, self._runs.findall(text or "")))

    def stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of consecutive blocks of ids; a character whose bytes span blocks comes out once it is complete."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for block in ids:
            yield characters.decode(b"".join(map(self.bytes_of.__getitem__, block.tolist())))
        yield characters.decode(b"", final=True)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4")
        return "".join(self.stream(numbers[i : i + _DECODE_IDS] for i in range(0, len(numbers), _DECODE_IDS)))


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Documents as ``doc_id``, ``ids`` and ``n_tokens``, one row per row of ``docs``, repeated rows included.

    ``ids`` is binary, little-endian unsigned 32-bit; null and empty texts have none.
    """
    texts = docs.select("doc_id", F.col("text").alias("ids"))
    ids = convert_column(texts, "ids", "binary", lambda: held(ByteEncoder, vocabulary).encode)
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with a column ``text``, decoded from the token ids in ``ids``."""
    return convert_column(encoded.withColumn("text", F.col("ids")), "text", "string", lambda: held(ByteEncoder, vocabulary).decode)


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids, and digest of the text decoded from them, for every document."""
    vocabulary = tokenizer_file(VOCABULARY)
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
