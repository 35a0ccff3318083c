"""Token counts of texts under a SentencePiece BPE vocabulary, without making token ids.

A text is cut into chunks.  Tokens never reach over the start of a word, so a
chunk acts on the count like this: its first characters finish whatever word
was open before it, the words after them add a fixed number, and its last word
stays open.  Two neighbouring chunks join into one such map, in any grouping,
so maps are joined in rounds of pairs.  The merge transducer cuts words into
pieces, and only their number is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import Remembered, held, table, tokenizer_file
from fareline.llm.merge_transducer import MergeTransducer, merged

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_CHARACTERS = 1 << 16
_SPACE = "▁"
_WORDS = re.compile(" +[^ ]*")
_HEAD = re.compile(" *[^ ]*")


class ChunkMap(NamedTuple):
    """What a chunk adds: ``tail`` is None when no word starts in it, so that all of it is ``head``."""

    head: str
    inside: int
    tail: str | None


class TokenCounter:
    """Counts tokens as the library does: a space goes before the text, unknown characters fall back to bytes."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = (i for i in range(pieces.vocab_size()) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)))
        self._ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        self._transducer = MergeTransducer(self._ranks)
        self._words = Remembered(self._count)

    def _count(self, word: str) -> int:
        """Tokens of one word with the spaces before it."""
        symbols = word.replace(" ", _SPACE)
        # Runs of spaces have equal ranks, which only plain merging resolves from the left.
        found = merged(symbols, self._ranks) if word[1:2] == " " else self._transducer.pieces(symbols)
        return sum(1 if piece in self._ranks else len(piece.encode()) for piece in found)

    def chunk(self, text: str) -> ChunkMap:
        head = _HEAD.match(text).group()
        words = _WORDS.findall(text, len(head))
        return ChunkMap(head, sum(map(self._words.__getitem__, words[:-1])), words[-1] if words else None)

    def joined(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """One map for two neighbouring chunks."""
        if left.tail is None:
            both = left.head + right.head
            head = _HEAD.match(both).group()
            seam = _WORDS.findall(both, len(head))
        else:
            head, seam = left.head, _WORDS.findall(left.tail + right.head)
        tail = right.tail
        if tail is None and seam:
            tail = seam.pop()
        return ChunkMap(head, left.inside + sum(map(self._words.__getitem__, seam)) + right.inside, tail)

    def count(self, text: str | None, chunk: int = CHUNK_CHARACTERS) -> int:
        if not text:
            return 0
        text = " " + text.replace(_SPACE, " ")
        maps = [self.chunk(text[i : i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.joined(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inside, tail = maps[0]
        return self._words[head] + inside + (self._words[tail] if tail else 0)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of ``text``; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = held(TokenCounter, model)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether a document has more than ``limit`` tokens; null counts as empty.

    Rows are judged one by one, so repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context limit."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file(VOCABULARY))
