"""Token ids of a corpus in binary shards from which single documents can be read.

A shard holds documents in ascending ``doc_id`` order, each compressed on its
own with Zstandard and a dictionary that all shards share.  Behind them stand
an index (ids, offsets, lengths) and a footer with the dictionary's hash, so a
reader fetches the footer, the index and one document.  A task writes a shard
under a name of its own and reports it; only reported shards count, so a task
that is lost or runs twice leaves no wrong result.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm.corpus import Remembered, held, table, tokenizer_file
from fareline.storage import fresh_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
DOCUMENTS_PER_SHARD = 8192
#: Bounds on what the dictionary is trained on.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 400, 8000
DICTIONARY_BYTES = 64 << 10
_NO_ID = -(1 << 63)
_LEVEL = 1
# Hash of the dictionary, bytes of compressed documents, number of documents.
_FOOTER = "<32sQQ"
_INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])
# Lower-cases A-Z and turns ASCII white space into spaces; the vocabulary tells neither apart.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))

# Small Latin letters, then perhaps signs; ">" is left out because it ends the names of special tokens.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-=?@\[-`{-~]*)")
# Byte-level vocabularies write bytes that are no visible Latin-1 character as characters from 256 on, in order.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES)}


class TokenEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins characters across it, so
    the library encodes each run between spaces once and its ids are remembered.
    """

    def __init__(self, vocabulary: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary.decode())
        self._end = struct.pack("<I", end_id)
        self._seen = Remembered(self._encode_run)

    def _encode_run(self, run: bytes) -> bytes:
        found = _PLAIN_WORD.fullmatch(text := run.decode())
        if not found:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif signs := found[2]:
            # Signs behind a letter are tokens of their own, so the word before them may be known.
            return self._seen[found[1].encode()] + self._seen[signs.encode()]
        else:
            # Such a word is one piece, which normalising and splitting leave as it is.
            ids = [token.id for token in self._tokenizer.model.tokenize(run.decode("latin-1").translate(_BYTE_SIGNS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # Only the names of special tokens depend on case.
        runs = (data if b"<|" in data else data.translate(_FOLDED)).split(b" ")
        return b"".join(map(self._seen.__getitem__, runs)) + self._end


def train_dictionary(docs: DataFrame, count: int, vocabulary: bytes, end_id: int) -> bytes:
    """Dictionary from the serialized ids of a bounded sample of ``count`` rows; it changes file sizes, never what is read back."""
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count // SAMPLE_DOCUMENTS))) == 0
    rows = docs.where(chosen & (F.col("text") != "")).select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(2 * SAMPLE_DOCUMENTS).collect()
    parts = [held(TokenEncoder, vocabulary, end_id).encode(r.text) for r in rows]
    if sum(map(len, parts)) < 10 * DICTIONARY_BYTES:
        return b"".join(parts)[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _write_shards(folder: str, dictionary: bytes):
    """Rows arrive in order of shard and document; each shard is written as it is read."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(folder)
        out, current, name, offset, index = None, None, "", 0, []

        def close() -> pd.DataFrame:
            entries = np.array(index, _INDEX)
            out.write(entries.tobytes() + struct.pack(_FOOTER, hashlib.sha256(dictionary).digest(), offset, len(entries)))
            out.close()
            return pd.DataFrame([(current, name, int(entries["n_tokens"].sum()))], columns=["shard", "file", "n_tokens"])

        for batch in batches:
            for shard, doc_id, n_tokens, frame in zip(batch["shard"], batch["key"], batch["n_tokens"], batch["frame"]):
                if shard != current:
                    if out:
                        yield close()
                    current, name, offset, index = shard, f"shard-{shard:06d}-{uuid4().hex}.zids", 0, []
                    out = files.open_output_stream(f"{base}/{name}")
                out.write(frame)
                index.append((doc_id, offset, n_tokens))
                offset += len(frame)
        if out:
            yield close()

    return write


def write_shards(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into shards in ``folder``, a new folder that all executors reach.

    Returns ``shard``, ``file``, ``n_tokens`` and ``start``, the ids in all shards
    before.  Null texts count as empty, repeated ids stand side by side in the
    order of their ids, and rows without id come first.
    """
    spark = docs.sparkSession
    files, base = _open(folder)
    files.create_dir(base, recursive=True)
    count = docs.count()
    dictionary = train_dictionary(docs, count, vocabulary, end_id)
    with files.open_output_stream(f"{base}/dictionary") as f:
        f.write(dictionary)

    @F.pandas_udf("n_tokens long, frame binary")
    def compressed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = held(TokenEncoder, vocabulary, end_id)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=shared)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "frame": [compressor.compress(i) for i in ids]})

    key = F.coalesce("doc_id", F.lit(_NO_ID))
    keyed = docs.select(key.alias("key"), "text")
    shards = max(1, -(-count // DOCUMENTS_PER_SHARD))
    cuts = keyed.stat.approxQuantile("key", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    bounds = F.array(*[F.lit(c) for c in sorted({int(c) for c in cuts})]).cast("array<bigint>")
    placed = keyed.select(F.size(F.filter(bounds, lambda c: c <= F.col("key"))).alias("shard"), "key", compressed("text").alias("made"))
    ordered = placed.select("shard", "key", "made.*").repartitionById(shards, "shard").sortWithinPartitions("shard", "key", "frame")
    written = ordered.mapInPandas(_write_shards(folder, dictionary), "shard int, file string, n_tokens long")
    found = written.toPandas().sort_values("shard")
    found["start"] = found["n_tokens"].cumsum() - found["n_tokens"]
    return spark.createDataFrame(found.astype({"start": "int64"}), "shard int, file string, n_tokens long, start long")


class Shard:
    """One shard opened for reading; checks that its documents were written with the folder's dictionary."""

    def __init__(self, folder: str, file: str):
        files, base = _open(folder)
        with files.open_input_stream(f"{base}/dictionary") as f:
            dictionary = f.read()
        self._file = files.open_input_file(f"{base}/{file}")
        size, length = self._file.size(), struct.calcsize(_FOOTER)
        digest, self._end, count = struct.unpack(_FOOTER, self._file.read_at(length, size - length))
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{file} was written with another dictionary")
        self.index = np.frombuffer(self._file.read_at(count * _INDEX.itemsize, self._end), _INDEX)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._decompressor = zstandard.ZstdDecompressor(dict_data=shared)

    def ids(self, place: int) -> bytes:
        """Ids of the document at ``place`` in the index; reads no other document."""
        start = int(self.index["offset"][place])
        end = int(self.index["offset"][place + 1]) if place + 1 < len(self.index) else self._end
        return self._decompressor.decompress(self._file.read_at(end - start, start))


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in ``shards``, as ``write_shards`` returns them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                shard = Shard(folder, file)
                starts = start + np.cumsum(shard.index["n_tokens"]) - shard.index["n_tokens"]
                for i in range(0, len(starts), 500):
                    part = shard.index[i : i + 500]
                    doc_id = pd.Series(part["doc_id"].astype("int64"), dtype="Int64").mask(part["doc_id"] == _NO_ID)
                    ids = [shard.ids(i + k) for k in range(len(part))]
                    yield pd.DataFrame({"doc_id": doc_id, "start": starts[i : i + 500].astype("int64"), "n_tokens": part["n_tokens"].astype("int64"), "ids": ids})

    count = max(1, shards.count())
    return shards.repartition(count, "shard").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of every document to shards, read them back, and report where each document stands."""
    made = fresh_dir(spark, "token-shards")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    shards = write_shards(docs, made, tokenizer_file(VOCABULARY))
    return read_shards(shards, made).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
