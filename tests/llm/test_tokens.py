"""Token ids, counts and shards agree with the tokenizer libraries."""

from __future__ import annotations

import base64
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from fareline.llm import byte_bpe, merge_transducer, token_counts, token_shards
from fareline.llm.corpus import tokenizer_file

ALPHABET = "abehinst THE'sé漢ßﬁ½́ \x1c\n\t.,-  "


def samples(count: int = 1500) -> list[str]:
    pick = random.Random(5)
    made = ["".join(pick.choice(ALPHABET) for _ in range(pick.randrange(0, 40))) for _ in range(count)]
    return [*made, "", " ", " " * 50 + "x", "▁a▁", "<|endoftext|> <|ENDOFTEXT|>", "don't  we'LL\r\n", "x" * 5000]


def test_byte_ids_match_the_library_and_decode_in_blocks():
    vocabulary = tokenizer_file(byte_bpe.VOCABULARY)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.ByteEncoder(vocabulary)
    for text in samples():
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert ids.tolist() == library.encode_ordinary(text), text
        assert "".join(encoder.stream(ids[i : i + 1] for i in range(len(ids)))) == text


def test_texts_that_begin_alike_share_what_was_read(monkeypatch):
    parts = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "abca", "bb", "bcabca"]
    ranks = {part: rank for rank, part in enumerate(parts)}
    pick = random.Random(3)
    ends = ["".join(pick.choice("abc") for _ in range(n)) for n in range(9) for _ in range(20)]
    for most in (1, 50_000):
        monkeypatch.setattr(merge_transducer, "_MAX_HEADS", most)
        transducer = merge_transducer.MergeTransducer(ranks)
        for text in ["abcabc" + end for end in ends]:
            assert transducer.pieces(text) == merge_transducer.merged(text, ranks)
        assert len(transducer._heads) == 1
        for text in ends:
            assert transducer.pieces(text) == merge_transducer.merged(text, ranks)


def test_counts_match_the_library_for_any_chunk_size():
    model = tokenizer_file(token_counts.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.TokenCounter(model)
    for text in samples():
        expected = len(library.encode(text))
        assert [counter.count(text, chunk) for chunk in (1, 3, 16, 1 << 16)] == [expected] * 4, text


def test_shard_encoder_matches_the_library():
    vocabulary = tokenizer_file(token_shards.VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    encoder = token_shards.TokenEncoder(vocabulary, 2)
    for text in samples():
        expected = library.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


def test_odd_documents_round_trip(odd_docs):
    vocabulary = tokenizer_file(byte_bpe.VOCABULARY)
    rows = byte_bpe.encode_documents(odd_docs, vocabulary)
    back = byte_bpe.decode_documents(rows, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    counted = token_counts.count_tokens(odd_docs, tokenizer_file(token_counts.VOCABULARY)).collect()
    assert len(counted) == 9 and {r.doc_id for r in counted if r.n_tokens == 0} == {3, 4}


def test_shards_keep_order_and_read_single_documents(odd_docs, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "DOCUMENTS_PER_SHARD", 3)
    vocabulary = tokenizer_file(token_shards.VOCABULARY)
    folder = str(tmp_path / "shards")
    shards = token_shards.write_shards(odd_docs, folder, vocabulary)
    assert shards.count() > 1
    read = sorted(token_shards.read_shards(shards, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, 1, 2, 2, 3, 4, 5, 6, 6]
    assert [r.start for r in read] == np.cumsum([0, *[r.n_tokens for r in read[:-1]]]).tolist()
    assert read[4].ids == (2).to_bytes(4, "little")
    library = Tokenizer.from_str(vocabulary.decode())
    long = next(r for r in odd_docs.collect() if r.doc_id == 5)
    expected = np.array(library.encode(long.text, add_special_tokens=False).ids + [2], "<u4").tobytes()
    assert zlib.crc32(read[6].ids) == zlib.crc32(expected)
    empty = token_shards.write_shards(no_docs, str(tmp_path / "none"), vocabulary)
    assert token_shards.read_shards(empty, str(tmp_path / "none")).count() == 0


def test_a_shard_of_another_dictionary_is_refused(odd_docs, tmp_path):
    folder = str(tmp_path / "shards")
    file = token_shards.write_shards(odd_docs, folder, tokenizer_file(token_shards.VOCABULARY)).first().file
    (tmp_path / "shards" / "dictionary").write_bytes(b"other")
    with pytest.raises(ValueError, match="another dictionary"):
        token_shards.Shard(folder, file)
