"""Aligned tokens against the libraries' tokens of whole texts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from fareline.llm import token_alignment as alignment
from fareline.llm.corpus import tokenizer_file


def plain_alignment(text: str | None, a_vocabulary: Tokenizer, b_vocabulary: sentencepiece.SentencePieceProcessor, signs: dict[str, int]):
    """Ids of both vocabularies, and the groups between common ends, by comparing all ends."""
    if not text:
        return [], [], []
    a = a_vocabulary.encode(" " + text, add_special_tokens=False).ids
    b = b_vocabulary.encode(text)
    a_bytes = [bytes(signs[c] for c in a_vocabulary.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_vocabulary.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_vocabulary.id_to_piece(i)]]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], []
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for k in range(1, len(a) + 1):
        for m in range(j + 1, len(b) + 1):
            if a_ends[k - 1] == b_ends[m - 1]:
                groups.append((a[i:k], b[j:m]))
                i, j = k, m
    return a, b, groups


def test_alignment_matches_whole_texts(spark, small, odd_docs, no_docs):
    files = [tokenizer_file(name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    # Bytes that are no visible Latin-1 character are written as characters from 256 on.
    hidden = [c for c in range(256) if c < 33 or 127 <= c <= 160 or c == 173]
    signs = {chr(c): c for c in range(256) if c not in hidden} | {chr(256 + i): c for i, c in enumerate(hidden)}
    # Made-up texts with white space of all kinds, names of special tokens and characters that vocabularies change.
    odd = ["  a  b \n c ", "\n\n x", "a  b\u0085 c", "x\x1c y!\x1c!", "<|endoftext|> <s> </s>", "one ▁two", " ", "   ", "tab\t\tend\t", "é漢字 'll it's 1234", None, ""]
    texts = odd + [r.text[:700] for r in spark.read.parquet(f"{small}/documents.parquet").where("text is not null").collect()]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = {i: plain_alignment(t, a, b, signs) for i, t in enumerate(texts)}
    made = alignment.align_tokens(docs, *files).cache()
    counts = Counter((left[-1], right[-1]) for _, _, groups in expected.values() for left, right in groups)
    best = {}
    for (_, right), n in counts.items():
        best[right] = max(n, best.get(right, 0))
    links = alignment.count_links(made)
    assert {(r.a, r.b): r["count"] for r in links.collect()} == counts
    for r in alignment.judge_links(made, links).collect():
        a_ids, b_ids, groups = expected[r.doc_id]
        ends = [(left[-1], right[-1]) for left, right in groups]
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a_ids), len(b_ids), text, len(groups)), repr(texts[r.doc_id])
        assert (r.count_sum, r.n_best) == (sum(counts[e] for e in ends), sum(counts[e] == best[e[1]] for e in ends))
    assert not expected[odd.index("one ▁two")][0] and expected[odd.index("  a  b \n c ")][0]
    assert alignment.align_tokens(odd_docs, *files).count() == odd_docs.count()
    empty = alignment.align_tokens(no_docs, *files)
    assert alignment.judge_links(empty, alignment.count_links(empty)).count() == 0


def test_new_words_of_many_texts_are_aligned_together(monkeypatch):
    files = [tokenizer_file(name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    # Made-up words, some too long to be remembered.
    texts = [" ".join(f"word{i * k}{'long' * (k % 20)}" for k in range(40)) for i in range(30)] + [None, "", "one ▁two", "one two"]
    alone = [next(alignment.TokenAligner(*files).align([text])) for text in texts[-6:]]
    calls, encode = [], sentencepiece.SentencePieceProcessor.encode
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "encode", lambda self, *a, **b: calls.append(1) or encode(self, *a, **b))
    made = list(alignment.TokenAligner(*files).align(texts))
    assert len(calls) == 1
    assert made[-6:] == alone and [word.n_a > 0 for word in made[-4:]] == [False, False, False, True]
    # Words forgotten while a text is read are aligned again.
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 3)
    forgetful = alignment.TokenAligner(*files)
    assert [word for _ in range(2) for word in forgetful.align(texts)] == made * 2


def test_groups_end_wherever_both_vocabularies_end_a_token():
    a, b = [1, 2, 3, 4, 5], [6, 7, 8, 9]
    assert alignment.aligned(a, b, [2, 1, 3, 1, 1], [1, 1, 4, 2]) == [([1], [6, 7]), ([2, 3], [8]), ([4, 5], [9])]
    assert alignment.aligned([1], [2], [3], [3]) == [([1], [2])] and alignment.aligned([], [], [], []) == []
