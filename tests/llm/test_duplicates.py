"""Near copies, repeated passages, benchmark text and fingerprints against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fareline.llm import decontamination, jaccard_join, merkle, substring_dedup
from fareline.llm.components import components
from fareline.llm.words import folded_words, plain_words, word_hashes
from tests.llm.conftest import SCHEMA, words


def corpus(spark, count: int = 120):
    """Texts that copy each other whole, nearly, or in passages; one group is far larger than the others."""
    pick = random.Random(3)
    passage = words(99, 70)
    texts: list[list[str]] = []
    for i in range(count):
        text = words(i, pick.randint(0, 160))
        if texts and i % 4 == 0:
            text = list(pick.choice(texts))
        elif i % 3 == 0:
            text = [*passage, *words(98, 60)]
            text[pick.randrange(len(text))] = "odd"
        elif i % 5 == 0:
            text = [*text, *passage, "end"]
        texts.append(text)
    return spark.createDataFrame([(i, " ".join(t), "en", "a", 1, None) for i, t in enumerate(texts)], SCHEMA)


def test_similarity_classes_match_all_pairs(spark, monkeypatch):
    for name in ("_VALUE_BLOCK", "_TEXT_BLOCK"):
        monkeypatch.setattr(jaccard_join, name, 16)
    docs = corpus(spark)
    sets = {}
    for r in docs.collect():
        w = folded_words(r.text)
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    linked = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    lowest = {}
    for a in sorted(linked):
        reached, new = set(), {a}
        while new:
            reached |= new
            new = set().union(*(linked[x] for x in new)) - reached
        lowest[a] = min(reached)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similarity_classes(docs).collect()}
    assert got == {a: (lowest[a], len(linked[a])) for a in sets}
    assert max(map(len, linked.values())) > 16
    kept = jaccard_join.keep_one_of_each_class(docs)
    assert {r.doc_id for r in kept.collect()} == set(lowest.values()) and kept.columns == docs.columns


def test_repeated_passages_match_all_windows(spark):
    docs = corpus(spark)
    texts = sorted((r.doc_id, plain_words(r.text)) for r in docs.collect())
    first: dict[tuple, int] = {}
    for doc_id, w in texts:
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), doc_id)
    expected = {}
    for doc_id, w in texts:
        gone = {i + k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < doc_id for k in range(50)}
        expected[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = substring_dedup.remove_repeats(docs).select("doc_id", "repeats.*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert any(gone for _, gone, _ in expected.values())


def test_windows_of_texts_hashed_together_stay_apart(monkeypatch):
    texts = [" ".join(words(seed, n)) for seed, n in ((1, 70), (2, 49), (3, 50), (1, 60))] + [None, ""]
    alone = [next(substring_dedup.anchored_windows([t]), None) for t in texts]
    for at_once in (1, 100, 50_000):
        monkeypatch.setattr(substring_dedup, "_WORDS_AT_ONCE", at_once)
        place, start, hashes, anchors = map(np.concatenate, zip(*substring_dedup.anchored_windows(texts)))
        assert [(place == i).sum() for i in range(6)] == [21, 0, 1, 11, 0, 0]
        for i in (0, 2, 3):
            own = place == i
            assert all(np.array_equal(c[own], a) for c, a in zip((start, hashes, anchors), alone[i][1:]))
        assert np.array_equal(hashes[place == 3], hashes[place == 0][:11])


def test_parts_of_the_sketch_are_merged_once_per_slice():
    parts = [np.array(cells, "<u4").tobytes() for cells in ([1, 1, 5], [2, 9], [2], [7])]
    merged = substring_dedup._merge_slice(pd.DataFrame({"slice": 3, "cells": parts}))
    bits = np.unpackbits(np.frombuffer(merged["cells"][0], np.uint8))
    assert merged["slice"].tolist() == [3] and np.flatnonzero(bits).tolist() == [1, 2]


def test_long_words_with_the_same_letters_differ():
    many = b"a" * 4096
    given = [many + b"b", b"b" + many, many, b"b" * 4096, many + b"b", b"x"]
    hashes = word_hashes(given).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == 5 and given[0] == many + b"b"


def test_odd_documents_are_kept_apart(odd_docs, no_docs):
    cut = substring_dedup.remove_repeats(odd_docs).select("doc_id", "repeats.*").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, 0), (1, 0), (2, 60), (2, 60), (3, 0), (4, 0), (5, 0), (6, 0), (6, 0)]
    assert len(substring_dedup.drop_repeated_passages(odd_docs).collect()) == 9
    classes = jaccard_join.similarity_classes(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in classes if r.doc_id not in (5, 6)) == [
        (0, None, 0), (1, 1, 2), (2, 1, 2), (2, 1, 2), (3, 3, 0), (4, 4, 0),
    ]
    kept = sorted((r.doc_id or 0) for r in jaccard_join.keep_one_of_each_class(odd_docs).collect())
    assert kept == [0, 1, 3, 4, 5, 6, 6]
    for empty in (substring_dedup.drop_repeated_passages(no_docs), jaccard_join.keep_one_of_each_class(no_docs)):
        assert empty.count() == 0 and empty.columns == no_docs.columns


def test_components_of_paths_loops_and_repeats(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 40), (50, 50)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 40: 30, 50: 50}


def test_benchmark_text_is_found_in_one_or_many_blocks(spark, odd_docs, no_docs):
    item, short = words(7, 14), ["only", "three", "words"]
    tests = spark.createDataFrame([(10, " ".join(item)), (9, "Only,three WORDS!"), (8, None), (None, "a b"), (7, "")], "item_id long, text string")
    texts = ["x " + ", ".join(item[2:13]).upper() + " y", " ".join([*short, "z", *short]), " ".join(item[:9]), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "mine") for i, t in enumerate(texts)], SCHEMA)
    for size in (1 << 20, 20):
        marked = decontamination.mark_leaks(docs, tests, "found", size).select("doc_id", "leaks", "found.*").collect()
        assert {r.doc_id: (r.n_words, r.hit, r.items) for r in marked} == {
            0: (13, list(range(1, 12)), ["10"]), 1: (7, [0, 1, 2, 4, 5, 6], ["9"]), 2: (9, [], []), 3: (0, [], []), 4: (0, [], []),
        }
        assert {r.leaks for r in marked} == {"mine"}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, tests).collect()} == {2, 3, 4}
    left = {r.doc_id: r.text for r in decontamination.remove_leaks(docs, tests, spans=True).collect()}
    assert left[0] == "x y" and left[1] == "z " and left[2] == texts[2] and left[3] is None
    assert decontamination.remove_leaks(no_docs, tests).count() == 0
    assert decontamination.remove_leaks(odd_docs, tests.limit(0)).count() == odd_docs.count()


def test_tree_roots_and_branches(spark, odd_docs):
    a = "One. Two.\nThree.\n\nFour.\nFive."
    rows = spark.createDataFrame([(a, a), (a, a.replace("Three", "3")), (a, a + " "), (a, None), (None, "")], "l string, r string")
    trees = merkle.add_tree(merkle.add_tree(rows, "l", "left"), "r", "right")
    got = trees.select(
        (F.col("left.root") == F.col("right.root")).alias("same"),
        merkle.edited_paragraphs("left", "right").alias("at"),
        merkle.likeness(merkle.leaf_digests("left"), merkle.leaf_digests("right")).alias("near"),
    ).collect()
    assert [r.same for r in got] == [True, False, False, False, True]
    assert [[tuple(p) for p in r["at"]] for r in got[:3]] == [[], [(0, 1)], [(1, 1)]]
    assert [r.near for r in got] == [1.0, 0.8, 0.8, 0.0, 1.0]
    roots = merkle.add_tree(odd_docs, "text", "tree").select("text", "tree.root").collect()
    assert len({r.root for r in roots}) == len({r.text or "" for r in roots})


def test_unchanged_parts_without_sentence_ends_keep_leaves(spark):
    # The texts are made up.
    pick = random.Random(5)
    han = "".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(400))
    spaced = " ".join(words(7, 80))
    pairs = [(t, t[: len(t) // 2] + end) for t, end in [(han, han[:200][::-1]), (spaced, " ".join(words(8, 40))), ("x" * 400, "y" * 200)]]
    pairs += [(t, t[:50] + "?" + t[50:]) for t in (han, spaced)]
    trees = merkle.add_tree(merkle.add_tree(spark.createDataFrame(pairs, "l string, r string"), "l", "left"), "r", "right")
    near = [r.near for r in trees.select(merkle.likeness(merkle.leaf_digests("left"), merkle.leaf_digests("right")).alias("near")).collect()]
    assert min(near[:2]) > 0.35 and near[2] > 0 and min(near[3:]) > 0.8


def test_leaves_hold_the_whole_text(odd_docs):
    cut = F.regexp_extract_all(F.decode(F.coalesce("text", F.lit("")).cast("binary"), merkle._BYTES), F.lit(merkle._LEAF), 0)
    rows = odd_docs.select("text", cut.alias("leaves")).collect()
    assert all(r.leaves and "".join(r.leaves).encode("latin-1").decode() == (r.text or "") for r in rows)
