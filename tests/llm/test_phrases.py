"""Phrases against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fareline.llm import phrases
from tests.llm.conftest import SCHEMA


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int) -> dict[str, list[tuple]]:
    """The phrases of each language, best first, by counting everything."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.setdefault(lang or "und", Counter()).update(
                " ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
            )
    out = {}
    for lang, f in counts.items():
        found = []
        total = sum(n for phrase, n in f.items() if " " not in phrase)
        frequent = {p: n for p, n in f.items() if " " in p and n >= least}
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            if not any(len(p) > len(phrase) and f" {phrase} " in f" {p} " and 2 * n >= a for p, n in frequent.items()):
                found.append((-score, -a, phrase.encode(), l, r))
        out[lang] = [(i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found), 1)]
    return out


def test_phrases_match_plain_counts(spark, monkeypatch, no_docs):
    monkeypatch.setattr(phrases, "_RUNS_PER_PARTITION", 2000)
    pick = random.Random(4)
    words = ["The", "a", "of", "new", "york", "City", "été", "漢字", "x\x00y", "b c", "1", "<s>"]
    rows = [(None, None), ("en", ""), ("en", "new york city " * 3000), (None, " \t.,!?"), ("fr", "York,new york\fcity new\tyork")]
    for i in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(pick.randint(1, 60)))
        rows.append((pick.choice(["en", "en", "fr", None]), text))
    docs = spark.createDataFrame([(i % 200, text, lang, "a", 1, None) for i, (lang, text) in enumerate(rows)], SCHEMA)
    expected = plain_phrases(rows, phrases.MIN_COUNT)
    found = phrases.collocations(phrases.count_phrases(docs))
    for top in (10_000, 5):
        got: dict[str, list[tuple]] = {}
        for r in phrases.best_of_each_language(found, top).orderBy("lang", "rank").collect():
            got.setdefault(r.lang, []).append(tuple(r)[1:])
        assert got == {lang: best[:top] for lang, best in expected.items() if best}
    assert max(map(len, expected.values())) > 5
    assert phrases.collocations(phrases.count_phrases(no_docs)).count() == 0


def test_long_texts_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK_WORDS", 7)
    blocks = phrases._blocks(iter([spark.createDataFrame([("en", "a b c d. " * 9), ("en", "a b")], "lang string, text string").toPandas()]))
    counts: Counter = Counter()
    for words, keys, times in blocks:
        for run, n in zip(np.stack(phrases._numbers_of(keys), axis=1).tolist(), times.tolist()):
            counts[b" ".join(words[i][1] for i in run if i).decode()] += n
    assert counts == {"a": 10, "b": 10, "c": 9, "d": 9, "a b": 10, "b c": 9, "c d": 9, "a b c": 9, "b c d": 9}


def test_summary_keeps_every_frequent_number():
    pick = np.random.default_rng(1)
    numbers = np.concatenate([pick.integers(0, 1 << 32, 40_000), np.repeat(np.arange(50), 10), np.repeat(7_000_000, 3_000)]).astype(np.uint32)
    pick.shuffle(numbers)
    summary = phrases.FrequentRuns(len(numbers), 10)
    for part in np.array_split(numbers, 37):
        summary.add(*np.unique(part, return_counts=True))
    found = set(summary.found().tolist())
    assert found >= {*range(50), 7_000_000} and len(found) <= len(numbers) // 10 + 1


def test_products_beyond_64_bits_are_exact(spark):
    a, l, r = 3_000_000_007, 3_000_000_019, 9_000_000_001
    rows = [("en", "", 0, 10**11), ("en", "a", 1, l), ("en", "b", 1, r), ("en", "a b", 2, a)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).select(F.col("score")).first()
    assert found.score == 1_000_000 * a * a // (l * r)
