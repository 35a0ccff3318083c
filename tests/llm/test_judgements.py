"""Page verdicts, languages and toxicity."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fareline.llm import host_trust, language_id, toxicity
from fareline.storage import fresh_dir
from tests.llm.conftest import SCHEMA


def test_rules_and_spread_decide_pages(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [
        (1, "https://A.Example.org/es/1?q=://b", None),
        (2, "http://example.org/en/12#top", link("friend.net", "friend.net")),
        (3, "http://example.org/en/2", None),
        (4, "http://notexample.org", ""),
        (5, "http://x.com/de/1", None),
        (6, "http://shady.net/a", link("x.com")),
        (7, "http://friend.net/a", None),
        (8, "http://alone.net", None),
        (9, "mailto:x", None),
        (10, None, link("x.com")),
        (10, None, link("x.com")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(pages).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"),
        4: ("notexample.org", "", None, "allow"),
        5: ("x.com", "/de/1", "com/de/", "block"),
        6: ("shady.net", "/a", None, "block"),
        7: ("friend.net", "/a", None, "allow"),
        8: ("alone.net", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
    }
    assert host_trust.judge_pages(pages).count() == 11
    assert host_trust.judge_pages(pages.limit(0)).count() == 0


def test_longest_fitting_rule_decides(spark):
    pick = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "ba.org", "com", "a.com"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/y"]
    rules = [host_trust.Rule(h, p, pick.choice(["allow", "block"])) for h in hosts[:5] for p in paths[1:] if pick.random() < 0.5]
    found = host_trust.matching_rule(F.col("host"), F.col("path"), tuple(rules))
    pages = spark.createDataFrame([(h, p) for h in hosts for p in paths], "host string, path string")
    for r in pages.select("host", "path", found.alias("found")).collect():
        fits = [x for x in rules if f".{r.host}".endswith(f".{x.host}") and r.path.startswith(x.path)]
        best = max(fits, key=lambda x: (len(x.host + x.path), len(x.host)), default=None)
        assert (r.found and tuple(r.found)) == (best and (best.host + best.path, best.verdict))


def test_spread_settles_at_the_stationary_scores(spark):
    # A small loop, and a path that leads ten links away from every seed.
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "p0"), *((f"p{i}", f"p{i + 1}") for i in range(9))]
    seeds = {"a": 1.0, "d": 0.5}
    hosts = sorted({host for edge in edges for host in edge})
    moves = np.zeros((len(hosts), len(hosts)))
    for src, dst in edges:
        moves[hosts.index(dst), hosts.index(src)] = 0.85 / sum(s == src for s, _ in edges)
    exact = np.linalg.solve(np.eye(len(hosts)) - moves, [0.15 * seeds.get(h, 0) for h in hosts])
    tables = spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame(list(seeds.items()), "host string, score double")
    got = {r.host: r.score for r in host_trust.spread(*tables, tolerance=1e-6).collect()}
    assert sorted(got) == hosts and np.allclose([got[h] for h in hosts], exact, rtol=1e-5)


def test_distrust_reaches_far_hosts_but_no_strangers(spark):
    # Made-up sites: eleven link in a row to a blocked one, and two share only a public suffix.
    chain = [f"s{i}.net" for i in range(11)] + ["bad.com"]
    rows = [(i, f"http://{a}/", f'<a href="http://{b}/">') for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    rows += [
        (20, "http://bad.com/de/", None),
        (21, "http://evil.co.uk/", '<a href="http://bad.com/">'),
        (22, "http://library.co.uk/", None),
        (23, "http://shop.evil.co.uk/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in host_trust.judge_pages(pages).collect()}
    assert verdicts == {i: "allow" if i == 22 else "block" for i in verdicts}


def _speech(kind: str, seed: int, n: int) -> str:
    syllables = {"aa": "ka lo mi tu ra", "bb": "sch ung ein ver ich"}[kind].split()
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))


def test_languages_are_learned_from_labelled_rows(spark, odd_docs, no_docs):
    rows = [(i, _speech(kind, i, 3 + i % 40), kind, "a", 1, None) for i, kind in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa", "a", 1, None), (901, "12 !", "bb", "a", 1, None)], SCHEMA)
    model = language_id.fit_languages(docs.where("doc_id < 80"))
    got = docs.select("doc_id", "lang", language_id.language(F.col("text"), model, spark).alias("p")).select("*", "p.*").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    kept = language_id.keep_known_languages(docs)
    assert {r.doc_id for r in kept.collect()} == set(range(120)) and kept.columns == docs.columns
    assert language_id.keep_known_languages(odd_docs).where("text is null or text = ''").count() == 0
    assert language_id.keep_known_languages(no_docs).count() == 0


def test_toxic_texts_score_higher(spark, odd_docs, no_docs):
    # The insults are invented words.
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        text = _speech("aa", i, 40).split()
        for k in range(3 * toxic):
            text[(7 * k + i) % 40] = ["zubbo", "Grulk", "pl1mf", "snorv"][(i // 4 + k) % 4]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert min(r.score for r in scored if r.toxic) > max(r.score for r in scored if not r.toxic)
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == 9 and all(0 <= r.score < 0.7 for r in odd)
    assert toxicity.fit_toxicity(docs.where("toxic = 0")) is None
    assert toxicity.score_toxicity(no_docs, None).count() == 0
    # Columns named like those that the trees add stay as they are.
    clashing = docs.where("doc_id < 9").withColumns({c: F.lit(c) for c in ("prediction", "probability", "rawPrediction", "features", "raw", "row", "score")})
    again = toxicity.score_toxicity(clashing, model).collect()
    assert all(r.prediction == "prediction" and r.raw == "raw" and r.row == "row" and isinstance(r.score, float) for r in again)


def test_held_out_labels_change_no_toxicity_score(spark):
    # The insults and all other words are invented.
    rows = [(i, " ".join([*_speech("aa", i, 30).split(), *["zubbo", "grulk"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = []
    for toxic in (F.col("toxic"), F.when(toxicity.held_out("doc_id"), 1 - F.col("toxic")).otherwise(F.col("toxic"))):
        folder = fresh_dir(spark, "toxic-labels")
        docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
        docs.select("doc_id", toxic.alias("toxic")).write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: r.score for r in toxicity.run_document_toxicity(spark, folder).collect()})
    assert scores[0] == scores[1]
    held = {r.doc_id for r in docs.where(toxicity.held_out("doc_id")).collect()}
    assert {i for i in held if scores[0][i] >= toxicity.TOXIC_SCORE} == {i for i in held if i % 4 == 0}


def test_copies_of_a_toxic_text_leave_the_lexicon_alone(spark):
    # The insults and all other words are invented.
    rows = [(" ".join([*_speech("aa", i, 40).split(), *["zubbo", "grulk"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)]
    copied = [(" ".join(f"rare{k}x{n}" for n in range(200)), 1) for k in range(4) for _ in range(100)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + copied, "text string, toxic int"))
    assert {"zubbo", "grulk"} <= model.lexicon and not any(word.startswith("rare") for word in model.lexicon)


def test_copies_of_a_text_leave_other_languages_in_the_sample(spark):
    rows = [(_speech(kind, i, 20), kind) for i, kind in enumerate(["aa", "bb"] * 20)]
    texts = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    # The copied text is the one that a sample by hash takes first.
    first = texts.where("lang = 'aa'").orderBy(F.pmod(F.xxhash64("text"), F.lit(1_000_000))).limit(1)
    docs = first.crossJoin(spark.range(0, 400, 1, 1)).drop("id").union(texts)
    model = language_id.fit_languages(docs, rows=80)
    assert [found for found, _ in model.predict([text for text, _ in rows])] == [lang for _, lang in rows]
