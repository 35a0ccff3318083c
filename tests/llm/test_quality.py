"""Quality scores: plain arithmetic, held-out rows, copies and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fareline.llm import quality
from fareline.storage import fresh_dir
from tests.llm.conftest import words


def _texts(count: int) -> list[tuple[int, str, int]]:
    """Made-up prose; every third text is spoilt by signs, capitals or repeats."""
    rows = []
    for i in range(count):
        prose = " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words(i, 20 + i % 90)))
        spoilt = [prose.replace(" ", "### "), prose.upper(), " ".join(words(i, 1) * 50)][i // 3 % 3]
        rows.append((i, spoilt if i % 3 == 0 else prose, int(i % 3 != 0)))
    return rows


def test_scores_equal_the_density_formula(spark):
    docs = spark.createDataFrame(_texts(300), "doc_id long, text string, quality int")
    measured = quality.with_statistics(docs).join(docs.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(measured)
    x = np.array([quality.statistics(text) for _, text, _ in _texts(300)])
    good = np.array([q for *_, q in _texts(300)], bool)
    common = np.cov(np.concatenate([x[good], x[~good]]).T, bias=True)
    densities = []
    for rows in (x[good], x[~good]):
        share = max(quality.SHRINKAGE, quality.N_STATISTICS / len(rows))
        cov = (1 - share) * np.cov(rows.T, bias=True) + share * common + 1e-3 * np.eye(x.shape[1])
        away = x - rows.mean(axis=0)
        densities.append(np.log(len(rows) / len(x)) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away))
    expected = 1 / (1 + np.exp(np.clip(densities[1] - densities[0], -700, 700)))
    assert np.allclose(model.scores(x), expected, atol=1e-6)


def test_held_out_texts_are_judged_without_their_labels(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(_texts(300), "doc_id long, text string, quality int")
    scores = []
    for label in (F.col("quality"), F.when(quality.held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality"))):
        folder = fresh_dir(spark, "quality-labels")
        docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
        docs.select("doc_id", label.alias("quality")).write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: (r.score, r.predicted) for r in quality.run_document_quality(spark, folder).where("held_out").collect()})
    assert {i: p for i, (_, p) in scores[0].items()} == {i: int(i % 3 != 0) for i in scores[0]}
    assert all(abs(scores[0][i][0] - scores[1][i][0]) < 1e-9 for i in scores[0])

    measured = quality.with_statistics(docs).join(docs.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(measured)
    odd = quality.with_statistics(odd_docs).select(quality.quality_score(F.col("x"), model).alias("score")).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 for r in odd)
    assert quality.fit_quality(measured.where("quality = 1")) is None
    assert quality.with_statistics(no_docs).select(quality.quality_score(F.col("x"), None)).count() == 0


def test_copies_count_once(spark):
    docs = spark.createDataFrame(_texts(60), "doc_id long, text string, quality int")
    measured = quality.with_statistics(docs).join(docs.select("doc_id", "quality"), "doc_id")
    copied = measured.where("doc_id = 3").crossJoin(spark.range(400)).drop("id").unionByName(measured)
    once, often = quality.fit_quality(measured), quality.fit_quality(copied)
    assert np.allclose(once.bad.mean, often.bad.mean) and np.allclose(once.good.whiten, often.good.whiten)
