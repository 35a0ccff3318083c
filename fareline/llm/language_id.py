"""Language of texts by a string kernel.

Two texts are alike when they share character n-grams of one to three
characters; the kernel is the cosine of which n-grams are present.  A few
labelled texts serve as landmarks, a text is described by its kernel values
with them (Nystroem's method), and one ridge regression per language is fitted
on that.  A batch of texts is scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import held, table

UNDETERMINED = "und"
#: About how many labelled texts are used to fit, shared evenly among the languages.
TRAINING_ROWS = 1600
LANDMARKS = 200
RIDGE = 1e-2
#: Least score at which a document of a corpus is kept.
MIN_SCORE = 0.2
_BITS = 14
_BLOCK = 1 << 20
_ROWS_AT_ONCE = 256
# Odd multipliers for one, two and three characters.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def mark_ngrams(text: str, row: np.ndarray) -> None:
    """Set the places in ``row`` of the n-grams of the lower-cased text; places are hashes of ``_BITS`` bits."""
    for start in range(0, len(text), _BLOCK):
        block = text[start : start + _BLOCK + 2].lower()
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(3, len(codes))):
            grams = (grams[: len(codes) - n] ^ (codes[n:] + np.uint32(n + 1))) * _FACTORS[n]
            row[(grams ^ (grams >> np.uint32(15))) * _FACTORS[2] >> np.uint32(32 - _BITS)] = 1


def presence(texts: list[str]) -> np.ndarray:
    """One row of 0 and 1 per text."""
    rows = np.zeros((len(texts), 1 << _BITS), np.float32)
    for text, row in zip(texts, rows):
        mark_ngrams(text, row)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score, from 0 to 1, of each text."""
        out = []
        for i in range(0, len(texts), _ROWS_AT_ONCE):
            part = texts[i : i + _ROWS_AT_ONCE]
            if not self.languages:
                out += [(UNDETERMINED, 0.0)] * len(part)
                continue
            values = _unit(presence([t or "" for t in part])) @ self.landmarks.T @ self.weights
            best = values.argmax(axis=1)
            scores = np.clip(values.max(axis=1), 0, 1)
            out += [(self.languages[b], float(s)) if has_letter(t) else (UNDETERMINED, 0.0) for t, b, s in zip(part, best, scores)]
        return out


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit on about ``rows`` of the texts of ``docs`` that have a ``lang``, chosen by a hash.

    Copies of a text in one language count once, so they take no other text's or language's place.
    Only the n-grams present in a text, as 2 KB of bits, go to Spark's driver,
    so their size is bounded however long texts are.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))
    languages, each = sorted(counts), max(1, rows // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        held.cache_clear()
        return pd.Series([np.packbits(presence([t]).astype(bool)).tobytes() for t in texts])

    chosen = labelled.where(place < share[F.col("lang")]).select("lang", "text").distinct().select("lang", bits("text").alias("bits"))
    sample = sorted((r.lang, bytes(r.bits)) for r in chosen.collect())
    if not sample:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)))
    x = _unit(np.unpackbits(np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32))
    targets = np.array([[lang == known for known in languages] for lang, _ in sample], float)
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (x @ marks.T).astype(float) @ root
    # Languages with few rows weigh as much as the others.
    weight = (targets / np.maximum(targets.sum(axis=0), 1)).sum(axis=1)[:, None] * len(x) / len(languages)
    gram = features.T @ (features * weight) + ridge * len(x) * np.eye(features.shape[1]) / len(languages)
    weights = root @ np.linalg.solve(gram, features.T @ (targets * weight))
    return LanguageModel(languages, marks, weights.astype(np.float32))


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of ``lang_pred`` and ``score``; a text that is null or has no letter is ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held.cache_clear()
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(list(texts)), columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting; rows without id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents whose language is recognised, with the columns of ``docs``; those without letters go."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.withColumn("__language", language(F.col("text"), model, docs.sparkSession))
    known = (F.col("__language.lang_pred") != UNDETERMINED) & (F.col("__language.score") >= min_score)
    return judged.where(known).drop("__language")


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled three quarters."""
    docs = table(spark, folder, "documents")
    out = held_out(F.col("doc_id"))
    model = fit_languages(docs.where(~out))
    judged = docs.select("doc_id", out.alias("held_out"), language(F.col("text"), model, spark).alias("found"))
    return judged.select("doc_id", "held_out", "found.lang_pred", "found.score")
