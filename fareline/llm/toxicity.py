"""Toxicity of texts by gradient-boosted trees over a few dense features.

The lexicon is learned: words that stand in many more toxic than other texts.
Features are how dense those words are, plainly or disguised by digits and
signs, how near they stand to an address of the reader, and the rates of
capitals, punctuation and disguised words.  An isotonic regression on rows that
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import table

#: Bound on the labelled documents that everything is learned from.
TRAINING_ROWS = 32_000
TOXIC_SCORE = 0.7
#: How clearly toxic texts must hold a word more often (likelihood ratio); about one word in two thousand gets in by chance.
EVIDENCE = 12.0
_NEAR_WORDS = 6
# Letters at the beginning of a word that its inflected forms share.
_STEM = 6
_LETTERS = re.compile(r"[^\W_]+")
# Words that address the reader, in English, German, French and Spanish.
_YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
# Digits and signs that stand for letters in disguised words.
_PLAIN = str.maketrans("013457@$!|", "oieastasil")


class ToxicityModel(NamedTuple):
    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel | None


def _undisguised(token: str) -> str:
    return "".join(filter(str.isalpha, token.translate(_PLAIN)))


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The features of one text; an empty text has zeros."""
    text = text or ""
    lowered = text.lower()
    words = _LETTERS.findall(lowered)
    found = [i for i, word in enumerate(words) if word in lexicon or word[:_STEM] in lexicon]
    near = sum(not _YOU.isdisjoint(words[max(0, i - _NEAR_WORDS) : i + _NEAR_WORDS + 1]) for i in found)
    odd = [t for t in lowered.split() if not t.isalpha() and not (core := t.strip(".,;:?!\"'()")).isalpha() and not core.isdigit()]
    disguised = sum(_undisguised(token) in lexicon for token in odd)
    n_words, n_chars = max(1, len(words)), max(1, len(text))
    letters = len(text.encode().translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    signs = sum(map(text.count, "!?*#$%&@"))
    return [
        len(found) / n_words,
        float(len({words[i] for i in found})),
        float(len(found)),
        near / n_words,
        disguised / n_words,
        len(odd) / n_words,
        (len(text.encode()) - letters) / n_chars,
        signs / n_chars,
    ]


def learn_lexicon(texts: DataFrame, evidence: float = EVIDENCE) -> frozenset[str]:
    """The words and beginnings of words in ``texts`` (``text``, ``toxic`` 0 or 1) that clearly mark toxic ones.

    They are at least four times as usual there as elsewhere.
    A text should stand in one row however many copies it has, so that its own words do not pass for usual ones.
    """
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    share = (totals["toxic"] or 0.0) / max(1, totals["all"])
    if not 0 < share < 1:
        return frozenset()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    units = F.array_union(words, F.transform(words, lambda word: F.substring(word, 1, _STEM)))
    counts = texts.select("toxic", F.explode(units).alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    # Compares how the word's texts divide with how all texts do.
    part = lambda count, expected: F.when(count > 0, 2 * count * F.log(count / (F.col("all") * expected))).otherwise(0.0)
    other = F.col("all") - F.col("toxic")
    usual = F.col("toxic") / share > 4 * other / (1 - share)
    clear = counts.where(usual & (part(F.col("toxic"), share) + part(other, 1 - share) >= evidence))
    return frozenset(r.word for r in clear.select("word").collect())


def _measured(lexicon: Broadcast):
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t, lexicon.value) for t in texts])

    return measure


def _with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.withColumn("features", array_to_vector(_measured(shared)("text")))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Fit on all of ``labelled`` (``text``, ``toxic``), a bounded set, in which copies of a text count once.

    The trees see three quarters of the texts, the calibration the others.
    Returns None when the rows do not hold both labels, as there is nothing to tell apart.
    """
    known = labelled.where("toxic is not null").groupBy(F.coalesce("text", F.lit("")).alias("text"))
    texts = known.agg((F.avg("toxic") >= 0.5).cast("double").alias("toxic")).checkpoint()
    lexicon = learn_lexicon(texts)
    fold = F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(4)).alias("fold")
    rows = _with_features(texts, lexicon).select("features", "toxic", fold).checkpoint()
    fitted, unseen = rows.where("fold < 3"), rows.where("fold = 3")
    if fitted.select("toxic").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(fitted.coalesce(8))
    outputs = trees.transform(unseen).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = None if unseen.isEmpty() else IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(outputs)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; without a model nothing is known to be toxic and all scores are 0.

    Rows are judged one by one; null counts as an empty text.  Other columns stay
    as they are, whatever their names; a column ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    packed = docs.select(F.struct("*").alias("row"), "text")
    scored = model.trees.transform(_with_features(packed, model.lexicon)).select("row", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is None:
        scored = scored.withColumnRenamed("raw", "made")
    else:
        scored = model.calibration.setFeaturesCol("raw").setPredictionCol("made").transform(scored)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "score"]
    return scored.select(*kept, F.least(F.greatest("made", F.lit(0.0)), F.lit(1.0)).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` labelled documents, chosen by a hash of their id.

    The labels chosen are few, so they go to the documents and no other text moves.
    """
    once = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = once.where(place < rows / max(1, labels.count()))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(doc_id: str) -> F.Column:
    """Whether a document is kept from fitting; rows without id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out("doc_id"))
    model = fit_toxicity(labelled_sample(docs, labels))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
