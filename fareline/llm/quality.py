"""Quality of texts by a regularised quadratic discriminant over a few statistics.

A text is described by how long it is, what kinds of characters it is made of,
and how much of it repeats, each on a scale on which usual texts spread evenly.
Good and bad texts each get a mean and a covariance, which is shrunk towards
the one of all texts.  The score compares how well a text fits the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.corpus import held, table
from fareline.storage import fresh_dir

GOOD_SCORE = 0.7
#: Share of the common covariance in that of each class.
SHRINKAGE = 0.1
_RIDGE = 1e-3
# Kinds of bytes: capitals, small and non-ASCII letters, digits, white space, signs of ordinary prose, other signs.
_KINDS = np.array([
    0 if 65 <= c <= 90 else 1 if 97 <= c <= 122 or c >= 128 else 2 if 48 <= c <= 57 else 3 if c <= 32 else 4 if chr(c) in ".,;:!?'\"()-" else 5
    for c in range(256)
])
N_STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; null counts as empty."""
    data = (text or "").encode()
    kinds = np.zeros(6)
    for start in range(0, len(data), 1 << 20):
        counts = np.bincount(np.frombuffer(data, np.uint8, min(1 << 20, len(data) - start), start), minlength=256)
        kinds += np.bincount(_KINDS, counts, 6)
    words, lines = data.split(), data.split(b"\n")
    n_words, n_lines = len(words) + 1.0, float(len(lines))
    shares = np.log((kinds + 0.5) / (len(data) + 3.0))
    distinct = len(set(words)) + 1.0
    ends = sum(map(data.count, (b". ", b".\n", b", ")))
    return [
        *shares.tolist(),
        np.log(n_words),
        np.log(distinct / n_words),
        np.log((len(data) + 1.0) / n_words),
        np.log((ends + 0.5) / n_words),
        np.log(len(set(lines)) / n_lines),
        np.log(n_lines / n_words),
    ]


class Gaussian(NamedTuple):
    """One class: ``whiten`` is the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of share and density, without the constant that all classes have."""
        return self.log_weight - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


class QualityModel(NamedTuple):
    good: Gaussian
    bad: Gaussian

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row of statistics to be good."""
        return 1 / (1 + np.exp(np.clip(self.bad.log_density(x) - self.good.log_density(x), -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``x``, its statistics, for every row of ``docs``."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held.cache_clear()
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), measure(text).alias("x"))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task and class: number of rows, sums, and sums of products, in one list."""
    sums = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
    for batch in batches:
        for label, rows in batch.groupby("quality")["x"]:
            x = np.stack(rows.to_numpy())
            sums[int(label)] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
    yield pd.DataFrame({"quality": [0, 1], "sums": list(sums)})


def fit_quality(measured: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel | None:
    """Fit on all of ``measured`` (``text_key``, ``x``, ``quality``), in which copies of a text count once.

    Only sums go to Spark's driver.  Returns None when the rows do not hold both
    labels, as there is nothing to tell apart.
    """
    once = measured.where("quality is not null").groupBy("text_key").agg(
        F.first("x").alias("x"), (F.avg("quality") >= 0.5).cast("int").alias("quality")
    )
    parts = once.select("x", "quality").mapInPandas(_moments, "quality int, sums array<double>")
    places = range(1 + N_STATISTICS + N_STATISTICS**2)
    totals = parts.groupBy("quality").agg(F.array(*[F.sum(F.col("sums")[i]) for i in places]).alias("sums")).collect()
    found = {r.quality: np.array(r.sums) for r in totals if r.sums[0]}
    if len(found) < 2:
        return None

    def centred(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[1 : 1 + N_STATISTICS] / sums[0]
        return mean, sums[1 + N_STATISTICS :].reshape(N_STATISTICS, -1) / sums[0] - np.outer(mean, mean)

    rows = sum(sums[0] for sums in found.values())
    common = centred(found[0] + found[1])[1]

    def gaussian(sums: np.ndarray) -> Gaussian:
        mean, own = centred(sums)
        # Few rows say little about a covariance, so it is shrunk more.
        share = max(shrinkage, min(1.0, N_STATISTICS / sums[0]))
        factor = np.linalg.cholesky((1 - share) * own + share * common + _RIDGE * np.eye(N_STATISTICS))
        return Gaussian(mean, np.linalg.inv(factor), float(np.log(sums[0] / rows) - np.log(np.diag(factor)).sum()))

    return QualityModel(gaussian(found[1]), gaussian(found[0]))


def quality_score(x: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 of statistics ``x``; without a model nothing is known to be bad and all scores are 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return score(x)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from fitting; rows without id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out.

    Statistics are small and are stored, so that texts are read once and never move.
    """
    path = fresh_dir(spark, "quality")
    with_statistics(table(spark, folder, "documents")).write.parquet(path)
    measured = spark.read.parquet(path)
    labels = table(spark, folder, "labels").where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit_quality(measured.join(labels, "doc_id"))
    scored = measured.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
