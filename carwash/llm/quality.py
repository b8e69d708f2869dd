"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics (length, share of capitals, symbols and digits,
repetition), transformed so that both classes look roughly normal. Each class gets a mean and a
covariance; the covariances are shrunk towards the pooled one and towards a multiple of the
identity, so a rare class or a constant statistic never makes them singular. A text's score is the
posterior probability of class 1, from the difference of the two log densities. The inverse
Cholesky factor of each covariance is computed once and kept in the model.

Spark sums the moments of all labelled rows in one aggregate; only those sums reach the driver.

Odd input: a null text counts as empty, and empty texts are scored like any other. Rows with a
null label are not learnt from. If no labelled row of one class exists, every text gets the
smoothed share of class 1. Only the named columns are read, so extra columns are harmless.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint, in_fold
from carwash.sources import tables

STATISTICS = (
    "words", "capitals", "symbols", "digits", "distinct_words", "repeated_neighbours", "word_length", "line_length", "lone_symbols",
)
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
THRESHOLD = 0.3


def _log_share(part: float, whole: float) -> float:
    return math.log((part + 0.5) / (whole + 1.0))


def document_statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS`` for one whole text, as logarithms of smoothed shares."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.lower().split()
    n = len(words)
    letters = int(counts[65:91].sum() + counts[97:123].sum() + counts[192:].sum())
    solid = len(raw) - int(counts[9:14].sum() + counts[32])
    return [
        math.log(n + 1.0),
        _log_share(int(counts[65:91].sum()), letters),
        _log_share(int(counts[list(SYMBOLS)].sum()), solid),
        _log_share(int(counts[48:58].sum()), solid),
        _log_share(len(set(words)), n),
        _log_share(sum(map(bytes.__eq__, words, words[1:])), n),
        math.log((solid + 1.0) / (n + 1.0)),
        math.log((n + 1.0) / (int(counts[10]) + 1.0)),
        _log_share(words.count(b"|") + words.count(b"-"), n),
    ]


def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics)


def statistics_of(text: str) -> Column:
    """The statistics of a text column, as an array of doubles."""
    return F.pandas_udf(_statistics, "array<double>")(text)


@dataclass
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance, log determinant."""

    share: float
    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(x), math.log(self.share / (1 - self.share)))
        density = []
        for log_prior, mean, whitener, log_det in self.classes:
            z = (x - mean) @ whitener.T
            density.append(log_prior - 0.5 * (log_det + np.einsum("ij,ij->i", z, z)))
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.log_odds(x), -500, 500)))


def fit(labelled: DataFrame, features: str, label: str, to_pooled: float = 0.1, to_identity: float = 0.01) -> Discriminant:
    """Fit both classes from the moments of all rows whose label is 0 or 1.

    ``to_pooled`` and ``to_identity`` are the shares of the pooled covariance and of the scaled
    identity in each class covariance.
    """
    p = len(STATISTICS)
    f = F.col(features)
    sums = [F.sum(f[i]).alias(f"s{i}") for i in range(p)]
    products = [F.sum(f[i] * f[j]).alias(f"p{i}_{j}") for i in range(p) for j in range(i, p)]
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"), *sums, *products)
    moments = {r["label"]: r for r in rows.collect()}
    n = [moments[c]["n"] if c in moments else 0 for c in (0, 1)]
    share = (n[1] + 0.5) / (sum(n) + 1.0)
    if min(n) == 0:
        return Discriminant(share, [])
    means, scatters = [], []
    for c in (0, 1):
        mean = np.array([moments[c][f"s{i}"] for i in range(p)]) / n[c]
        second = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                second[i, j] = second[j, i] = moments[c][f"p{i}_{j}"]
        means.append(mean)
        scatters.append(second - n[c] * np.outer(mean, mean))
    pooled = (scatters[0] + scatters[1]) / sum(n)
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-9))
    classes = []
    for c in (0, 1):
        cov = (1 - to_pooled) * scatters[c] / n[c] + to_pooled * pooled
        # The identity is scaled by each statistic's own pooled variance, so units do not matter.
        cov = (1 - to_identity) * cov + to_identity * np.diag(scale**2)
        factor = np.linalg.cholesky(cov)
        classes.append((math.log(n[c] / sum(n)), means[c], np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return Discriminant(share, classes)


def score_of(model: Discriminant, features: Column) -> Column:
    """Posterior probability of class 1 from a column of statistics."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return score(features)


def _learnt(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple[DataFrame, Discriminant]:
    """Statistics of every document, and the model learnt from the labelled ones outside the held-out fold."""
    stats = checkpoint(docs.select("doc_id", statistics_of("text").alias("statistics")))
    labels = tables.read_input(spark, data_dir, "labels").select("doc_id", "quality").where(~in_fold("doc_id", 5, 0))
    return stats, fit(stats.join(labels, "doc_id"), "statistics", "quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in five labelled rows is held out from learning."""
    stats, model = _learnt(spark, tables.read_input(spark, data_dir, "documents"), data_dir)
    scored = stats.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score_of(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier accepts, all columns unchanged.

    The score is computed beside each row, so repeated or null ids need no join.
    """
    _, model = _learnt(spark, docs, data_dir)
    return docs.where(score_of(model, statistics_of("text")) >= THRESHOLD)
