"""Toxicity: nearest labelled examples by TF-IDF cosine, found with a block-max inverted index.

Terms are the beginnings of words (three to eight letters), so inflected and compound words share
terms. The vocabulary holds the terms whose share of texts differs clearly between toxic and clean
examples. An example is the unit TF-IDF vector of its terms; the index keeps, for each term, the
examples that have it, in blocks, and the largest weight in each block. For a text, the sum of
these largest weights bounds the cosine of every example in a block, so blocks that cannot hold a
nearer neighbour than those found are skipped and the nearest ``neighbours`` are exact.

Neighbours vote by cosine, each class weighted back to its share among the labelled texts. Each
scored text comes with its nearest examples as evidence. A text without any term of the vocabulary
is scored by the labelled examples that have none either.

The model is learnt from at most ``PER_CLASS`` examples of each class, those whose hashed ids are
smallest, and at most ``TERMS`` terms; their whole texts are read. These bounds fix the size of
the index that is sent to the tasks. Every text is scored in full.

Odd input: null and empty texts have no terms. Rows with a null label or id are not learnt from. With no
labelled rows every text scores 0.5.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint, in_fold
from carwash.sources import tables

PER_CLASS = 4000
TERMS = 4096
SHORTEST, LONGEST = 3, 8
BLOCK = 64
NEIGHBOURS = 15
# Least log-likelihood ratio of a term, chosen by cross-validation among 8 to 30 for the fewest wrong verdicts. Higher values
# lose the terms of languages with few toxic examples, lower ones let chance terms block clean texts.
CLEAR = 20.0
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")


def term_counts(text: str | None, known: dict[str, int] | None = None, starts: frozenset[str] = frozenset()) -> dict:
    """Occurrences of each term in a text. With ``known``, only of those terms, under their numbers.

    ``starts`` are the first ``SHORTEST`` letters of the known terms; other words are passed over.
    """
    words = WORD.findall((text or "").lower())
    if known is not None:
        words = [w for w in words if w[:SHORTEST] in starts]
    counts: dict = {}
    for word in words:
        for n in range(SHORTEST, min(LONGEST, len(word)) + 1):
            term = word[:n] if known is None else known.get(word[:n])
            if term is not None:
                counts[term] = counts.get(term, 0) + 1
    return counts


@dataclass
class Examples:
    """Unit vectors of labelled examples as postings sorted by term, then example."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    vote: np.ndarray  # +weight for toxic examples, -weight for clean ones
    bounds: np.ndarray  # bounds[t, b]: largest weight of term t in block b
    starts: np.ndarray  # starts[t, b]: first posting of term t in block b
    posting: np.ndarray
    weight: np.ndarray
    prior: float
    silent: float  # share of toxic texts among those without any term

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter(counts.keys(), np.int64, len(counts))
        tf = 1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))
        w = tf * self.idf[terms]
        return terms, w / np.sqrt((w * w).sum())

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples, nearest first.

        Among examples tied for the last place, any may be returned, always the same.
        """
        terms, w = self.vector(counts)
        limit = w @ self.bounds[terms]
        best, cosine, worst = np.empty(0, np.int64), np.empty(0), 0.0
        for b in np.argsort(-limit, kind="stable"):
            if limit[b] <= 0 or (len(best) == k and limit[b] <= worst + 1e-12):
                break
            near = np.zeros(BLOCK)
            for t, x in zip(terms, w):
                at = slice(self.starts[t, b], self.starts[t, b + 1])
                near[self.posting[at] - b * BLOCK] += x * self.weight[at]
            hit = np.flatnonzero(near > 0)
            best, cosine = np.concatenate([best, hit + b * BLOCK]), np.concatenate([cosine, near[hit]])
            order = np.lexsort((best, -cosine))[:k]
            best, cosine = best[order], cosine[order]
            worst = cosine[-1] if len(best) else 0.0
        return best, cosine

    def score(self, text: str | None, starts: frozenset[str]) -> tuple[float, list[int]]:
        counts = term_counts(text, self.terms, starts)
        if not counts:
            return self.silent, []
        best, cosine = self.nearest(counts)
        vote = self.vote[best] * cosine
        toxic, clean = vote[vote > 0].sum(), -vote[vote < 0].sum()
        # One weak vote at the overall share keeps a single distant neighbour from deciding alone.
        weak = 0.05 * abs(self.vote).min()
        return float((toxic + weak * self.prior) / (toxic + clean + weak)), self.ids[best[:3]].tolist()


def build_index(vectors: list[tuple[int, int, dict[int, int]]], terms: list[str], df: np.ndarray, totals: tuple[int, int]) -> Examples:
    """Index ``(id, label, term counts)`` of the examples; ``totals`` are the labelled rows of classes 0 and 1."""
    # Similar examples side by side make the bounds of their block tight.
    vectors = sorted(vectors, key=lambda v: (max(v[2], key=lambda t: (-df[t], t)) if v[2] else -1, v[0]))
    n = len(vectors)
    seen = [sum(1 for v in vectors if v[1] == c) for c in (0, 1)]
    per_row = [totals[c] / max(1, seen[c]) for c in (0, 1)]
    empty = [sum(per_row[c] for v in vectors if v[1] == c and not v[2]) for c in (0, 1)]
    prior = (totals[1] + 0.5) / (sum(totals) + 1.0)
    out = Examples(
        {t: i for i, t in enumerate(terms)}, np.log((n + 1) / (df + 1)) + 1, np.array([v[0] for v in vectors], np.int64),
        np.array([per_row[1] if v[1] else -per_row[0] for v in vectors]), *(np.empty(0),) * 4, prior, (empty[1] + prior) / (sum(empty) + 1.0),
    )
    rows = [(t, i, w) for i, v in enumerate(vectors) if v[2] for t, w in zip(*out.vector(v[2]))]
    rows.sort(key=lambda r: (r[0], r[1]))
    t, e, w = (np.array([r[i] for r in rows], d) for i, d in enumerate((np.int64, np.int64, np.float64)))
    blocks = math.ceil(n / BLOCK)
    cell = t * blocks + e // BLOCK
    out.bounds = np.zeros(len(terms) * blocks)
    np.maximum.at(out.bounds, cell, w)
    out.bounds = out.bounds.reshape(len(terms), blocks)
    edges = np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1)
    out.starts, out.posting, out.weight = np.searchsorted(cell, edges), e, w
    return out


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS, most_terms: int = TERMS) -> Examples:
    """Choose examples and terms, and index them. ``labels`` has ``doc_id`` and the 0/1 ``label``."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    counted = {r["y"]: r["n"] for r in usable.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = (counted.get(0, 0), counted.get(1, 0))
    if not sum(totals):
        return Examples({}, *(np.empty(0),) * 7, 0.5, 0.5)
    chosen = [usable.where(F.col("y") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = chosen[0].unionByName(chosen[1])
    # Copies of one text would make all of its words look telling, so each text counts once.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    once = checkpoint(texts.groupBy(F.xxhash64("text"), "y").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "y"))
    examples = docs.select("doc_id", "text").join(F.broadcast(once), "doc_id")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, list[int]] = {}
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"]):
                for term in term_counts(text):
                    total.setdefault(term, [0, 0])[y] += 1
        yield pd.DataFrame([(t, *d) for t, d in total.items()], columns=["term", "d0", "d1"])

    found = {r["y"]: r["n"] for r in examples.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = found.get(0, 0), found.get(1, 0)
    stats = examples.mapInPandas(frequencies, "term string, d0 bigint, d1 bigint").groupBy("term").agg(F.sum("d0").alias("d0"), F.sum("d1").alias("d1"))
    share = (F.col("d0") + F.col("d1")) / F.lit(float(n0 + n1))

    def surprise(d: Column, n: int) -> Column:
        return F.when(d > 0, 2 * d * F.log(d / (share * n))).otherwise(0.0)

    evidence = surprise(F.col("d0"), n0) + surprise(F.col("d1"), n1)
    telling = stats.withColumn("g", evidence).where(F.col("g") > CLEAR)
    terms = telling.orderBy(F.desc("g"), "term").limit(most_terms).collect()
    known = {r["term"]: i for i, r in enumerate(terms)}
    starts = frozenset(t[:SHORTEST] for t in known)

    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([term_counts(t, known, starts) for t in texts], dtype=object)

    rows = [tuple(r) for r in examples.select("doc_id", "y", F.pandas_udf(counts, "map<int,int>")("text")).collect()]
    return build_index(rows, list(known), np.array([r["d0"] + r["d1"] for r in terms], float), totals)


def toxicity_of(model: Examples, text: str = "text") -> Column:
    """``struct<score, evidence>`` of a text column: the probability of class 1 and the nearest examples' ids."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    starts = frozenset(t[:SHORTEST] for t in model.terms)

    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.score(t, starts) for t in texts]
        return pd.DataFrame({"score": [r[0] for r in rows], "evidence": [r[1] for r in rows]})

    return F.pandas_udf(scored, "score double, evidence array<bigint>")(text)


def _learnt(spark: SparkSession, docs: DataFrame, data_dir: str) -> Examples:
    labels = tables.read_input(spark, data_dir, "labels").select("doc_id", "toxic")
    return learn(docs, labels.where(~in_fold("doc_id", 4, 2)))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with evidence; one in four labelled rows is held out from learning."""
    docs = tables.read_input(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), toxicity_of(_learnt(spark, docs, data_dir)).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("t.evidence").alias("evidence"))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not judged toxic, all columns unchanged."""
    return docs.where(toxicity_of(_learnt(spark, docs, data_dir))["score"] < THRESHOLD)
