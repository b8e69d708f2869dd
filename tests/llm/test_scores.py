"""The learnt operators: held-out accuracy on the tables, and brute force on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from carwash.llm import perplexity, quality, toxicity, urls

DOCS = "doc_id bigint, text string, score string"


@pytest.mark.parametrize("job, label, fold, least", [(quality.score_quality, "quality", 5, 0.95), (toxicity.score_toxicity, "toxic", 4, 0.9)])
def test_held_out_accuracy(spark, small_dir, job, label, fold, least):
    got = job(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert len(got) == docs.count() and got.score.between(0, 1).all()
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").toPandas()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held[label]).mean() >= least


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1), (3, None), (4, 1), (5, 0), (None, 1)]])
def test_classifiers_with_few_or_no_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (3, "", None), (4, "c " * 20_000, "x"), (5, "a b", "x"), (None, "d", "x")], DOCS)
    known = spark.createDataFrame(labels, "doc_id bigint, y int")
    stats = docs.select("doc_id", quality.statistics_of("text").alias("s"))
    model = quality.fit(stats.join(known, "doc_id"), "s", "y")
    assert all(0 <= r[0] <= 1 for r in stats.select(quality.score_of(model, stats["s"])).collect())
    examples = toxicity.learn(docs, known, "y")
    assert all(0 <= r[0]["score"] <= 1 for r in docs.select(toxicity.toxicity_of(examples)).collect())


def test_terms_of_a_rare_language_are_learnt(spark):
    # All texts are made up for this test: 18 of the 100 toxic ones are in a language of their own,
    # and no two clean ones share a word.
    toxic = [f"canalla {i}" if i < 18 else f"scoundrel {i}" for i in range(100)]
    texts = toxic + ["".join(chr(97 + int(digit)) for digit in str(1000 + i)[::-1]) for i in range(100)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    model = toxicity.learn(docs, docs.selectExpr("doc_id", "int(doc_id < 100) AS toxic"))
    new = spark.createDataFrame([(1, "canalla", "x"), (2, "meadow", "x")], DOCS)
    scores = [r[0]["score"] for r in new.orderBy("doc_id").select(toxicity.toxicity_of(model)).collect()]
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(2)
    vectors = [(i, int(rng.integers(2)), {int(t): int(rng.integers(1, 4)) for t in rng.choice(40, rng.integers(0, 9), False)}) for i in range(700)]
    df = np.bincount([t for v in vectors for t in v[2]], minlength=40).astype(float)
    index = toxicity.build_index(vectors, [f"t{i}" for i in range(40)], df, (400, 300))
    dense = {}
    for i, _, counts in vectors:
        dense[i] = np.zeros(40)
        if counts:
            terms, w = index.vector(counts)
            dense[i][terms] = w
    for counts in [v[2] for v in vectors if v[2]][:60]:
        terms, w = index.vector(counts)
        query = np.zeros(40)
        query[terms] = w
        _, cosine = index.nearest(counts)
        assert cosine == pytest.approx(sorted((query @ d for d in dense.values()), reverse=True)[: len(cosine)])


def test_base_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "LEAST", 7)  # so that most words take the join
    texts = ["the cat sat", "The cat ran\nfar", None, "", "x" * 9000, "the the the dog", "dog É é"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 3)], DOCS)
    train = docs.where("doc_id % 4 != 1")
    model, counts = perplexity.learn(train)
    seen = Counter(w for r in train.collect() for w in perplexity.words_of((r["text"] or "").encode()))
    total, distinct = sum(seen.values()), len(seen)
    assert (model.total, model.distinct) == (total, distinct)
    for r in perplexity.score(docs, model, counts).collect():
        words = perplexity.words_of((texts[r["doc_id"] % len(texts)] or "").encode())
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
    model, counts = perplexity.learn(docs.limit(0))
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in perplexity.score(docs, model, counts).collect())


def test_words_of_one_ending_get_classes_of_their_own(spark):
    # Made-up words: every text alternates between two kinds that share their ending; half of each kind is less frequent.
    rng = np.random.default_rng(5)
    pick = lambda: int(rng.integers(400) if rng.random() < 0.7 else 400 + rng.integers(400))
    texts = [" ".join(f"{pick()}{kind}xx" for kind in "pq" * 20) for _ in range(1500)]
    model, counts = perplexity.learn(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    new = spark.createDataFrame([(1, "500pxx 501qxx 502pxx 503qxx", "x"), (2, "500pxx 502pxx 501qxx 503qxx", "x")], DOCS)
    usual, odd = (r["score"] for r in perplexity.score(new, model, counts).orderBy("doc_id").collect())
    assert usual > odd + 1


def test_classes_beat_word_counts_on_held_out_text(spark, small_dir):
    got = perplexity.score_documents(spark, small_dir).toPandas()
    held = got[got.held_out]
    assert held.score.sum() > 0.98 * held.base_score.sum()


def test_exchange_raises_the_likelihood():
    rng = np.random.default_rng(0)
    group = np.arange(40) % 3
    bigrams = rng.poisson(np.where((group[:, None] + 1) % 3 == group, 30.0, 1.0))

    def likelihood(of):
        member = np.eye(8)[of]
        cells = member.T @ bigrams @ member
        return sum(x * math.log(x) for x in cells.ravel() if x) - sum(x * math.log(x) for s in (cells.sum(0), cells.sum(1)) for x in s if x)

    first, last = perplexity.exchange(bigrams, 8, 0), perplexity.exchange(bigrams, 8, 10)
    assert likelihood(last) > likelihood(first)


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.example.net/en/1?x", "example.net/en/", "allow"), ("http://A.Example.NET/fr/1", "net/", "block"),
    ("https://example.com/de/", "example.com/de/", "block"), ("http://notexample.com/de/", None, "allow"),
    ("http://x.org/fr/#a", "org/fr/", "allow"), ("http://win-casino.example.com/en", None, "block"), (None, None, "allow"), ("no scheme", None, "allow"),
])
def test_url_rules_and_classifier(spark, url, rule, verdict):
    host, path = urls.split_url(url)
    df = spark.createDataFrame([(host, path, "x")], "h string, p string, rule string")
    got = df.select(urls.judge(df["h"], df["p"], urls.RULES, urls.default_model()).alias("j")).first()["j"]
    assert (got["rule"], got["verdict"]) == (rule, verdict)


def test_classifier_judges_unseen_hosts():
    rows = urls.labelled_hosts()
    weights, intercept = urls.train([r for i, r in enumerate(rows) if i % 5])
    unseen = rows[::5]

    def chance(host, path):
        grams = urls.buckets(host, path)
        return 1 / (1 + math.exp(-(weights[grams].sum() / math.sqrt(max(1, len(grams))) + intercept)))

    right = [(chance(host, path) >= urls.BLOCK_FROM) == label for host, path, label in unseen]
    assert sum(right) > 0.95 * len(unseen) > 100
    assert sum(r for r, (*_, label) in zip(right, unseen) if label) > 0.8 * sum(label for *_, label in unseen)


def test_vocabulary_comes_sorted_in_packed_arrays(spark):
    rows = [(7 - 3 * i, i % 300, i + 5) for i in range(1000)]
    found = perplexity.single_words(spark.createDataFrame(rows, "word bigint, unit int, n bigint").repartition(7))
    assert [(int(w), int(e), int(n)) for w, n, e in zip(*found)] == sorted(rows)
    assert sum(a.nbytes for a in found) == 18 * len(rows)
    assert [len(a) for a in perplexity.single_words(spark.createDataFrame([], "word bigint, unit int, n bigint"))] == [0, 0, 0]
