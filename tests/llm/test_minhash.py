"""MinHash near-duplicates against a comparison of all sets. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carwash.llm import minhash
from test_pairs_and_hashes import roots


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(9999)}"
    return words


@pytest.mark.parametrize("cell", [7, 1000])
def test_groups_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(minhash, "CELL", cell)
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "One", "one two", "a b c", "A  b\nc", "x" * 30_000, "w " * 20_000, "é ü a", "same words here again"]
    for _ in range(12):
        words = [f"w{rng.randrange(9999)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(rng.choice([1, 4, 20])):
            texts.append(" ".join(words))
            words = edited(rng, words, rng.randrange(4))
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)] + [(6, "a b c", 0), (None, "a b c", 0), (9, "one", 0), (9, "one", 0)]
    rng.shuffle(rows)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, component int"), shingle=3, percent=85).collect()

    sets = [plain_set(t, 3) for _, t, _ in rows]
    nodes = [i for i, (k, _, _) in enumerate(rows) if k is not None]
    linked = [(i, j) for i in nodes for j in nodes if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root = roots(nodes, linked)
    smallest = {}
    for i in nodes:
        smallest[root[i]] = min(smallest.get(root[i], rows[i][0]), rows[i][0])
    expected = [(k, len(sets[i]), None if k is None else smallest[root[i]]) for i, (k, _, _) in enumerate(rows)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_few_links_fail_the_signature_test():
    rng = np.random.default_rng(3)
    least = minhash.least_agreements(0.85, 1e-3, 100)
    agreed = np.cumsum(rng.random((20_000, 100)) < 0.85, axis=1)
    assert (agreed[:, 19::20] < least[20::20]).any(1).mean() < 0.01
    unlike = np.cumsum(rng.random((20_000, 100)) < 0.5, axis=1)
    assert (unlike[:, 19::20] < least[20::20]).any(1).mean() > 0.99


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
