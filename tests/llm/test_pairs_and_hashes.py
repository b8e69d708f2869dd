"""Near duplicates and fingerprints against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from carwash.llm import fingerprints, simhash
from carwash.llm.common import checkpoint
from carwash.llm.components import connected_components

ODD_TEXTS = [None, "", "  \n", "one", "One two", "a b c d", "a b c d", "x" * 50_000, "w " * 30_000, "é ü A. B! C?\nD"]


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [1, 200])
def test_links_equal_brute_force_with_and_without_crowded_buckets(spark, crowded):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(30):
        f = rng.getrandbits(64)
        for _ in range(8):
            prints.add(f)
            f ^= 1 << rng.randrange(64)
            f ^= rng.choice([0, 1 << rng.randrange(64), 7])
    signed = {f - (1 << 64) if f >> 63 else f: f for f in prints}
    df = spark.createDataFrame([(s,) for s in signed], "f bigint")
    found = [tuple(r) for r in simhash.close_pairs(df, crowded=crowded).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 2]
    assert set(found) <= set(near)
    assert roots(signed, found) == roots(signed, near)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (2, "A b c d", 2), (9, "other words entirely here", 3), (9, "other words entirely here", 3), (None, "a b c d", 4), (7, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component int")
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["component"] for r in kept.collect()) == [2, 3, 4, 5]
    assert simhash.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_another_text_under_a_removed_id_stays(spark):
    rows = [(1, "a b c d"), (4, "A b c d"), (4, "quite another text here"), (4, "quite another text here"), (6, "quite another text HERE")]
    kept = simhash.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d"), (4, "quite another text here")]


def test_fingerprint_ignores_order_and_follows_edits(spark):
    v = fingerprints.vector
    row = spark.createDataFrame([("A b. C d.\nE f.", "E f.\nC d. A b.", "C d.", "A b.\nE f.")], "x string, y string, cut string, rest string").select(
        (v(F.col("x")) == v(F.col("y"))).alias("same"),
        (fingerprints.subtract(v(F.col("x")), v(F.col("cut"))) == v(F.col("rest"))).alias("deleted"),
        (fingerprints.add(v(F.col("rest")), v(F.col("cut"))) == v(F.col("x"))).alias("inserted"),
        fingerprints.likeness(v(F.col("x")), v(F.col("rest"))).alias("near"),
        fingerprints.likeness(v(F.lit(None).cast("string")), v(F.lit(""))).alias("empty"),
        fingerprints.likeness(v(F.col("x")), v(F.lit(""))).alias("unlike"),
    ).first()
    assert (row["same"], row["deleted"], row["inserted"], row["empty"], row["unlike"]) == (True, True, True, 1.0, 0.0)
    assert 0.4 < row["near"] < 1


def test_next_row_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    keys = random.Random(1).sample(range(-500, 5000), 100)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, next string").repartition(5)
    got = {r["k"]: int(r["next_next"]) for r in fingerprints.with_next(df, "k", ["next"]).collect()}
    keys.sort()
    assert got == dict(zip(keys, keys[1:] + keys[:1]))
    assert fingerprints.with_next(df.limit(0), "k", ["next"]).count() == 0
    assert fingerprints.with_next(checkpoint(df.limit(1)), "k", ["next"]).where("next = next_next").count() == 1
