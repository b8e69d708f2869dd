"""Nearest spellings, earlier events, change feeds, record linkage and schemaless documents. All rows are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from carwash import session
from carwash.operators import asof, match
from carwash.plans import changes
from carwash.sources import schemaless


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters, n_entries", [("abc", 40), ("abcdefghijklmnop", 60), ("ab", 1), ("ab", 0)])
def test_nearest_distances_equal_brute_force(spark, letters, n_entries):
    rng = random.Random(len(letters) + n_entries)

    def word():
        return "".join(rng.choices(letters, k=rng.randrange(9)))

    entries = sorted({word() for _ in range(n_entries)} or set())
    spellings = sorted({word() for _ in range(80)} | {"", "zz", "zzzzzzzz", "é�x", "a" * 30})
    vocabulary = spark.createDataFrame([(e,) for e in entries], "entry string")
    found = match.nearest_distances(spark.createDataFrame([(s,) for s in spellings], "spelling string"), vocabulary)
    assert {r["spelling"]: r["distance"] for r in found.collect()} == {s: min((edits(s, e) for e in entries), default=None) for s in spellings}


def test_earlier_events_with_a_key_that_holds_half_the_rows(spark):
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 2 else rng.choice(["a", "b", "c", None])
        at = None if i % 41 == 0 else start + timedelta(hours=rng.randrange(24 * 60), days=400 * (i % 50 == 0))
        rows.append((i, key, at, None if i % 7 == 0 else i % 13, 5))
    df = spark.createDataFrame(rows, "id bigint, k string, at timestamp, value int, _slice int").drop("_slice")
    event = F.when(F.col("value").isNotNull(), F.struct("at", "id", "value"))
    got = {r["id"]: r["last"] and r["last"]["id"] for r in asof.last_earlier(df, ["k"], "at", event, "last", slice_days=3).collect()}
    expected = {}
    for i, key, at, *_ in rows:
        earlier = [(t, j) for j, k, t, v, _ in rows if key and at and k == key and t and t < at and v is not None]
        expected[i] = max(earlier)[1] if earlier else None
    assert got == expected


def test_change_feed_in_any_order_and_repeated(spark):
    columns = "plate string, marque string, modele string, prix int"
    old = spark.createDataFrame([("A", "x", "m", 1), ("B", "x", None, None), ("C", "x", "m", 3), ("D", None, None, None)], columns)
    new = spark.createDataFrame([("A", "x", "m", 1), ("B", "x", "m", None), ("D", None, None, None), ("E", None, "m", 5)], columns)
    feed = changes.changes_between(old, new)
    assert {r["plate"]: r["change"] for r in feed.collect()} == {"B": "update", "C": "delete", "E": "insert"}
    repeated = feed.unionByName(feed).orderBy(F.desc("plate"))
    once = changes.apply_changes(old, repeated)
    for copy in (once, changes.apply_changes(once, feed)):
        assert changes.changes_between(copy, new).isEmpty()


def test_documents_keep_values_of_every_type(spark):
    documents = [{"a": 1, "b": "x"}, {"a": "1", "b": {"c": True, "d": {"e": 2.5}}}, {"a": [1, {"z": 1}], "b": None}, {"a": 12345678901234567890}]
    path = session.scratch_path(spark, "documents-test")
    spark.createDataFrame([(json.dumps(d),) for d in documents] + [("{broken",), (" ",)], "value string").write.text(path)
    table = f"{session.ensure_database(spark)}.documents_test"
    for _ in range(2):
        landed = schemaless.land_json_documents(spark, path, table)
    texts = [r[0] for r in landed.where("malformed IS NULL").select(F.to_json("document")).collect()]
    assert sorted(map(repr, map(json.loads, texts))) == sorted(map(repr, documents))
    assert [r["malformed"] for r in landed.where("document IS NULL").collect()] == ["{broken"]
    assert {(r["field"], r["type"]): r["n_documents"] for r in schemaless.field_types(landed).collect()} == {
        ("a", "integer"): 1, ("a", "string"): 1, ("a", "array"): 1, ("a", "number"): 1, ("b", "string"): 1, ("b", "object"): 1, ("b", "null"): 1,
        ("b.c", "boolean"): 1, ("b.d", "object"): 1, ("b.d.e", "number"): 1,
    }
    assert schemaless.field_types(landed.limit(0)).count() == 0
