"""Hot keys: one plate holding a third of all rows must not change any result.

The rows are made up for this test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carwash.operators import clean
from carwash.plans import registrations
from carwash.streaming import registrations as S

SCHEMA = (
    "_id struct<oid:string>, immatriculation string, marque string, nom string, puissance int, longueur string, "
    "nbplaces int, nbportes int, couleur string, occasion string, prix int, registered_at timestamp, ingested_at timestamp"
)


def _rows(n: int):
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        plate = "AA-000-AA" if i % 3 == 0 else f"AB-{i % 997:03d}-CD"
        ts = base + dt.timedelta(minutes=i)
        out.append(({"oid": f"{i:024x}"}, plate, "acme", f"m{i % 7}", 100 + i % 50, "courte", 5, 5, "rouge", "true",
                    10000 + (i * 37) % 5000, ts, ts + dt.timedelta(hours=i % 5)))
    return out


def test_latest_per_plate_with_a_hot_plate(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(12)
    got = {r.plate: r.oid for r in registrations.latest_per_plate(df).collect()}
    want = {}
    for r in rows:
        key = r[1]
        cand = (r[12], r[0]["oid"])
        if key not in want or cand > want[key]:
            want[key] = cand
    assert got == {k: v[1] for k, v in want.items()}


def test_merging_in_any_split_gives_the_same_table(spark):
    df = spark.createDataFrame(_rows(2000), SCHEMA)
    whole = S.merge_current(None, df)
    halves = S.merge_current(S.merge_current(None, df.where(F.col("prix") % 2 == 0)), df.where(F.col("prix") % 2 == 1))
    twice = S.merge_current(whole, df)
    as_set = lambda d: sorted(map(tuple, d.collect()))
    assert as_set(whole) == as_set(halves) == as_set(twice)


def test_first_per_key_with_a_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i % 101}", (i * 7919) % 1000, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(9)
    got = {r.k: (r.o, r.v) for r in clean.first_per_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o, v in rows:
        if k not in want or (o, v) < want[k]:
            want[k] = (o, v)
    assert got == want
