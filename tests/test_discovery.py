"""Bands, keys and dependencies against exhaustive searches. All rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations
from math import log2

import numpy as np
import pytest

from carwash.operators import binning, dependencies


def information(groups):
    total = sum(map(sum, groups))
    columns = [sum(c) for c in zip(*groups)]
    return sum(x / total * log2(x * total / (sum(g) * c)) for g in groups for x, c in zip(g, columns) if x)


@pytest.mark.parametrize("seed", range(12))
def test_no_other_cut_tells_more(seed):
    rng = random.Random(seed)
    counts = [[rng.choice([0, 0, 1, 5]) for _ in range(3)] for _ in range(rng.randrange(1, 10))]
    counts = [c if any(c) else [1, 0, 0] for c in counts]
    bands = min(4, len(counts))

    def score(cuts):
        return information([[sum(c) for c in zip(*counts[a:b])] for a, b in zip(cuts, [*cuts[1:], len(counts)])])

    cuts, gain = binning.best_cuts(np.array(counts), 4)
    assert len(cuts) == bands and cuts[0] == 0 and cuts == sorted(set(cuts))
    best = max(score([0, *inner]) for inner in combinations(range(1, len(counts)), bands - 1))
    assert gain == pytest.approx(best, abs=1e-9) == score(cuts)


def test_bands_of_a_table(spark):
    rows = [(v, None if v % 7 == 0 else v * 2, "ab"[v > 20]) for v in range(40)] * 3 + [(None, None, "a"), (5, 5, None)]
    got = binning.informative_bands(spark.createDataFrame(rows, "x int, y int, k string"), ["x", "y"], "k").collect()
    x = sorted((r for r in got if r["column_name"] == "x"), key=lambda r: r["band"])
    assert (len(x), x[0]["lower"], x[-1]["upper"], sum(r["n_rows"] for r in x)) == (4, 0, 39, 120)
    assert x[0]["gain"] == pytest.approx(information([[63, 0], [0, 57]]))


def plain_dependencies(rows, columns):
    found = []
    for dependent in [*range(len(columns)), None]:
        least = []
        for size in range(len(columns) + 1):
            for chosen in combinations([i for i in range(len(columns)) if i != dependent], size):
                if any(set(x) <= set(chosen) for x in least):
                    continue
                held = [r for r in rows if all(r[i] is not None for i in (*chosen, *([dependent] if dependent is not None else [])))]
                keys = [tuple(r[i] for i in chosen) for r in held]
                values = set(keys) if dependent is None else {(k, r[dependent]) for k, r in zip(keys, held)}
                if len(values) == (len(keys) if dependent is None else len(set(keys))):
                    least.append(chosen)
        found += [(",".join(sorted(columns[i] for i in x)), "*" if dependent is None else columns[dependent]) for x in least]
    return sorted(found)


@pytest.mark.parametrize("n_rows, first", [(60, 5), (60, 1500), (9, 2), (1, 10), (0, 10)])
def test_exactly_the_minimal_dependencies(spark, monkeypatch, n_rows, first):
    monkeypatch.setattr(dependencies, "FIRST_ROWS", first)
    monkeypatch.setattr(dependencies, "SETS_AT_ONCE", 7)
    rng = random.Random(n_rows)
    rows = []
    for i in range(n_rows):
        a, b = rng.randrange(6), rng.randrange(4)
        rows.append((i if i % 9 else None, a, str(a // 2), b, rng.choice([None, a * b]), "same"))
    rows += rows[:1] * (n_rows > 50)
    columns = ["id", "zone", "area", "b", "product", "fixed"]
    df = spark.createDataFrame(rows, "id int, zone int, area string, b int, product int, fixed string")
    got = sorted(map(tuple, dependencies.minimal_dependencies(df, columns).collect()))
    assert got == plain_dependencies(rows, columns)


def test_one_shuffle_serves_all_sets_with_a_column_of_many_values(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "MANY_VALUES", 4)
    monkeypatch.setattr(dependencies, "FIRST_ROWS", 2)
    plans, test = [], dependencies._shared_and_differing

    def noted(rows, names, chosen):
        found = test(rows, names, chosen)
        if rows.is_cached and chosen & 0b10001:  # holds a or e
            plans.append(found._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return found

    monkeypatch.setattr(dependencies, "_shared_and_differing", noted)
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(30)]), rng.randrange(3), rng.randrange(2), rng.choice([None, 1, 2])) for _ in range(70)]
    rows = [(*r, (r[0] or 0) * 2 + r[1]) for r in rows]
    columns = ["a", "b", "c", "d", "e"]
    got = sorted(map(tuple, dependencies.minimal_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), columns).collect()))
    assert got == plain_dependencies(rows, columns)
    assert any("HashAggregate" in p for p in plans) and not any("Exchange" in p for p in plans)
