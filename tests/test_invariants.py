"""Properties of the jobs whose results are approximate or not expressible as one SQL answer."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from carwash.plans import clients, customers, registrations


def _groups(data_dir: str, sql: str) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("registrations", "buyers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(data_dir) / (name + '.parquet')}')")
    out: dict = {}
    for key, value in con.execute(sql).fetchall():
        out.setdefault(key, []).append(value)
    return {k: sorted(v, key=lambda x: (x is not None, x if x is not None else 0)) for k, v in out.items()}


def _within_rank(values: list, picked, target_rank: float, slack: float) -> bool:
    """True when some occurrence of ``picked`` (1-based rank) lies within ``slack`` of the target."""
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return bool(ranks) and min(abs(r - target_rank) for r in ranks) <= slack + 1


def test_age_median_is_an_observed_value_near_the_middle(spark, odd_dir):
    out = customers.impute_age_median(spark, odd_dir)
    ages = _groups(odd_dir, """SELECT 1, CASE WHEN age IN (-1, 0) THEN NULL ELSE age END FROM buyers
        WHERE immatriculation IS NOT NULL AND immatriculation <> 'immatriculation'""")[1]
    known = sorted(a for a in ages if a is not None)
    raw = spark.read.parquet(f"{odd_dir}/buyers.parquet").where("immatriculation IS NOT NULL AND immatriculation <> 'immatriculation'")
    filled = out.collect()
    assert len(filled) == raw.count()
    medians = {r.age for r, a in zip(filled, raw.select("age").collect()) if a.age is None or a.age in (-1, 0)}
    assert len(medians) == 1
    m = medians.pop()
    assert _within_rank(known, m, len(known) / 2, 0.01 * len(known))
    kept = [(r.age, a.age) for r, a in zip(filled, raw.select("age").collect()) if a.age is not None and a.age not in (-1, 0)]
    assert all(x == float(y) for x, y in kept)


def test_median_price_by_brand_rank_bound(spark, odd_dir):
    got = {r.brand: (r.n, r.median_price) for r in registrations.median_price_by_brand(spark, odd_dir).collect()}
    groups = _groups(odd_dir, "SELECT lower(trim(marque, ' ')), prix FROM registrations")
    assert set(got) == set(groups)
    for brand, vals in groups.items():
        prices = [v for v in vals if v is not None]
        n, median = got[brand]
        assert n == len(prices)
        if prices:
            assert _within_rank(prices, median, n / 2, n / 100), brand
        else:
            assert median is None


def test_price_quartiles_by_category_rank_bound(spark, odd_dir):
    got = {r.categorie: r for r in registrations.approx_price_quantiles_by_category(spark, odd_dir).collect()}
    labels = registrations.registrations(spark, odd_dir).select(registrations.client_category().alias("c"), "prix")
    groups: dict = {}
    for r in labels.collect():
        if r.prix is not None:
            groups.setdefault(r.c, []).append(r.prix)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[cat]
        assert row.n == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _within_rank(prices, v, q * n, n / 100), (cat, q)


def test_approx_distinct_plates_error(spark, small_dir):
    got = {r.brand: (r.n_rows, r.n_plates) for r in registrations.approx_distinct_plates_by_brand(spark, small_dir).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""SELECT lower(trim(marque, ' ')), count(*), count(DISTINCT upper(trim(immatriculation, ' ')))
        FROM read_parquet('{small_dir}/registrations.parquet') GROUP BY 1""").fetchall()
    close = 0
    for brand, n_rows, n_plates in exact:
        assert got[brand][0] == n_rows
        close += abs(got[brand][1] - n_plates) <= 0.05 * max(n_plates, 1)
    assert close >= 0.95 * len(exact)


def test_rebalance_keeps_rows_and_balances(spark, small_dir):
    out = registrations.rebalance_registrations(spark, small_dir)
    rows = out.collect()
    src = spark.read.parquet(f"{small_dir}/registrations.parquet")
    assert sorted(r._id.oid for r in rows) == sorted(r.oid for r in src.select("_id.oid").collect())
    sizes: dict = {}
    for r in rows:
        sizes[r.partition] = sizes.get(r.partition, 0) + 1
    assert set(sizes) <= set(range(16))
    assert max(sizes.values()) <= 2 * len(rows) / 16


def test_dedupe_by_plate_is_idempotent_and_partition_independent(spark, odd_dir):
    once = customers.dedupe_buyers_by_plate(spark, odd_dir)
    twice = customers.one_per_plate(once.select(*customers.BUYER_COLUMNS))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))
    shuffled = customers.one_per_plate(customers.with_plates(customers.buyers(spark, odd_dir).repartition(13)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, shuffled.collect()))


def test_client_vehicles_are_one_per_plate_and_labelled(spark, odd_dir):
    df = clients.client_vehicle_rows(spark, odd_dir)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("immatriculation").alias("plates"),
        F.count_if(F.col("categorie").isNull()).alias("no_label"),
        F.count_if(F.col("age").isNull() | F.col("taux").isNull()).alias("unfilled"),
        F.count_if(~F.col("sexe").isin("F", "M")).alias("bad_sex"),
    ).first()
    assert stats.n > 0 and stats.n == stats.plates
    assert stats.no_label == 0 and stats.unfilled == 0 and stats.bad_sex == 0


@pytest.mark.parametrize("weights", [(0.8, 0.2), (0.6, 0.2, 0.2)])
def test_split_is_disjoint_complete_and_stable(spark, odd_dir, weights):
    a = customers.split_train_test(spark, odd_dir, weights)
    b = customers.one_per_plate(customers.with_plates(customers.buyers(spark, odd_dir).repartition(5)))
    from carwash.functions import hashing

    b = b.select("immatriculation", customers.split_label(hashing.uniform_hash("immatriculation", 42), weights).alias("split"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == a.select("immatriculation").distinct().count()
