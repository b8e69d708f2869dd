"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from carwash.plans import catalogue, clients, customers, registrations

JOBS = [
    catalogue.correct_catalogue_brands,
    customers.dedupe_buyers_by_plate,
    customers.index_categories,
    registrations.duplicate_plates,
    registrations.category_mix_by_family_status,
    registrations.price_boxplot_stats,
    clients.client_vehicle_rows,
]


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_other_partitionings(spark, odd_dir, job):
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        results = []
        for n in (3, 17):
            conf.set("spark.sql.adaptive.enabled", "false")
            conf.set("spark.sql.shuffle.partitions", str(n))
            results.append(_rows(job(spark, odd_dir)))
        assert results[0] == results[1]
    finally:
        for k, v in saved.items():
            conf.set(k, v)
