"""Offers recommended to prospects, and periods of a plate's history. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from carwash.plans import registrations


def test_reloaded_and_late_documents_add_no_period(spark, tmp_path):
    def day(n):
        return datetime(2024, 1, n)

    rows = [
        ("aa-111-aa", "Acme", "One", day(1)), (" AA-111-AA", "acme ", "one", day(1)), ("AA-111-AA", "acme", "one", day(9)),
        ("AA-111-AA", "acme", "two", day(5)), ("AA-111-AA", None, "two", day(6)), (None, "acme", "two", day(6)),
    ]
    spark.createDataFrame(rows, "immatriculation string, marque string, nom string, registered_at timestamp").write.parquet(f"{tmp_path}/registrations.parquet")
    got = registrations.build_vehicle_history(spark, str(tmp_path)).orderBy("period").collect()
    assert [(r.period, r.modele, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_documents) for r in got] == [
        (1, "one", 1, 5, 2), (2, "two", 5, 9, 1), (3, "one", 9, None, 1),
    ]
