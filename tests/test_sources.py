"""Catalog and file round trips: loads replace, resets empty or drop, registration is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from carwash import session
from carwash.sources import landing, tables


def test_customer_file_reload_replaces_rows(spark, tiny_dir):
    csv = session.scratch_path(spark, "buyers-csv-test")
    src = tables.read_input(spark, tiny_dir, "buyers")
    src.write.option("header", "true").option("emptyValue", "").csv(csv)
    first = landing.load_customer_file(spark, csv, table="buyers_roundtrip").count()
    second = landing.load_customer_file(spark, csv, table="buyers_roundtrip").count()
    assert first == second == src.count()


def test_table_reset_truncates_then_drops(spark, tiny_dir):
    db = session.ensure_database(spark)
    name = f"{db}.reset_probe"
    tables.managed_table_sink(tables.read_input(spark, tiny_dir, "prospects"), name)
    assert spark.table(name).count() > 0
    tables.table_reset(spark, name)
    assert spark.table(name).count() == 0
    tables.table_reset(spark, name, drop=True)
    assert not tables.table_exists(spark, name)


def test_external_registration_is_idempotent_and_hides_columns(spark, tiny_dir):
    first = {r.table_name: (r.n_columns, r.n_rows) for r in landing.register_external_tables(spark, tiny_dir).collect()}
    second = {r.table_name: (r.n_columns, r.n_rows) for r in landing.register_external_tables(spark, tiny_dir).collect()}
    assert first == second
    assert first["registrations"][0] == 10
    assert first["registrations"][1] == tables.read_input(spark, tiny_dir, "registrations").count()


def test_landing_twice_does_not_append(spark, tiny_dir):
    a = landing.land_registrations(spark, tiny_dir).count()
    b = landing.land_registrations(spark, tiny_dir).count()
    assert a == b == tables.read_input(spark, tiny_dir, "registrations").count()


def test_erased_rows_are_in_no_file(spark):
    # Made-up plates.
    table = f"{session.ensure_database(spark)}.erasure_test"
    rows = spark.createDataFrame([("A", 1), ("a ", 2), ("B", 3), ("B", 3), (None, 4)], "plate string, n int")
    tables.managed_table_sink(rows, table)
    folder = tables.table_location(spark, table)
    gone = spark.createDataFrame([("A",), ("A",), ("Z",), (None,)], "p string")
    assert tables.erase_rows(spark, table, F.upper(F.trim("plate")), gone) == (5, 3)
    assert tables.erase_rows(spark, table, F.upper(F.trim("plate")), gone) == (3, 3)
    assert tables.table_location(spark, table) == folder
    for held in (spark.table(table), spark.read.parquet(folder)):
        assert sorted(r["n"] for r in held.collect()) == [3, 3, 4]
    assert tables.managed_table_sink(rows, table).count() == 5


def test_requests_for_erasure_are_found_once(spark, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS erasure_test")
    monkeypatch.setattr(session, "ensure_database", lambda spark: "erasure_test")
    for name in ("buyers", "registrations"):
        tables.managed_table_sink(spark.createDataFrame([("AA",), (" bb ",), (None,)], "immatriculation string"), f"erasure_test.{name}")
    found = spark.sparkContext.accumulator(0)

    def counted(row):
        found.add(1)
        return row

    plates = spark.createDataFrame(spark.sparkContext.parallelize([("aa",)], 1).map(counted), "plate string")
    report = landing.erase_customers(spark, plates).collect()
    assert [tuple(r) for r in report] == [("buyers", 3, 1, 2), ("registrations", 3, 1, 2)]
    assert found.value == 1
