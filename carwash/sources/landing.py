"""Landing jobs: snapshots into the lake, CSV and JSON feeds, catalog registration, full refresh.

A landing job reads an upstream export and writes a Parquet table, always by overwriting, so that
rerunning any step (or the whole refresh) never appends twice.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import text as T
from carwash.plans import catalogue, clients, emissions, prospects
from carwash.sources import tables

# Declared schema of a registration document in JSON lines.
REGISTRATION_DOCUMENT_DDL = (
    "oid STRING, plate STRING, "
    "vehicle STRUCT<marque: STRING, nom: STRING, puissance: INT, longueur: STRING, nbplaces: INT, "
    "nbportes: INT, couleur: STRING, occasion: STRING, prix: INT>, "
    "registered ARRAY<STRING>"
)
VEHICLE_FIELDS = ("marque", "nom", "puissance", "longueur", "nbplaces", "nbportes", "couleur", "occasion", "prix")
HARMONIZED_COLUMNS = ("source", "vehicle_id", "marque", "nom", "puissance", "longueur", "prix", "occasion")


def land_documents(spark: SparkSession, documents: DataFrame, table: str, path: str) -> DataFrame:
    """Snapshot documents into Parquet at ``path`` (overwrite) and register it as ``table``.

    Every document is kept, duplicates included; nothing is parsed or cleaned.
    """
    return tables.parquet_table_sink(documents, table, path)


def land_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the registration documents as the lake's ``registrations`` table."""
    db = session.ensure_database(spark)
    docs = tables.read_input(spark, data_dir, "registrations")
    return land_documents(spark, docs, f"{db}.registrations", session.lake_path(spark, "landed", "registrations"))


LAND_REGISTRATIONS_SQL = "SELECT * FROM registrations"


def load_customer_file(spark: SparkSession, csv_path: str, database: str | None = None, table: str = "buyers") -> DataFrame:
    """Load the customer CSV file (header line, declared types) into a managed table, replacing it."""
    return tables.managed_table_load(spark, table, csv_path, tables.BUYERS_DDL, database)


EXTERNAL_TABLES = (
    ("registrations", tables.REGISTRATIONS_DDL),
    ("car_catalogue", tables.CATALOGUE_DDL),
    ("prospects", tables.PROSPECTS_DDL),
    ("emission_ratings", tables.EMISSIONS_DDL),
)


def register_inputs(spark: SparkSession, locations: dict[str, str], database: str = "landing") -> DataFrame:
    """Register raw input files as external tables (only if absent) and report what the catalog sees.

    Returns one row per table: visible column count and row count of its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parts = []
    for name, ddl in EXTERNAL_TABLES:
        full = f"{database}.{name}"
        tables.external_table(spark, full, locations[name], ddl, "parquet")
        t = spark.table(full)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(len(t.columns)).cast("int").alias("n_columns"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_database(data_dir: str) -> str:
    """One catalog namespace per landing folder, so two folders never shadow each other."""
    return "landing_" + hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four raw Parquet inputs of ``data_dir`` as external tables."""
    locations = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name, _ in EXTERNAL_TABLES}
    return register_inputs(spark, locations, landing_database(data_dir))


REGISTER_EXTERNAL_TABLES_SQL = """SELECT 'registrations' AS table_name, 10 AS n_columns, (SELECT count(*) FROM registrations) AS n_rows
UNION ALL SELECT 'car_catalogue', 9, (SELECT count(*) FROM car_catalogue)
UNION ALL SELECT 'prospects', 6, (SELECT count(*) FROM prospects)
UNION ALL SELECT 'emission_ratings', 5, (SELECT count(*) FROM emission_ratings)"""


def read_registration_documents(spark: SparkSession, path: str) -> DataFrame:
    """Registration documents from JSON lines, nested vehicle record lifted into flat columns."""
    docs = tables.json_scan(spark, path, REGISTRATION_DOCUMENT_DDL)
    return docs.select(
        "oid",
        "plate",
        *[F.col(f"vehicle.{f}").alias(f) for f in VEHICLE_FIELDS],
        F.get(F.col("registered"), 0).cast("timestamp").alias("registered_at"),
        F.get(F.col("registered"), 1).cast("timestamp").alias("ingested_at"),
    )


def read_offers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue offers from CSV with a header; column types are inferred from the data."""
    return tables.csv_scan_inferred(spark, path)


def _id(*parts: Column) -> Column:
    # concat is null as soon as one part is null, which is what an id needs.
    return F.concat(*parts)


def harmonize_feeds(offers: DataFrame, documents: DataFrame) -> DataFrame:
    """Map a flat offer feed and a flat registration feed onto one vehicle schema and union them."""
    cat = offers.select(
        F.lit("catalogue").alias("source"),
        _id(F.lit("catalogue_"), F.col("marque"), F.lit("_"), F.col("nom")).alias("vehicle_id"),
        "marque",
        "nom",
        F.col("puissance").cast("int").alias("puissance"),
        "longueur",
        F.col("prix").cast("double").alias("prix"),
        F.col("occasion").cast("boolean").alias("occasion"),
    )
    flag = F.lower(F.col("occasion"))
    reg = documents.select(
        F.lit("registrations").alias("source"),
        _id(F.lit("registrations_"), F.col("oid")).alias("vehicle_id"),
        "marque",
        "nom",
        F.col("puissance").cast("int").alias("puissance"),
        "longueur",
        F.col("prix").cast("double").alias("prix"),
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("occasion"),
    )
    return cat.unionByName(reg).select(*HARMONIZED_COLUMNS)


@dataclass(frozen=True)
class LakeInputs:
    """Where a refresh finds its five inputs."""

    data_dir: str  # Parquet snapshots: registrations, emission_ratings, prospects, car_catalogue
    buyers_csv: str  # the customer file as comma-separated text


def refresh_lake(spark: SparkSession, inputs: LakeInputs) -> DataFrame:
    """Land every input and rebuild the three curated tables, in dependency order.

    Each step overwrites its table; the first failing step stops the refresh (its exception
    propagates). Returns the row count of every written table.
    """
    written = []
    written.append(("registrations", land_registrations(spark, inputs.data_dir)))
    written.append(("emission_ratings", emissions.land_emission_ratings(spark, inputs.data_dir)))
    db = session.ensure_database(spark)
    written.append(("buyers", load_customer_file(spark, inputs.buyers_csv, db)))
    register_external_tables(spark, inputs.data_dir)
    written.append(("catalogue", catalogue.enrich_catalogue(spark, inputs.data_dir)))
    curated = clients.client_vehicles(spark.table(f"{db}.buyers"), spark.table(f"{db}.registrations"))
    written.append(("clients_immatriculations", tables.managed_table_sink(curated, f"{db}.clients_immatriculations")))
    written.append(("marketing", prospects.clean_prospects(spark, inputs.data_dir)))
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in written]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out



def reset_and_reload_tables(spark: SparkSession, inputs: LakeInputs) -> DataFrame:
    """Load the landed source tables, empty them and load them afresh; row counts after each step."""
    db = session.ensure_database(spark)
    loads = {
        "registrations": lambda: land_registrations(spark, inputs.data_dir),
        "buyers": lambda: load_customer_file(spark, inputs.buyers_csv, db),
        "emission_ratings": lambda: emissions.land_emission_ratings(spark, inputs.data_dir),
    }
    report = []
    for name, load in loads.items():
        before = load().count()
        tables.table_reset(spark, f"{db}.{name}")
        emptied = spark.table(f"{db}.{name}").count()
        report.append((name, before, emptied, load().count()))
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_emptied bigint, n_reloaded bigint")


def erase_customers(spark: SparkSession, plates: DataFrame) -> DataFrame:
    """Erase every row of the given plates (one column, in any spelling) from the landed customers and registrations.

    Returns the rows of each table before, erased and after. Plates without a row, and those erased before, change nothing.
    """
    db = session.ensure_database(spark)
    requests = session.scratch_path(spark, "erasure-requests")
    plates.select(T.upper_trim(plates.columns[0]).alias("plate")).distinct().write.parquet(requests)  # found once for both tables
    requested = spark.read.parquet(requests)
    report = []
    for name in ("buyers", "registrations"):
        before, after = tables.erase_rows(spark, f"{db}.{name}", T.upper_trim("immatriculation"), requested)
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_erased bigint, n_after bigint")
