"""Readers, catalog registration and sinks.

Inputs arrive as Parquet snapshots, CSV text or JSON lines. Curated outputs are Parquet, either as
managed tables of the curated database or as files at a given path registered in the catalog.
Every write overwrites, so a rerun never appends twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carwash import session

# Declared column types of the raw inputs (the landing DDL).
BUYERS_DDL = (
    "age INT, sexe STRING, taux INT, situationfamiliale STRING, nbenfantacharge INT, "
    "deuxiemevoiture BOOLEAN, immatriculation STRING"
)
PROSPECTS_DDL = (
    "age INT, sexe STRING, taux FLOAT, situationfamiliale STRING, nbenfantacharge INT, deuxiemevoiture BOOLEAN"
)
CATALOGUE_DDL = (
    "marque STRING, nom STRING, puissance INT, longueur STRING, nbplaces INT, nbportes INT, "
    "couleur STRING, occasion BOOLEAN, prix FLOAT"
)
EMISSIONS_DDL = "id BIGINT, marque_modele STRING, bonus_malus STRING, rejets_co2 FLOAT, cout_energie STRING"
# Registrations declare the vehicle columns only; document ids and load times stay hidden.
REGISTRATIONS_DDL = (
    "immatriculation STRING, marque STRING, nom STRING, puissance INT, longueur STRING, "
    "nbplaces INT, nbportes INT, couleur STRING, occasion STRING, prix INT"
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input snapshot, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8") -> DataFrame:
    """Comma-separated text with one header line and a declared schema; bad fields become null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .csv(path)
    )


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header line and types inferred from the data (one extra pass over the file)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines holding structs and arrays; a declared schema avoids the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def external_table(spark: SparkSession, name: str, path: str, columns_ddl: str, fmt: str = "parquet") -> bool:
    """Register existing files as a table if the name is free. Returns True when it was created.

    Undeclared file columns stay hidden; the files are never moved or rewritten.
    """
    if table_exists(spark, name):
        return False
    options = " OPTIONS (header 'true')" if fmt == "csv" else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {fmt}{options} LOCATION '{path}'")
    return True


def managed_table_sink(df: DataFrame, table: str) -> DataFrame:
    """Create the managed table, or replace it when it exists; returns the stored table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def parquet_table_sink(df: DataFrame, table: str, path: str) -> DataFrame:
    """Overwrite Parquet files at ``path`` and register them under ``table``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def managed_table_load(
    spark: SparkSession, table: str, path: str, schema: StructType | str, database: str | None = None
) -> DataFrame:
    """Create the database if absent, then (re)load a CSV file into a managed table.

    Reloading replaces the table's rows rather than appending them.
    """
    db = session.ensure_database(spark, database or session.DATABASE)
    return managed_table_sink(csv_scan_typed(spark, path, schema), f"{db}.{table}")


def table_reset(spark: SparkSession, name: str, drop: bool = False) -> None:
    """Empty a table, which keeps its columns and its place in the catalog, or drop it, ahead of a reload."""
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    elif table_exists(spark, name):
        spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)


def keep_latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key, the one with the greatest ``order`` value, as a primary-key store keeps it.

    Implemented as an aggregation of ``max(struct(order, row))`` so that partial aggregation runs
    before the shuffle: a key holding a large share of the rows is reduced map-side.
    """
    rest = [c for c in df.columns if c not in key and c != order]
    best = F.max(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, F.col("_best._order").alias(order), *[F.col(f"_best.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def literal_lookup(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small relation from literal rows with an explicit schema (no type inference)."""
    return spark.createDataFrame(list(rows), schema)


def retype_column(df: DataFrame, column: str, expr) -> DataFrame:
    """Return ``df`` with one column converted; the caller writes it as a new table."""
    return df.withColumn(column, expr)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


BROADCAST_KEYS = 2_000_000


def erase_rows(spark: SparkSession, table: str, key: Column, erased: DataFrame) -> tuple[int, int]:
    """Remove all rows whose ``key`` is in the one column of ``erased`` from a Parquet table and from its files.

    Returns the row counts before and after. The remaining rows are first written beside the table, which then
    points to them while its own folder is rewritten. So it is whole at every moment, also if the job dies, and no
    file keeps an erased row.
    """
    rows, own = spark.table(table), table_location(spark, table)
    before = rows.count()
    column = erased.columns[0]
    gone = erased.select(F.col(column).alias("_erased")).distinct()
    if gone.count() <= BROADCAST_KEYS:  # the table's rows then stay where they are
        gone = F.broadcast(gone)
    kept = rows.withColumn("_key", key).join(gone, F.col("_key") == F.col("_erased"), "left_anti").drop("_key")
    aside = session.scratch_path(spark, "erasure")
    kept.write.parquet(aside, compression="zstd")
    for folder, source in ((aside, None), (own, aside)):
        if source:
            spark.read.schema(rows.schema).parquet(source).write.mode("overwrite").parquet(folder, compression="zstd")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return before, spark.table(table).count()
