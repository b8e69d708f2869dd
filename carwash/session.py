"""Where jobs write: the lake folder, the curated database and scratch folders.

Everything lands under one shared folder so that every executor can read what another wrote.
It is ``carwash.lake.dir`` when set; otherwise a per-application folder under the cluster's
``spark.checkpoint.dir``. No job writes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "carwash.lake.dir"
DATABASE = "carlake"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Without one, the catalog's warehouse folder is used: managed tables live there already, so it
    is reachable by every executor.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not base:
        raise RuntimeError("No shared folder: set spark.checkpoint.dir or carwash.lake.dir")
    return base.rstrip("/")


def lake_dir(spark: SparkSession) -> str:
    """Root folder of landed inputs, curated tables, models and stream checkpoints."""
    explicit = spark.conf.get(LAKE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/carwash/{spark.sparkContext.applicationId}"


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([lake_dir(spark), *parts])


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A place that later applications find again: the same folder without the application's id."""
    explicit = spark.conf.get(LAKE_DIR_CONF, None)
    return "/".join([explicit.rstrip("/") if explicit else f"{shared_dir(spark)}/carwash", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job (never reused, so never needs clearing)."""
    return lake_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    """Create the curated database, located in the lake folder, if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{lake_path(spark, name + '.db')}'")
    return name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = lake_path(spark, "rdd-checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target
