"""Change feeds between two snapshots of the current-vehicle table.

A feed has one row per plate that differs, with the values of both snapshots. It brings a copy of the old
snapshot up to date, in whatever order and however often its rows are delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.functions import text as T
from carwash.plans import registrations as R

VEHICLE = ("marque", "modele", "prix")
DAYS_KEPT, DAYS_BETWEEN = 365, 90


def vehicle_snapshot(regs: DataFrame, at: Column, days: int = DAYS_KEPT) -> DataFrame:
    """The vehicle of each plate as of an instant: the latest document loaded in the ``days`` up to it."""
    known = regs.where((F.col("ingested_at") <= at) & (F.col("ingested_at") > at - F.make_interval(days=F.lit(days))))
    return R.latest_per_plate(known).select("plate", R.brand().alias("marque"), T.lower_trim("nom").alias("modele"), "prix")


def changes_between(old: DataFrame, new: DataFrame, key: str = "plate", columns: Sequence[str] = VEHICLE) -> DataFrame:
    """``(key, change, old_<column>..., new_<column>...)`` for every key whose row was inserted, updated or deleted."""

    def tagged(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col(key), F.struct(*columns).alias(side))

    both = tagged(old, "old").join(tagged(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in columns]
    return both.select(key, change.alias("change"), *sides).where(F.col("change").isNotNull())


def apply_changes(copy: DataFrame, feed: DataFrame, key: str = "plate", columns: Sequence[str] = VEHICLE) -> DataFrame:
    """The copy brought up to date. Rows of the feed may repeat, and may have been applied before."""
    latest = feed.dropDuplicates([key])
    written = latest.where("change <> 'delete'").select(key, *[F.col(f"new_{c}").alias(c) for c in columns])
    return copy.join(latest.select(key), key, "left_anti").select(key, *columns).unionByName(written)


def capture_vehicle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the current vehicles over the last 90 days of loading.

    The feed is stored, applied to a stored copy of the old snapshot, and returned only if that copy then
    equals the new snapshot.
    """
    regs = R.registrations(spark, data_dir)
    newest = regs.agg(F.max("ingested_at")).scalar()
    before = newest - F.make_interval(days=F.lit(DAYS_BETWEEN))
    base = session.scratch_path(spark, "vehicle-changes")
    for name, at in (("old", before), ("new", newest)):
        vehicle_snapshot(regs, at).write.parquet(f"{base}/{name}")
    old, new = (spark.read.parquet(f"{base}/{name}") for name in ("old", "new"))
    changes_between(old, new).write.parquet(f"{base}/feed")
    feed = spark.read.parquet(f"{base}/feed")
    apply_changes(old, feed).write.parquet(f"{base}/copy")
    if not changes_between(spark.read.parquet(f"{base}/copy"), new).isEmpty():
        raise RuntimeError("the change feed does not lead from the old snapshot to the new one")
    return feed


def _snapshot_sql(at: str) -> str:
    return f"""SELECT upper(trim(immatriculation, ' ')) AS plate, lower(trim(marque, ' ')) AS marque, lower(trim(nom, ' ')) AS modele, prix
  FROM registrations WHERE immatriculation IS NOT NULL AND ingested_at <= {at} AND ingested_at > {at} - INTERVAL 365 DAYS
  QUALIFY row_number() OVER (PARTITION BY upper(trim(immatriculation, ' ')) ORDER BY ingested_at DESC, _id.oid DESC) = 1"""


_NEWEST = "(SELECT max(ingested_at) FROM registrations)"
CAPTURE_VEHICLE_CHANGES_SQL = f"""WITH o AS ({_snapshot_sql(f"({_NEWEST} - INTERVAL 90 DAYS)")}), n AS ({_snapshot_sql(_NEWEST)})
SELECT coalesce(o.plate, n.plate) AS plate, CASE WHEN o.plate IS NULL THEN 'insert' WHEN n.plate IS NULL THEN 'delete' ELSE 'update' END AS change,
  o.marque AS old_marque, o.modele AS old_modele, o.prix AS old_prix, n.marque AS new_marque, n.modele AS new_modele, n.prix AS new_prix
FROM o FULL JOIN n ON o.plate = n.plate
WHERE o.plate IS NULL OR n.plate IS NULL OR (o.marque, o.modele, o.prix) IS DISTINCT FROM (n.marque, n.modele, n.prix)"""
