"""Structured Streaming jobs over registration documents arriving as Parquet files in a folder.

Every job runs with ``trigger(availableNow=True)``: it processes what has arrived, then stops.
Run it again (after a crash, a redeploy or simply on a schedule) with the same checkpoint and it
resumes exactly where it stopped: the file source's offsets and the sinks' commit logs live in the
checkpoint folder, so no document is lost or processed twice.

The current vehicle per plate is merged into a partitioned table; the daily counts get one partition per
batch, which readers add up, so no state grows with the stream. A replayed batch rewrites its own
output, which makes both idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carwash import session
from carwash.functions import text as T
from carwash.plans import registrations as R

CODEC = "zstd"  # halves plates and ids, which take most of the space
CURRENT_VEHICLE_COLUMNS = ("plate", "oid", "marque", "nom", "prix", "registered_at", "ingested_at")


def registration_stream(spark: SparkSession, source_dir: str, schema: StructType | None = None, files_per_batch: int = 1) -> DataFrame:
    """Registration documents as a stream, oldest files first, ``files_per_batch`` files per batch."""
    schema = schema or spark.read.parquet(source_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Landing ---------------------------------------------------------------------------------------


def land_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Append every arriving document once to a Parquet table (exactly once through the file
    sink's commit log), then stop when the folder is drained."""
    q = (
        registration_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)


# Tables written by foreachBatch ---------------------------------------------------------------


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None where none was ever completed. Other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# Rows per plate in runs -----------------------------------------------------------------------

RUNS_MERGED = 8


def newest_per_plate(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """The row of each plate with the latest ``ingested_at``, ties by greatest oid.

    Rows that are already dealt by columns that the plate decides are not shuffled again.
    """
    keys = [*dealt_by, "plate"]
    rest = [c for c in rows.columns if c not in (*keys, "ingested_at", "oid")]
    best = rows.groupBy(*keys).agg(F.max(F.struct("ingested_at", "oid", *rest)).alias("_b"))
    return best.select(*[c if c in keys else F.col(f"_b.{c}").alias(c) for c in rows.columns])


def live_runs(batches: int) -> list[int]:
    """The runs that together hold the first ``batches`` batches, newest first; each is named by the batches up to its end.

    Eight runs of one length are merged into one of eight times the length, so there are few runs, and a row is
    written again only as often as the length of its run grows.
    """
    runs = []
    while batches > 0:
        runs.append(batches)
        length = 1
        while batches % (length * RUNS_MERGED) == 0:
            length *= RUNS_MERGED
        batches -= length
    return runs


def read_runs(spark: SparkSession, runs_dir: str, batches: int) -> DataFrame | None:
    """The newest row of each plate after the first ``batches`` batches, or None before the first one."""
    runs = live_runs(batches)
    if not runs:
        return None
    rows = spark.read.parquet(*[f"{runs_dir}/upto={run}" for run in runs])
    return rows if len(runs) == 1 else newest_per_plate(rows)


def write_run(spark: SparkSession, runs_dir: str, rows: DataFrame, batch_id: int) -> None:
    """Add a batch's rows, merged by plate with the runs that end here. A replayed batch replaces its own run."""
    replaced = [run for run in live_runs(batch_id) if run not in live_runs(batch_id + 1)]
    if replaced:
        rows = rows.unionByName(spark.read.parquet(*[f"{runs_dir}/upto={run}" for run in replaced]))
    newest_per_plate(rows).write.mode("overwrite").parquet(f"{runs_dir}/upto={batch_id + 1}")


def vehicle_rows(rows: DataFrame) -> DataFrame:
    """What the current-vehicle table keeps of each document with a plate."""
    kept = [c for c in CURRENT_VEHICLE_COLUMNS if c not in ("plate", "oid")]
    return rows.where(R.plate().isNotNull()).select(R.plate().alias("plate"), F.col("_id.oid").alias("oid"), *kept)


def current_vehicles(rows: DataFrame) -> DataFrame:
    """One row per normalised plate: latest ``ingested_at``, ties by greatest oid."""
    return newest_per_plate(vehicle_rows(rows))


def merge_current(current: DataFrame | None, batch: DataFrame, already_current: bool = False) -> DataFrame:
    """Upsert a batch of documents (or of current-vehicle rows) into the current-vehicle table.

    The winner per plate is a maximum, so merging is associative and idempotent: merging a batch
    twice, or in any split, gives the same table.
    """
    incoming = batch.select(*CURRENT_VEHICLE_COLUMNS) if already_current else current_vehicles(batch)
    if current is None:
        if not already_current:
            return incoming
        current = incoming.limit(0)
    both = current.unionByName(incoming)
    best = F.max(F.struct("ingested_at", "oid", *[c for c in CURRENT_VEHICLE_COLUMNS if c not in ("plate", "oid", "ingested_at")]))
    merged = both.groupBy("plate").agg(best.alias("_b"))
    return merged.select("plate", *[F.col(f"_b.{c}").alias(c) for c in CURRENT_VEHICLE_COLUMNS if c != "plate"]).select(
        *CURRENT_VEHICLE_COLUMNS
    )


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current-vehicle table written by :func:`upsert_stream`."""
    table = read_if_written(spark, table_dir)
    return None if table is None else table.select(*CURRENT_VEHICLE_COLUMNS)


def merge_arrived(spark: SparkSession, table_dir: str, parts: int = 64) -> None:
    """Merge the batches that arrived since the last merge into the current-vehicle table, all at once."""
    arrived = f"{table_dir.rstrip('/')}-arrived"
    rows, merged = read_if_written(spark, f"{arrived}/batches"), read_if_written(spark, f"{arrived}/merged")
    if rows is None:
        return
    if merged is not None:
        rows = rows.where(F.col("batch") > merged.agg(F.max("upto")).first()[0])
    newest = rows.agg(F.max("batch")).first()[0]
    if newest is not None:
        merge_into_current(spark, table_dir, rows, newest, parts, already_current=True)
        spark.range(newest, newest + 1, 1, 1).select(F.col("id").alias("upto")).write.mode("append").parquet(f"{arrived}/merged")


def upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1, parts: int = 64) -> None:
    """Keep the current vehicle per plate from the stream.

    A batch is first written beside the table, under ``<table_dir>-arrived``. When the folder is drained, all new batches are
    merged into the table by plate (see :func:`merge_into_current`), so the table is rewritten once a run, however many
    batches the run had. A batch replayed after a restart replaces its own rows, and a merge that died is repeated first.
    """
    merge_arrived(spark, table_dir, parts)
    arrived = f"{table_dir.rstrip('/')}-arrived/batches"
    q = (
        registration_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: vehicle_rows(batch).write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}", compression=CODEC))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)
    merge_arrived(spark, table_dir, parts)


# Daily counts by event time --------------------------------------------------------------------

LATE_AFTER = "INTERVAL 7 DAYS"


def daily_brand_counts(rows: DataFrame) -> DataFrame:
    """Per (UTC day of registration, brand): on-time rows, late rows (loaded > 7 days after), newest load time."""
    late = F.col("ingested_at") > F.col("registered_at") + F.expr(LATE_AFTER)
    dated = rows.where(F.col("registered_at").isNotNull())
    return dated.groupBy(R.utc_day("registered_at").alias("day"), T.lower_trim("marque").alias("brand")).agg(
        F.count_if(~late | late.isNull()).alias("n_on_time"), F.count_if(late).alias("n_late"), F.max("ingested_at").alias("newest")
    )


def write_daily_counts(spark: SparkSession, rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's own counts, and the on-time counts of the days that it made final.

    A day is final once a document was loaded seven days after its end. Each batch writes the days
    between the last final day before it and the one after it, so each day is written once. A replayed batch
    replaces its own partitions.
    """
    daily_brand_counts(rows).write.mode("overwrite").parquet(f"{table_dir}/counts/batch={batch_id}")
    counts = spark.read.parquet(f"{table_dir}/counts").where(F.col("batch") <= batch_id)
    last_final = F.date_sub(R.utc_day(F.max("newest")), 8)
    until, after = counts.agg(last_final, F.date_sub(R.utc_day(F.max(F.when(F.col("batch") < batch_id, F.col("newest")))), 8)).first()
    ended = F.col("day") <= F.lit(until)
    if after is not None:
        ended = ended & (F.col("day") > F.lit(after))
    final = counts.where(ended).groupBy("day", "brand").agg(F.sum("n_on_time").alias("n_on_time")).where("n_on_time > 0")
    final.write.mode("overwrite").parquet(f"{table_dir}/final/batch={batch_id}")


def daily_counts_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Maintain daily brand counts from the stream.

    Each batch adds one partition with its own counts; :func:`read_daily_counts` adds them up, whatever the
    order of arrival. :func:`read_final_counts` gives the on-time counts of final days only. Those expect
    batches to arrive in order of load time.
    """
    q = (
        registration_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: write_daily_counts(spark, batch, table_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The daily brand counts written by :func:`daily_counts_stream`."""
    counts = read_if_written(spark, f"{table_dir}/counts")
    return None if counts is None else counts.groupBy("day", "brand").agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))


def read_final_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """On-time counts per day and brand of the days that can no longer change."""
    final = read_if_written(spark, f"{table_dir}/final")
    return None if final is None else final.drop("batch")


# Stream-static join ----------------------------------------------------------------------------

CLIENT_VEHICLE_STREAM_COLUMNS = ("plate", "oid", "age", "sexe", "taux", "situationfamiliale", "categorie")


def client_vehicle_stream(
    spark: SparkSession, source_dir: str, customers: DataFrame, target_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, buckets: int = 64,
) -> None:
    """Join arriving registrations to the customer table (one row per plate) and append each
    matched client vehicle with its category to a Parquet table.

    The customer side is materialised once as a table bucketed and sorted by plate, so no
    micro-batch recomputes it or shuffles it again: only the arriving rows are shuffled to the
    matching buckets. Use ``buckets`` in the thousands for a very large customer table.
    """
    db = session.ensure_database(spark)
    static = f"{db}.customers_by_plate"
    (
        customers.select(F.col("immatriculation").alias("plate"), "age", "sexe", "taux", "situationfamiliale")
        .write.mode("overwrite")
        .bucketBy(buckets, "plate")
        .sortBy("plate")
        .saveAsTable(static)
    )
    people = spark.table(static)
    stream = registration_stream(spark, source_dir, files_per_batch=files_per_batch)
    keyed = stream.where(R.plate().isNotNull()).select(
        R.plate().alias("plate"), F.col("_id.oid").alias("oid"), R.client_category().alias("categorie")
    )
    joined = keyed.join(people, "plate", "inner").select(*CLIENT_VEHICLE_STREAM_COLUMNS)
    q = (
        joined.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)


# Alerts on rapid changes -----------------------------------------------------------------------

ALERT_DAYS = 30
ALERT_COLUMNS = ("plate", "oid", "previous_change_at", "changed_at", "marque", "modele")


def write_alerts(spark: SparkSession, rows: DataFrame, target_dir: str, batch_id: int) -> None:
    """Write a batch's alerts, and for each of its plates the current vehicle and the last change.

    What is known of a plate from earlier batches goes before its new documents, so one window finds the changes.
    A change is forgotten 30 days after it. A replayed batch replaces its own output.
    """
    docs = rows.select(
        R.plate().alias("plate"), F.col("_id.oid").alias("oid"), R.brand().alias("marque"), T.lower_trim("nom").alias("modele"), "ingested_at"
    ).where("plate IS NOT NULL AND marque IS NOT NULL AND modele IS NOT NULL")
    docs = docs.withColumns({"changed_at": F.lit(None).cast("timestamp"), "is_new": F.lit(True)})
    plates_dir = f"{target_dir.rstrip('/')}-plates"
    known = read_runs(spark, plates_dir, batch_id)
    if known is not None:
        docs = docs.unionByName(known.withColumn("is_new", F.lit(False)))
    in_order = Window.partitionBy("plate").orderBy("is_new", "ingested_at", "oid")
    vehicle = F.struct("marque", "modele")
    change = F.when(F.col("is_new") & (vehicle != F.lag(vehicle).over(in_order)), F.col("ingested_at"))
    seen = docs.withColumn("change", change).withColumn("last_change", F.last(F.coalesce("change", "changed_at"), ignorenulls=True).over(in_order))
    seen = seen.withColumn("previous_change_at", F.lag("last_change").over(in_order)).where("is_new").persist()
    month = F.expr(f"INTERVAL {24 * ALERT_DAYS} HOURS")
    alerts = seen.where(F.col("change") <= F.col("previous_change_at") + month).withColumn("changed_at", F.col("change"))
    alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")
    newest = seen.agg(F.max("ingested_at")).first()[0]
    remembered = F.when(F.col("last_change") + month >= F.lit(newest), F.col("last_change"))
    write_run(spark, plates_dir, seen.select("plate", "oid", "marque", "modele", "ingested_at", remembered.alias("changed_at")), batch_id)
    seen.unpersist()


def rapid_change_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Append an alert to a Parquet table whenever a plate changes its vehicle twice within 30 days of loading.

    Documents must arrive in order of load time from batch to batch; within a batch any order will do. Each batch
    writes its own partition of alerts, so a restart neither repeats nor loses one. What is known of the plates
    is kept beside the table, under ``<target_dir>-plates``.
    """
    q = (
        registration_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: write_alerts(spark, batch, target_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(q)


def read_alerts(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The alerts written by :func:`rapid_change_stream`."""
    alerts = read_if_written(spark, target_dir)
    return None if alerts is None else alerts.select(*ALERT_COLUMNS)


# Batch merge -----------------------------------------------------------------------------------


def merge_into_current(spark: SparkSession, table_dir: str, batch: DataFrame, version: int, parts: int = 64, already_current: bool = False) -> DataFrame:
    """Merge a batch of documents (or of current-vehicle rows) into the current-vehicle table and return the table.

    Plates are updated when the batch holds a later document, new plates are inserted. The table is
    partitioned by a hash of the plate into ``parts`` (fixed for a table; thousands for a large one),
    and only partitions with a changed plate are written again; a repeated batch writes nothing.

    The new partitions are first completed beside the table, under ``<table_dir>-merges/<version>``.
    If a run dies while it replaces partitions, merging again under the same version restores them.
    Those folders can be deleted once the merge has returned.
    """
    merges = f"{table_dir.rstrip('/')}-merges/{version}"
    part = F.pmod(F.xxhash64("plate"), F.lit(parts)).cast("int")
    merged = merge_current(None, batch, already_current) if already_current else current_vehicles(batch)
    begun = read_if_written(spark, merges)
    if begun is not None:
        merged = merge_current(begun.select(*CURRENT_VEHICLE_COLUMNS), merged, already_current=True)
    table = read_if_written(spark, table_dir)
    if table is None:
        # Nothing can be lost yet: if this run dies, the same batch completes the table.
        merged.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(table_dir, compression=CODEC)
        table = read_if_written(spark, table_dir)
        return merged if table is None else table.select(*CURRENT_VEHICLE_COLUMNS)
    order = F.struct("ingested_at", "oid")
    known = table.select("plate", order.alias("known"))
    newer = merged.join(known, "plate", "left").where(F.col("known").isNull() | (order > F.col("known"))).drop("known").withColumn("part", part).persist()
    changed = [r[0] for r in newer.select("part").distinct().collect()]  # at most ``parts`` numbers
    if not changed:
        newer.unpersist()
        return table.select(*CURRENT_VEHICLE_COLUMNS)
    # Old and new rows are dealt by partition once; they are merged and written where they are.
    both = table.where(F.col("part").isin(changed)).select(*newer.columns).unionByName(newer)
    merged = newest_per_plate(both.repartition("part"), "part")
    complete = f"{merges}/attempt={uuid.uuid4().hex}"
    merged.write.partitionBy("part").parquet(complete, compression=CODEC)
    newer.unpersist()
    spark.read.parquet(complete).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_dir, compression=CODEC)
    return spark.read.parquet(table_dir).select(*CURRENT_VEHICLE_COLUMNS)
