"""Streaming jobs on a folder that receives files over time; checked against plain Python.

The registration rows are made up for this test.
"""

from __future__ import annotations

import datetime as dt

from carwash import session
from carwash.streaming import registrations as S

SCHEMA = (
    "_id struct<oid:string>, immatriculation string, marque string, nom string, puissance int, longueur string, "
    "nbplaces int, nbportes int, couleur string, occasion string, prix int, registered_at timestamp, ingested_at timestamp"
)


def _rows(start: int, n: int):
    base = dt.datetime(2024, 3, 1)
    out = []
    for i in range(start, start + n):
        registered = base + dt.timedelta(hours=7 * i)
        delay = dt.timedelta(days=9) if i % 10 == 0 else dt.timedelta(hours=i % 6)
        plate = f" ab-{i % 40:03d}-cd " if i % 4 else f"AB-{i % 40:03d}-CD"
        out.append(({"oid": f"{i:024x}"}, plate, " Acme " if i % 3 else "zeta", f"m{i % 5}", 90 + i % 30, "courte",
                    5, 5, "bleu", "true", 15000 + 17 * i, registered, registered + delay))
    return out


def _arrive(spark, source: str, rows) -> None:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_landing_survives_restarts_without_duplicates(spark):
    base = session.scratch_path(spark, "land-test")
    source, target, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    everything = []
    for chunk in range(3):
        rows = _rows(chunk * 50, 50)
        everything += rows
        _arrive(spark, source, rows)
        S.land_stream(spark, source, target, ckpt)
    S.land_stream(spark, source, target, ckpt)
    landed = sorted(r._id.oid for r in spark.read.parquet(target).collect())
    assert landed == sorted(r[0]["oid"] for r in everything)


def test_upsert_and_daily_counts_match_brute_force(spark):
    base = session.scratch_path(spark, "upsert-test")
    source = f"{base}/in"
    everything = []
    for chunk in range(4):
        rows = _rows(chunk * 60, 60)
        everything += rows
        _arrive(spark, source, rows)
        S.upsert_stream(spark, source, f"{base}/current", f"{base}/ckpt1")
        S.daily_counts_stream(spark, source, f"{base}/daily", f"{base}/ckpt2")

    want_current = {}
    for r in everything:
        key = r[1].strip().upper()
        cand = (r[12], r[0]["oid"])
        if key not in want_current or cand > want_current[key]:
            want_current[key] = cand
    got_current = {r.plate: (r.ingested_at, r.oid) for r in S.read_current(spark, f"{base}/current").collect()}
    assert got_current == want_current

    want_daily: dict = {}
    for r in everything:
        key = (r[11].date(), r[2].strip().lower())
        late = r[12] > r[11] + dt.timedelta(days=7)
        on, lt = want_daily.get(key, (0, 0))
        want_daily[key] = (on + (not late), lt + late)
    got_daily = {(r.day, r.brand): (r.n_on_time, r.n_late) for r in S.read_daily_counts(spark, f"{base}/daily").collect()}
    assert got_daily == want_daily

    # A day is final once a document was loaded seven days after its end; each is written once.
    newest = max(r[12] for r in everything)
    want_final = {k: on for k, (on, _) in want_daily.items() if on and dt.datetime.combine(k[0], dt.time()) + dt.timedelta(days=8) <= newest}
    final = S.read_final_counts(spark, f"{base}/daily").collect()
    assert len(final) == len(want_final) > 0
    assert {r.day for r in final} == {day for day, _ in want_final}


def test_a_replayed_batch_replaces_its_counts(spark):
    table = f"{session.scratch_path(spark, 'replay-test')}/table"
    for batch_id in (0, 1, 1, 2):
        S.write_daily_counts(spark, spark.createDataFrame(_rows(batch_id * 30, 30), SCHEMA), table, batch_id)
    total = S.read_daily_counts(spark, table).selectExpr("sum(n_on_time + n_late) AS n").first()["n"]
    assert total == 90


def test_merge_writes_only_changed_partitions(spark):
    table = f"{session.scratch_path(spark, 'merge-test')}/table"
    rows = _rows(0, 120)

    def merge(part, version):
        merged = S.merge_into_current(spark, table, spark.createDataFrame(part, SCHEMA), version, parts=16)
        return {r.plate: r.oid for r in merged.collect()}, set(spark.read.parquet(table).inputFiles())

    first, files = merge(rows[:80], 0)
    assert len(first) == 40
    second, after = merge(rows[80:82], 1)
    assert {p for p in first if first[p] != second[p]} == {r[1].strip().upper() for r in rows[80:82]}
    assert files & after and files != after
    assert merge(rows[80:82], 2) == (second, after)
    assert merge([], 3) == (second, after)


def test_alerts_on_two_changes_within_thirty_days(spark):
    base = session.scratch_path(spark, "alerts-test")
    start = dt.datetime(2024, 1, 1)
    # Plate, vehicle and day of loading; each inner list arrives before the next run.
    runs = [
        [("P", "a", 0), ("P", "b", 5), ("Q", "a", 1), ("Q", "b", 2), ("R", "a", 0)],
        [("P", "b", 20), ("P", "a", 35), ("Q", "a", 33), ("R", "b", 25), ("S", "x", 36)],
        [("R", "a", 26 + 30), ("P", "c", 65), ("P", "c", 66), ("S", None, 70), ("S", "y", 71), ("S", "x", 71.5)],
        [],
        [("P", "a", 200), ("R", "b", 201), ("R", "a", 230)],
    ]
    number = 0
    for run in runs:
        rows = []
        for plate, model, day in run:
            number += 1
            at = start + dt.timedelta(days=day)
            rows.append(({"oid": f"{number:03d}"}, f" {plate.lower()}", "Acme", model, 90, "courte", 5, 5, "bleu", "true", 1, at, at))
        if rows:
            _arrive(spark, f"{base}/in", rows)
        S.rapid_change_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    got = sorted((r.plate, r.modele, (r.previous_change_at - start).days, (r.changed_at - start).days) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [("P", "a", 5, 35), ("P", "c", 35, 65), ("R", "a", 201, 230), ("S", "x", 71, 71)]


def test_a_replayed_batch_repeats_no_alert_and_runs_keep_every_plate(spark):
    base = session.scratch_path(spark, "alert-replay-test")
    start = dt.datetime(2024, 1, 1)
    for batch_id in (*range(9), 8, 9):
        rows = [({"oid": f"{batch_id:03d}{plate}"}, plate, "Acme", "a" if batch_id in (0, 4) else "b", 90, "courte", 5, 5, "bleu", "true", 1, at, at)
                for plate in ("P", f"Q{batch_id}") for at in [start + dt.timedelta(days=batch_id)]]
        S.write_alerts(spark, spark.createDataFrame(rows, SCHEMA), f"{base}/out", batch_id)
    got = sorted((r.plate, r.oid, (r.changed_at - r.previous_change_at).days) for r in S.read_alerts(spark, f"{base}/out").collect())
    assert got == [("P", "004P", 3), ("P", "005P", 1)]
    assert S.live_runs(10) == [10, 9, 8] and S.live_runs(64) == [64]
    assert {r.plate for r in S.read_runs(spark, f"{base}/out-plates", 10).collect()} == {"P", *(f"Q{i}" for i in range(10))}


def test_a_run_of_many_batches_writes_the_table_once(spark):
    base = session.scratch_path(spark, "upsert-once-test")
    for start in (0, 40, 80):
        _arrive(spark, f"{base}/in", _rows(start, 40))
    S.upsert_stream(spark, f"{base}/in", f"{base}/table", f"{base}/ckpt")
    assert spark.read.parquet(f"{base}/table-arrived/batches").select("batch").distinct().count() == 3
    assert not session.path_exists(spark, f"{base}/table-merges")
    assert S.read_current(spark, f"{base}/table").count() == 40


def test_a_merge_that_died_is_made_up_for(spark):
    base = session.scratch_path(spark, "upsert-died-test")
    _arrive(spark, f"{base}/in", _rows(0, 40))
    S.upsert_stream(spark, f"{base}/in", f"{base}/table", f"{base}/ckpt")
    late = S.vehicle_rows(spark.createDataFrame(_rows(40, 10), SCHEMA))
    late.write.parquet(f"{base}/table-arrived/batches/batch=1")
    S.merge_arrived(spark, f"{base}/table")
    S.merge_arrived(spark, f"{base}/table")
    got = {r.plate: r.oid for r in S.read_current(spark, f"{base}/table").collect()}
    assert len(got) == 40 and sum(int(oid, 16) >= 40 for oid in got.values()) == 10


def test_a_first_merge_writes_its_rows_once(spark):
    table = f"{session.scratch_path(spark, 'merge-once-test')}/table"
    S.merge_into_current(spark, table, spark.createDataFrame(_rows(0, 50), SCHEMA), 0)
    assert not session.path_exists(spark, f"{table}-merges")
