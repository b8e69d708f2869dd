"""WARC round trips, nearest neighbours and the corpus pipeline. Rows not read from tables are made up."""

from __future__ import annotations

import gzip
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from carwash import session
from carwash.llm import neighbours, warc


@pytest.mark.parametrize("range_bytes", [61, 1000, 1 << 25])
def test_every_record_is_read_once_wherever_ranges_fall(spark, range_bytes):
    pages = [("urn:1", "http://a/ b", b"<p>x</p>", None), ("urn:2", None, b"", None), ("urn:3", "u", b"WARC/1.1 \x1f\x8b\x08 \r\n\r\n" * 9, None), ("urn:4", "u", b"<p>x</p>", "urn:1"), ("urn:5", "u", bytes(range(256)) * 40, None)]
    df = spark.createDataFrame(pages, "record_id string, uri string, payload binary, refers_to string").repartition(2)
    archives = warc.write_archives(df, session.scratch_path(spark, "archive"), "2024-01-01T00:00:00Z")
    got = {r["record_id"]: r for r in warc.read_archives(archives, range_bytes).collect()}
    assert len(got) == len(pages)
    for record_id, _, payload, refers_to in pages:
        r = got[record_id]
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(payload), warc.sha1_base32(payload), refers_to)
        assert r["payload"] == (None if refers_to else payload)
    for path in (r["path"] for r in archives.collect()):
        assert gzip.open(path.removeprefix("file://")).read().startswith(b"WARC/1.1\r\n")


def test_equal_payloads_refer_to_the_largest_id(spark):
    rows = [(1, "a", 0), (5, "a", 0), (3, "a", 0), (2, "b", 0), (7, None, 0), (8, "", 0)]
    df = warc.with_first_copy(spark.createDataFrame(rows, "page_id bigint, html string, first int"), "page_id", "html")
    assert {r["page_id"]: r["first_copy"] for r in df.collect()} == {1: 5, 5: None, 3: 5, 2: None, 7: 8, 8: None}


def test_first_copies_of_a_very_common_payload(spark):
    """Half of the pages share one payload; two rows repeat an id, and one has none."""
    rows = [(i, "common" if i % 2 else f"own {i // 8}") for i in range(4000)] + [(7, "own 3"), (7, "common"), (None, "common")]
    largest = {}
    for key, html in rows:
        largest[html] = max(largest.get(html, -1), -1 if key is None else key)
    expected = Counter((k, h, largest[h] if k is not None and k < largest[h] else None) for k, h in rows)
    got = warc.with_first_copy(spark.createDataFrame(rows, "page_id bigint, html string"), "page_id", "html").collect()
    assert Counter(map(tuple, got)) == expected


def test_the_walk_measures_few_nodes_once(monkeypatch):
    points = neighbours.unit(np.random.default_rng(2).normal(size=(4000, 8)))
    edges, start = neighbours.build_graph(points)
    measured, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda spec, a, b: measured.append(len(a)) or einsum(spec, a, b))
    found, _ = neighbours.beam_search(points, edges, start, points[:40], 40)
    assert sum(measured) < 0.25 * 40 * len(points)
    best = np.argsort(-(points[:40] @ points.T), 1)[:, :5]
    assert np.mean([len({*a} & {*b}) / 5 for a, b in zip(best, found)]) > 0.95


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16))
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(3000 + i, points[0].tolist(), "x") for i in range(300)]  # one very common vector
    rows += [(9000, None, "x"), (9001, [0.0] * 16, "x"), (9002, [float("nan")] * 16, "x"), (9003, [None] + [1.0] * 15, "x"), (9004, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    usable = neighbours.usable(df, "vec_id", "embedding")
    assert usable.count() == 3300
    index, shards = neighbours.build_index(usable, 5, shard_rows=1000)
    got = neighbours.search(index, shards, usable.where("id % 50 = 0"), 5, query_rows=20).toPandas()
    every = np.array([r[1] for r in rows[:3300]])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        cosine = every @ every[query]
        cosine[query] = -np.inf
        best = np.lexsort((np.arange(3300), -np.round(cosine, 12)))[:5]
        hits += len({*best} & {*found.vec_id})
        assert sorted(found["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(cosine[found.vec_id], found.score)
    assert hits >= 0.9 * 5 * got.query_id.nunique()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    for rows, expected in ((df, [(0, 1, 1)]), (df.limit(0), [])):
        usable = neighbours.usable(rows, "vec_id", "embedding")
        found = neighbours.search(*neighbours.build_index(usable, 5), usable.where("id = 0"), 5)
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()] == expected


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    for (_, stage), column, good in zip(corpus_pipeline.STAGES[:2], ("quality", "toxic"), (1, 0)):
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        clean = docs.join(labels.where(labels[column] == good), "doc_id", "left_semi")
        assert kept.join(clean, "doc_id", "left_semi").count() >= 0.95 * clean.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_search_sends_neither_graphs_nor_queries_through_the_driver(spark):
    rows = [(i, p.tolist()) for i, p in enumerate(np.random.default_rng(6).normal(size=(400, 8)))]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    found = neighbours.search(*neighbours.build_index(usable, 5, shard_rows=50), usable, 5)
    assert len(found.collect()) == 2000
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
