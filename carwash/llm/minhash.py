"""MinHash near-duplicates: documents linked when their sets of word shingles are alike.

1. Every text's set of shingles gives a signature: the smallest hash under each of many hash functions. Two
   signatures agree in each place with the probability of the sets' similarity. Texts with equal sets count once from here on.
2. Signatures are cut into bands; texts that agree in a whole band are candidates. There are as many bands as
   keep the chance that a link shares none below ``miss``.
3. Candidates compare their signatures a batch at a time. After each batch, a pair is given up when the chance that
   its similarity still reaches the wanted one, given the agreements so far and no prior preference, is below ``miss``.
4. The survivors are confirmed on their full sets, and links are joined into groups.

Pairs exist only within a task, which returns at most one link per text. They are compared in the first band they share. A band
value with more than ``CELL`` different texts is cut into parts, and every two parts meet in a task
of their own, so its size isn't limited and no link is lost.

Odd input: null, empty and blank texts have no shingles and are linked with nothing. Texts shorter than a shingle
have one, all their words. Rows without an id are never linked, and their component is null. Rows that repeat an id are
judged each by its own text. Texts of any length are read whole. Extra columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint
from carwash.llm.components import connected_components
from carwash.sources import tables

BAND = 5  # hashes in a band
MISS = 1e-5
CELL = 1000
CHUNK = 512
SPREAD, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a whole text's different shingles; A to Z count as a to z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ hashes[i : len(hashes) - size + 1 + i]) * SPREAD
        found ^= found >> SHIFT
    return np.unique(found)


def bands_for(similarity: float, miss: float) -> int:
    return math.ceil(math.log(miss) / math.log1p(-(similarity**BAND)))


def signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash under each function."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), CHUNK):
        np.minimum(least, (found[i : i + CHUNK] * factors[:, None]).min(1), out=least)
    return least


def described(text: str, size: int, bands: int) -> Column:
    """Number of shingles, a digest of the set, the hash of each band, and one byte of each smallest hash."""
    factors = np.random.default_rng(1).integers(0, 1 << 63, bands * BAND, np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, size)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            least = signature(found, factors) >> np.uint64(32)
            values = least.reshape(bands, BAND)
            keys = [xxhash.xxh64_intdigest(v.tobytes(), b) for b, v in enumerate(values)]
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), np.array(keys, "<u8").tobytes(), least.astype(np.uint8).tobytes()))
        return pd.DataFrame(rows, columns=["n", "digest", "bands", "signature"])

    return F.pandas_udf(describe, "n bigint, digest binary, bands binary, signature binary")(text)


def least_agreements(similarity: float, miss: float, hashes: int) -> np.ndarray:
    """For each number of compared hashes, how many must agree for a pair to stay.

    With all similarities equally likely beforehand, the chance that it is ``similarity`` or more after ``m`` of ``n``
    agreements equals the chance of at most ``m`` successes in ``n + 1`` trials.
    """
    least = np.zeros(hashes + 1, np.int64)
    for n in range(1, hashes + 1):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least[n] = m
    return least


def survivors(groups: dict[str, np.ndarray], ends: np.ndarray, least: np.ndarray, batch: int = 4 * BAND) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within each group that share no earlier band and pass every batch of the signature test.

    Rows are sorted by group; ``ends`` holds for each row where its group ends.
    """
    bands, signatures, part, band = groups["bands"], groups["signature"], groups["part"], groups["band"]
    rows, step, found = np.arange(len(ends)), 1, []
    while len(rows := rows[rows + step < ends[rows]]):
        for some in np.array_split(rows, len(rows) // 50_000 + 1):
            a, b = some, some + step
            apart = (part[a] != part[b]) | groups["whole"][a]
            a, b = a[apart], b[apart]
            first = (bands[a] == bands[b]).argmax(1) == band[a]
            a, b = a[first], b[first]
            agreed = np.zeros(len(a), np.int64)
            for i in range(0, signatures.shape[1], batch):
                agreed += (signatures[a, i : i + batch] == signatures[b, i : i + batch]).sum(1)
                stay = agreed >= least[min(i + batch, signatures.shape[1])]
                a, b, agreed = a[stay], b[stay], agreed[stay]
            found.append((a, b))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted batches joined and cut anew, so that every group lies in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[column].to_numpy()
        if not len(values):
            continue
        last = int(np.searchsorted(values, values[-1]))
        if last or (held and held[-1][column][-1] != batch[column][0]):
            table = pa.Table.from_batches([*held, batch.slice(0, last)])
            if table.num_rows:
                yield table
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _columns(table: pa.Table, bands: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    values = {c: table[c].to_numpy() for c in ("cell", "part", "band", "whole")}
    values["bands"] = np.frombuffer(b"".join(table["bands"].to_pylist()), "<u8").reshape(-1, bands)
    values["signature"] = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, bands * BAND)
    return values, np.searchsorted(values["cell"], values["cell"], side="right")


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def similar_pairs(docs: DataFrame, sets: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """Links ``(a, b)`` between the digests of alike sets; they connect all sets that links connect.

    ``docs`` has ``id`` and ``text``; ``sets`` has one row for each different set: its ``digest``, ``bands`` and
    ``signature``, and as ``owner`` the id and text hash of a row to find its text by.
    """
    bands = bands_for(percent / 100, miss)
    least = least_agreements(percent / 100, miss, bands * BAND)
    number = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    dealt = sets.select("digest", "bands", number).select("digest", "band", F.xxhash64("band", F.substring("bands", F.col("band") * 8 + 1, F.lit(8))).alias("value"))
    shared = checkpoint(dealt.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / CELL)
    members = dealt.join(shared, "value").select("digest", "band", "value", parts.alias("parts"), F.pmod(F.xxhash64("digest"), parts).alias("part"))
    met = members.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    cells = met.select(
        "digest", "band", "part", (F.col("part") == F.col("other")).alias("own"), "parts",
        F.xxhash64("value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
    )
    # Where there are several parts, a part's own cell holds it alone; in the others only different parts are compared.
    cells = cells.select("digest", "band", "part", "cell", F.col("own").alias("whole"))
    described = sets.select("digest", "bands", "signature")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            found = np.unique(np.concatenate(survivors(*_columns(table, bands), least)))
            yield from table.select(["digest", "band", "part", "cell", "whole"]).take(pa.array(found)).combine_chunks().to_batches()

    columns = "digest binary, band int, part bigint, cell bigint, whole boolean"
    met = checkpoint(_dealt(cells.join(described, "digest")).select("digest", "band", "part", "cell", "whole", "bands", "signature").mapInArrow(marked, columns))

    wanted = sets.join(met.select("digest").distinct(), "digest", "left_semi").select("digest", "owner.*")
    texts = docs.select(F.col("id"), F.xxhash64("text").alias("mark"), "text").join(wanted, ["id", "mark"]).dropDuplicates(["digest"])
    whole = texts.select("digest", F.pandas_udf(lambda t: t.map(lambda x: shingles(x, size).tobytes()), "binary")("text").alias("shingles"))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            links = _links(table["shingles"], *survivors(*_columns(table, bands), least), percent)
            digests = table["digest"].combine_chunks()
            a, b = (pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([digests.take(a), digests.take(b)], ["a", "b"])

    return _dealt(met.join(described, "digest").join(whole, "digest")).mapInArrow(confirmed, "a binary, b binary")


def _links(sets: pa.ChunkedArray, a: np.ndarray, b: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Confirmed pairs; those already connected by others are left out."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    order = np.argsort(a, kind="stable")
    links, last, own = [], -1, frozenset()
    for i, j in zip(a[order].tolist(), b[order].tolist()):
        x, y = root(i), root(j)
        if x == y:
            continue
        if i != last:
            last, own = i, frozenset(np.frombuffer(sets[i].as_py(), np.uint64).tolist())
        other = np.frombuffer(sets[j].as_py(), np.uint64)
        if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
            continue
        both = len(own.intersection(other.tolist()))
        if 100 * both >= percent * (len(own) + len(other) - both):
            parent[x] = y
            links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """``(key, n_shingles, component)`` of every row: the size of its set, and the smallest id reachable over links.

    Texts are linked when the shared part of their sets is at least ``percent`` of both together.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    bands = bands_for(percent / 100, miss)
    found = checkpoint(rows.select("id", F.xxhash64("text").alias("mark"), described("text", shingle, bands).alias("d")).select("id", "mark", "d.*"))
    owner = F.min(F.struct("id", "mark", "bands", "signature")).alias("o")
    sets = found.where(F.col("id").isNotNull() & (F.col("n") > 0)).groupBy("digest").agg(owner)
    sets = checkpoint(sets.select("digest", F.struct("o.id", "o.mark").alias("owner"), "o.bands", "o.signature"))
    groups = connected_components(similar_pairs(rows, sets, shingle, percent, miss))
    named = sets.select("digest", "owner.id").join(groups, F.col("digest") == F.col("node"), "left").select("digest", "id", F.coalesce("component", "digest").alias("group"))
    smallest = named.groupBy("group").agg(F.min("id").alias("component"))
    components = checkpoint(named.join(smallest, "group").select("digest", "component"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.join(components, "digest", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first of each group is kept."""
    found = near_duplicates(tables.read_input(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
