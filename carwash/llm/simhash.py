"""SimHash near-duplicates: 64-bit fingerprints linked when they differ in few bits.

A text's words are joined into overlapping shingles; each bit of the fingerprint is the majority of
that bit over the shingles' hashes. To find fingerprints within ``distance`` bits without comparing
all pairs, the 64 bits are cut into blocks. Two close fingerprints differ in at most ``distance``
blocks, so they agree on all the others: joining on every choice of the remaining blocks finds each
close pair, and a count of differing bits confirms it.

Equal fingerprints are reduced to one before the join, so copies cost nothing. Where one bucket
still holds many different fingerprints, its pairs are not compared: there every fingerprint is
sent to each fingerprint half the distance away, and those that meet are linked through one of
them. That takes the same rows per fingerprint whatever the bucket's size, and loses no link.

Odd input: null, empty and blank texts have fingerprint zero and link like any other. Rows with a
null id are never linked and never removed. Rows that repeat an id are linked as one document, but when
near-duplicates are removed, each is judged by its own text.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint
from carwash.llm.components import connected_components
from carwash.sources import tables

BITS = 64
SEED = 42
BLOCKS = 5
CROWDED = 200  # different fingerprints in a bucket from which pairs are no longer compared
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a whole text; A to Z count as a to z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    total, ones = 0, np.zeros(BITS, np.int64)
    spans = list(zip(starts, ends[shingle - 1 :])) or [(0, len(joined))]
    for i in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i : i + CHUNK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def fingerprint_of(text: str, shingle: int = 3) -> Column:
    """The fingerprint of a text column, as a signed long with the same bits."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8"))

    return F.pandas_udf(hashed, "bigint")(text)


def _mask(low: int, high: int) -> int:
    value = ((1 << high) - 1) ^ ((1 << low) - 1)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int = 2, blocks: int = BLOCKS, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` that link all fingerprints within ``distance`` bits of one another.

    ``prints`` has one column ``f`` of different fingerprints. Every close pair is returned, except
    in crowded buckets, where the pairs returned connect the same fingerprints. ``distance`` must be
    even for those, and smaller than ``blocks``.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [_mask(edges[i], edges[i + 1]) for i in range(blocks)]
    keys = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = 0
        for i in chosen:
            mask |= masks[i]
        keys.append(F.struct(F.lit(len(keys)).alias("table"), F.col("f").bitwiseAND(F.lit(mask)).alias("part")))
    dealt = prints.select("f", F.explode(F.array(*keys)).alias("k")).select("f", "k.*")
    full = dealt.groupBy("table", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = dealt.join(full, ["table", "part"])
    calm = shared.where(F.col("n") <= crowded)
    left, right = calm.select("table", "part", F.col("f").alias("a")), calm.select("table", "part", F.col("f").alias("b"))
    pairs = left.join(right, ["table", "part"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    busy = shared.where(F.col("n") > crowded).select("f").distinct()
    return pairs.select("a", "b").unionByName(meeting_pairs(busy, distance)).distinct()


def meeting_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links between fingerprints within an even ``distance``, found where their neighbourhoods meet."""
    if distance % 2:
        raise ValueError("distance must be even")
    steps = [0]
    for n in range(1, distance // 2 + 1):
        steps += [sum(1 << i for i in bits) for bits in combinations(range(BITS), n)]
    flips = F.lit(np.array(steps, "u8").view("i8").tolist())
    near = prints.select("f", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("f")))).alias("at"))
    first = near.groupBy("at").agg(F.min("f").alias("a"), F.max("f").alias("z")).where(F.col("a") < F.col("z"))
    return near.join(first, "at").where(F.col("f") > F.col("a")).select("a", F.col("f").alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(key, fingerprint, component)`` of every row: the signed fingerprint and the smallest id reachable over links."""
    prints = checkpoint(docs.select(F.col(key).alias("id"), fingerprint_of(text, shingle).alias("f")))
    owners = checkpoint(prints.where(F.col("id").isNotNull()).groupBy("f").agg(F.min("id").alias("owner")))
    pairs = close_pairs(owners.select("f"), distance)
    links = pairs.join(owners.select(F.col("f").alias("a"), F.col("owner").alias("x")), "a")
    links = links.join(owners.select(F.col("f").alias("b"), F.col("owner").alias("y")), "b")
    groups = connected_components(links.select("x", "y"), "x", "y")
    named = owners.join(groups, F.col("owner") == F.col("node"), "left").select("f", F.coalesce("component", "owner").alias("component"))
    return prints.join(named, "f", "left").select(
        F.col("id").alias(key), F.col("f").alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component")).alias("component")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(tables.read_input(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near-duplicates: of each group of linked texts the one with the smallest id stays.

    Rows that repeat an id are judged each by its own text; of those with equal fingerprints, one stays. All columns
    are unchanged. Which rows stay is decided on ids and fingerprints alone.
    """
    prints = checkpoint(docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), fingerprint_of("text").alias("f")))
    owners = checkpoint(prints.groupBy("f").agg(F.min("id").alias("id")))
    groups = connected_components(close_pairs(owners.select("f")), "a", "b")
    linked = owners.join(groups, F.col("f") == F.col("node"), "left")
    first = linked.groupBy(F.coalesce("component", "f")).agg(F.min(F.struct("id", "f")).alias("first")).select("first.*")
    chosen = checkpoint(first.join(prints.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "id"))
    single = docs.join(chosen.where("n = 1").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    shared = chosen.where("n > 1").select(F.col("id").alias("doc_id"), F.col("f").alias("_fingerprint"))
    several = docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("_fingerprint", fingerprint_of("text"))
    several = several.join(shared, ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["doc_id", "_fingerprint"])
    parts = (single, several, docs.where(F.col("doc_id").isNull()))
    return reduce(DataFrame.unionByName, [part.select(docs.columns) for part in parts])
