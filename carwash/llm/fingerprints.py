"""Document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

A text is cut into short paragraphs, at line breaks and after the ends of sentences. Each paragraph
hashes to a wide vector, and a document's vector is the sum over its paragraphs:

* 64 narrow lanes, one per bit of the paragraph's first hash, summed modulo 2^16;
* 2 strong lanes, the halves of a second hash, summed modulo 2^32;
* the number of paragraphs, modulo 2^32.

Sums do not depend on order, so documents with the same paragraphs have the same fingerprint, and
:func:`add` and :func:`subtract` insert and delete text without reading the rest again. Taking half
the paragraph count from a narrow lane centres it; the cosine of two centred vectors then estimates
the cosine of the two multisets, with a standard error of about 1/8.

Everything is a column expression. Odd input: null and empty texts have the fingerprint of no
paragraphs; two of these are alike (1.0), and such a text is unlike (0.0) any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carwash.sources import tables

PARAGRAPH_BREAK = r"\n+|(?<=[.!?]) +"
PACKED = 32  # sums that hold two narrow lanes each
TWO_LANES = (1 << 32) | 1
LOW_16, LOW_32 = (1 << 16) - 1, (1 << 32) - 1
ROWS_PER_RANGE, MAX_RANGES = 4000, 10_000


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def vector(text: Column) -> Column:
    """The summed vector of a text, as an array of longs."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_BREAK), lambda p: p != "")

    def total(hashes: Column, value) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda acc, h: acc + value(h))

    def sums(parts: Column) -> Column:
        narrow = bind(
            F.transform(parts, lambda p: F.xxhash64(p)),
            lambda hs: F.transform(
                F.sequence(F.lit(0), F.lit(PACKED - 1)),
                lambda i: total(hs, lambda h: F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(TWO_LANES))),
            ),
        )
        strong = bind(
            F.transform(parts, lambda p: F.xxhash64(F.lit("strong"), p)),
            lambda hs: F.array(
                total(hs, lambda h: h.bitwiseAND(F.lit(LOW_32))).bitwiseAND(F.lit(LOW_32)),
                total(hs, lambda h: F.shiftrightunsigned(h, 32)).bitwiseAND(F.lit(LOW_32)),
            ),
        )
        return F.concat(narrow, strong, F.array(F.size(parts).cast("bigint")))

    return reduced(bind(parts, sums))


def reduced(lanes: Column) -> Column:
    """Every lane taken modulo its power of two."""
    mask = (LOW_16 << 32) | LOW_16
    return F.transform(lanes, lambda x, i: x.bitwiseAND(F.when(i < PACKED, F.lit(mask)).otherwise(F.lit(LOW_32))))


def add(a: Column, b: Column) -> Column:
    """Vector of two texts together."""
    return reduced(F.zip_with(a, b, lambda x, y: x + y))


def subtract(a: Column, b: Column) -> Column:
    """Vector of the first text without the paragraphs of the second."""
    # One unit of each lane's modulus is added first, so that no lane borrows from the next.
    def less(pair: Column, i: Column) -> Column:
        lift = F.when(i < PACKED, F.lit((1 << 48) | (1 << 16))).otherwise(F.lit(1 << 32))
        return pair["x"] + lift - pair["y"]

    return reduced(F.transform(F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y"))), less))


def as_text(lanes: Column) -> Column:
    """Fingerprint as fixed-width hexadecimal text."""
    narrow = F.transform(
        F.slice(lanes, 1, PACKED),
        lambda x: F.lpad(F.hex(F.shiftrightunsigned(x, 16).bitwiseOR(x.bitwiseAND(F.lit(LOW_16)))), 8, "0"),
    )
    rest = F.transform(F.slice(lanes, PACKED + 1, 3), lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.lower(F.array_join(F.concat(narrow, rest), ""))


def centred(lanes: Column) -> Column:
    """The 64 narrow lanes as signed numbers around zero."""
    count = F.element_at(lanes, PACKED + 3)

    def signed(x: Column) -> Column:
        moved = (x * 2 - count + F.lit(1 << 15)).bitwiseAND(F.lit(LOW_16))
        return (moved - F.lit(1 << 15)).cast("double")

    packed = F.slice(lanes, 1, PACKED)
    low = F.transform(packed, lambda x: signed(x.bitwiseAND(F.lit(LOW_16))))
    return F.concat(low, F.transform(packed, lambda x: signed(F.shiftrightunsigned(x, 32))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' multisets of paragraphs, from 0 to 1; exactly 1 for equal vectors."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)

    pair = F.struct(centred(a).alias("x"), centred(b).alias("y"))
    cosine = bind(pair, lambda p: F.try_divide(dot(p["x"], p["y"]), F.sqrt(dot(p["x"], p["x"]) * dot(p["y"], p["y"]))))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``columns`` of every row, and ``next_<column>`` from the row with the next larger key.

    The largest key is followed by the smallest. Rows with a null key come first; rows with equal
    keys follow one another in any order. Keys are dealt into ranges bounded by keys that occur, and
    the first row of each range is also sent, marked as a copy, to the end of the range before it.
    So each row moves once and no task sees more than its own range. ``df`` is read several times and must
    give the same rows each time.
    """
    n = df.count()
    ranges = min(MAX_RANGES, math.ceil(n / ROWS_PER_RANGE)) or 1
    cuts = F.percentile_approx(key, [i / ranges for i in range(ranges)], max(10_000, 10 * ranges))
    smallest, inner = df.agg(F.min(key), cuts).first()
    bounds = sorted({smallest, *(inner or [])} - {None})
    known = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    place = F.greatest(F.lit(1), F.size(F.filter(known, lambda b: b <= F.col(key))))
    before = F.when(place == 1, F.lit(max(1, len(bounds)))).otherwise(place - 1)
    own = F.struct(place.alias("range"), F.lit(False).alias("copy"))
    targets = F.when(F.array_contains(known, F.col(key)), F.array(own, F.struct(before.alias("range"), F.lit(True).alias("copy")))).otherwise(F.array(own))
    row = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    dealt = df.select(row.alias("row"), F.explode(targets).alias("to")).select("to.*", "row")
    order = Window.partitionBy("range").orderBy("copy", "row.key")
    led = dealt.withColumn("next", F.lead("row").over(order)).where(~F.col("copy"))
    return led.select(
        F.col("row.key").alias(key),
        *[F.col(f"row.v{i}").alias(c) for i, c in enumerate(columns)],
        *[F.col(f"next.v{i}").alias(f"next_{c}") for i, c in enumerate(columns)],
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, to see how the likeness follows an edit.

    The edited copy has its second half replaced by the start of the next document.
    """
    docs = tables.read_input(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("vector", vector(F.col("text"))), "doc_id", ["text", "vector"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), length - half), F.left(F.col("next_text"), half))
    out = pairs.select("doc_id", length.cast("bigint").alias("n_chars"), "vector", "next_vector", edited.alias("edited"))
    out = out.select("*", bind(F.col("edited"), lambda t: F.struct(F.sha2(t, 256).alias("sha"), vector(t).alias("vector"))).alias("e"))
    return out.select(
        "doc_id",
        "n_chars",
        F.col("e.sha").alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("e.vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("e.vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
    )
