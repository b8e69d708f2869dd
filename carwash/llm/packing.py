"""Packing token sequences: place documents into as few fixed-length training sequences as possible.

The plan depends only on how many pieces there are of each length, so it is made once, on the
driver, from a histogram with at most ``capacity`` entries, whatever the size of the corpus:

1. enumerate patterns of up to three lengths that fill a sequence exactly;
2. fit how often to repeat each pattern to the histogram by non-negative least squares;
3. round the repeats down to what the histogram holds;
4. pack what is left by best fit, longest first, handling equal sequences together.

Each piece then finds its place from its length and its number among the pieces of that length.
Numbers are counted within each input partition and shifted by the counts of the partitions before
it, so a very common length is never gathered in one task.

Odd input: a null or empty text is one piece that holds only the end token. Rows whose length is
null, below 1 or above the capacity get a null sequence. Repeated rows are packed each on its own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carwash.llm.common import checkpoint
from carwash.sources import tables

CAPACITY = 4096
END_TOKEN = 1
CACHED_WORDS = 150_000  # a Python worker remembers the ids of this many words, and of as many older ones
GROUP_BYTES = 2_000_000
TRIPLES_PER_LENGTH = 12
TAIL = b".,!?;:#$%&*"

_encoders: dict[int, WordEncoder] = {}


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file, read once and sent to the tasks (``folder`` defaults to TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Ids of single words as little-endian unsigned 32-bit numbers, remembered between batches.

    The tokenizer must ignore case and drop white space, and must never join a letter or digit with
    the punctuation after it; a text's ids are then those of its words in order.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        # The same merges without the steps that change nothing in a lower-case word of letters only.
        bare = json.loads(definition) | {"normalizer": None, "added_tokens": []}
        bare["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.letters = Tokenizer.from_str(json.dumps(bare))
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``self.ids`` holds every given word."""
        if len(self.ids) > CACHED_WORDS:
            self.ids, self.older = {}, self.ids
        ids, older = self.ids, self.older
        parts, new = {}, set()
        for word in words:
            if word in ids:
                continue
            if word in older:
                ids[word] = older[word]
                continue
            core = word.rstrip(TAIL)
            if core and core != word and core[-1:].isalnum():
                parts[word] = (core, word[len(core) :])
                new.update(x for x in parts[word] if x not in ids)
            else:
                new.add(word)
        plain, other = [], []
        for word in new:
            if word in older:
                ids[word] = older[word]
                continue
            text = word.decode("utf-8", "replace")
            simple = text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)
            (plain if simple else other).append((word, text))
        for tokenizer, found in ((self.letters, plain), (self.whole, other)):
            encoded = tokenizer.encode_batch_fast([t for _, t in found], add_special_tokens=False)
            ids.update((w, array("I", e.ids).tobytes()) for (w, _), e in zip(found, encoded))
        for word, (core, tail) in parts.items():
            ids[word] = ids[core] + ids[tail]


def encode_texts(texts: Iterable[bytes | None], definition: str) -> Iterator[bytes]:
    """Token ids of each text, without an end token; see :class:`WordEncoder`."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    encoder = _encoders[key]

    def encoded(group: list[list[bytes]]) -> Iterator[bytes]:
        encoder.learn(set().union(*group))
        for words in group:
            yield b"".join(map(encoder.ids.__getitem__, words))

    group, size = [], 0
    for text in texts:
        text = text or b""
        # Names of special tokens are case-sensitive, so texts that may hold one keep their case.
        group.append((text if b"<|" in text else text.lower()).split())
        size += len(text)
        if size >= GROUP_BYTES:
            yield from encoded(group)
            group, size = [], 0
    yield from encoded(group)


def token_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``(key, piece, start, length, ids)``: each text's ids and an end token, cut only where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    step = 4 * capacity
    end = np.array([END_TOKEN], "<u4").tobytes()
    source = docs.select(F.col(key), F.col(text).cast("binary").alias("raw"))
    arrow = pa.schema([("row", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            raw = batch.column(1)
            rows, held = [], 0
            for i, ids in enumerate(encode_texts((raw[i].as_py() for i in range(len(raw))), definition)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((i, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 8 * GROUP_BYTES:
                    yield joined(batch, rows)
                    rows, held = [], 0
            yield joined(batch, rows)

    def joined(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)] if rows else [pa.array([], t) for t in arrow.types]
        return pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], [key, *arrow.names[1:]])

    return source.mapInArrow(cut, f"`{key}` {source.schema[0].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary")


def patterns(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Combinations of one to three of the given lengths that fill a sequence exactly."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found = [(capacity,)] if present[capacity] else []
    for a in sorted((int(x) for x in lengths if x < capacity), reverse=True):
        rest = capacity - a
        if rest <= a and present[rest]:
            found.append((a, rest))
        middle = np.flatnonzero(present[: min(a, rest - 1) + 1])
        middle = middle[(2 * middle >= rest) & (middle > 0)]
        middle = middle[present[rest - middle]] if len(middle) else middle
        for b in middle[np.unique(np.linspace(0, len(middle) - 1, TRIPLES_PER_LENGTH).astype(int))] if len(middle) else ():
            found.append((a, int(b), rest - int(b)))
    return found


def fit_repeats(found: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats whose pieces come closest to the histogram in the least-squares sense."""
    column = np.repeat(np.arange(len(found)), [len(p) for p in found])
    length = np.array([x for p in found for x in p])
    target = np.bincount(column, counts[length].astype(float), len(found))
    repeats = np.full(len(found), counts.sum() / max(1, len(length)))
    for _ in range(rounds):
        used = np.bincount(length, repeats[column], len(counts))
        repeats *= target / np.maximum(np.bincount(column, used[length], len(found)), 1e-12)
    return repeats


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """``(pieces per length, repeats)`` of every kind of sequence, using each piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    chosen: list[tuple[dict[int, int], int]] = []
    found = patterns(np.flatnonzero(left), capacity)
    if found:
        repeats = fit_repeats(found, left)
        for i in np.argsort(-repeats, kind="stable"):
            need: dict[int, int] = defaultdict(int)
            for x in found[i]:
                need[x] += 1
            times = min(int(repeats[i]), *(int(left[x]) // m for x, m in need.items()))
            if times > 0:
                chosen.append((dict(need), times))
                for x, m in need.items():
                    left[x] -= m * times
    return chosen + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first, over counts: sequences with equal room are filled together."""
    room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        todo, space = int(left[length]), length
        while todo:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:
                each = min(capacity // length, todo)
                held, many, space = {}, todo // each, capacity
            else:
                held, many = room[space].pop()
                each = min(space // length, todo)
            used = min(many, todo // each)
            if used < many and held:
                room[space].append((held, many - used))
            room[space - each * length].append((held | {length: each}, used))
            todo -= each * used
            space = length
    return [pattern for group in room for pattern in group]


def pack(df: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``: where each one lies, without gaps or overlaps."""
    rows = checkpoint(df.select(F.struct(*df.columns).alias("row"), F.col(length).cast("bigint").alias("size"), F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at")))
    fits = F.coalesce(F.col("size").between(1, capacity), F.lit(False))
    per_block = rows.where(fits).groupBy("size", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_block.select("size", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    histogram = {r["size"]: r["n"] for r in per_block.groupBy("size").agg(F.sum("n").alias("n")).collect()}

    slots, sequence = [], 0
    taken: dict[int, int] = defaultdict(int)
    for held, times in plan(histogram, capacity):
        at = 0
        for size, each in held.items():
            slots.append((size, taken[size], each, sequence, at))
            taken[size] += each * times
            at += size * each
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)
    sizes = np.arange(capacity + 2)
    first_of = np.searchsorted(table[:, 0], sizes)

    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        s, k = size.to_numpy(), number.to_numpy()
        slot = np.empty(len(s), np.int64)
        for x in np.unique(s):
            own = s == x
            lo, hi = first_of[x], first_of[x + 1]
            slot[own] = lo + np.searchsorted(table[lo:hi, 1], k[own], side="right") - 1
        within = k - table[slot, 1]
        each = table[slot, 2]
        return pd.DataFrame({"sequence_id": table[slot, 3] + within // each, "offset": table[slot, 4] + within % each * s})

    number = F.row_number().over(Window.partitionBy("size", "block").orderBy("at")) - 1 + F.col("shift")
    placed = rows.where(fits).join(shifts, ["size", "block"]).select("row", "size", number.alias("number"))
    placed = placed.select("row", F.pandas_udf(place, "sequence_id bigint, offset bigint")("size", "number").alias("place"))
    rest = rows.where(~fits).select("row", F.lit(None).cast("struct<sequence_id: bigint, offset: bigint>").alias("place"))
    return placed.unionByName(rest).select("row.*", "place.*")


def pack_all(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack documents: each piece with its ids (little-endian unsigned 32-bit numbers) and its place."""
    return pack(token_pieces(docs, tokenizer_json()))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of the whole document table into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(tables.read_input(spark, data_dir, "documents"), tokenizer_json())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
