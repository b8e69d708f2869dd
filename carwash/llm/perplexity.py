"""Language-model scoring with Brown class-based bigrams.

The probability of a word is that of its class after the previous word's class, times that of the
word within its class. Every word seen at least ``LEAST`` times has a class learnt for it; rarer
words share the classes of their endings. Classes are learnt in two steps:

1. exchange clustering of the most frequent words and the endings finds the classes: each in turn
   moves to the class that raises the likelihood of the corpus most;
2. in sweeps over the corpus, tasks count how often each word stands next to each class, and move
   it to the class that makes these neighbours likeliest, until the likelihood hardly rises.

The tables of neighbours stay in the tasks. The driver and each task hold the bigram counts of the
classes and, for each word seen at least ``LEAST`` times, its hash, count and class (17 bytes). The
counts of rarer words stay in a Spark table, which is joined when texts are scored.

Words are runs of bytes other than ASCII white space, A to Z counting as a to z, and each text ends
with one end token. All text is read as bytes, so any text is valid. Odd input: a null text counts
as empty and has the end token only; rows with a null id are scored but not learnt from; with no
training text, every token has the probability of an unknown word.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint, in_fold
from carwash.sources import tables

LEAST = 5
FREQUENT = 700  # words that the first step clusters one by one
ENDINGS = 323
CLASSES = 64
SWEEPS = 10
ENOUGH = 0.005  # least rise of the log likelihood a token for which another sweep is made
WORDS_A_GROUP = 4096  # words whose neighbours are added up together
TOKENS_AT_ONCE = 2_000_000
END = b" "  # no word holds a space, so the end token cannot be mistaken for one
END_UNIT = 0
ROWS_AT_ONCE = 200
REMEMBERED = 1_000_000  # words that a Python worker keeps at once


def word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def ending(word: bytes) -> int:
    """The shared unit of words with the same last letters."""
    return 1 + xxhash.xxh64_intdigest(word.decode("utf-8", "replace").rstrip(".,!?;:")[-2:].encode()) % ENDINGS


SHARED = 1 + ENDINGS  # units of the end token and the endings; those of single words follow


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split() + [END]


class Remembered(dict):
    """Values computed once per key, forgotten when there are too many."""

    def __init__(self, compute, most: int = REMEMBERED):
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, unit, n)``: occurrences of every word of the ``text`` column, by the word's 64-bit hash."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words_of(text))
            if len(total) > 1_000_000:
                yield rows(total)
                total = Counter()
        yield rows(total)

    def rows(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [word_hash(w) for w in total], "unit": [ending(w) if w != END else END_UNIT for w in total], "n": list(total.values())})

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "word bigint, unit int, n bigint")
    return parts.groupBy("word", "unit").agg(F.sum("n").alias("n"))


def single_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes, counts and endings of the words, fetched as packed arrays, one partition after another."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"words": [b["word"].to_numpy(np.int64).tobytes()], "counts": [b["n"].to_numpy(np.int64).tobytes()], "endings": [b["unit"].to_numpy(np.int16).tobytes()]})

    held = tuple(bytearray() for _ in range(3))
    for row in counts.orderBy("word").mapInPandas(packed, "words binary, counts binary, endings binary").toLocalIterator():
        for own, part in zip(held, row):
            own += part
    return tuple(np.frombuffer(own, kind) for own, kind in zip(held, (np.int64, np.int64, np.int16)))


def as_units(docs: DataFrame, words: Broadcast) -> DataFrame:
    """The texts as runs of unit numbers (32 bits each), each run from one end token to another.

    ``words`` are the sorted hashes of the words with units of their own.
    """

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = words.value

        def number(word: bytes) -> int:
            if word == END:
                return END_UNIT
            h = word_hash(word)
            at = int(np.searchsorted(known, h))
            return SHARED + at if at < len(known) and known[at] == h else ending(word)

        unit = Remembered(number)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                run = array("i", [END_UNIT])
                for text in batch["text"].iloc[i : i + ROWS_AT_ONCE]:
                    run.extend(map(unit.__getitem__, words_of(text)))
                yield pd.DataFrame({"run": [run.tobytes()]})

    return docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(numbered, "run binary")


def count_bigrams(runs: DataFrame, kind: np.ndarray, kinds: int) -> np.ndarray:
    """How often each kind of unit follows each other one; ``kind`` has the kind of every unit."""
    shared = runs.sparkSession.sparkContext.broadcast(kind)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            for run in batch["run"]:
                seq = shared.value[np.frombuffer(run, np.int32)].astype(np.int64)
                total += np.bincount(seq[:-1] * kinds + seq[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"pair": at, "n": total[at]})

    rows = runs.mapInPandas(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    out = np.zeros(kinds * kinds, np.int64)
    out[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out.reshape(kinds, kinds)


def likelihood(between: np.ndarray) -> float:
    """Log likelihood a token of the class bigrams, up to a constant that no move changes."""
    ends = _xlogx(between.sum(0)).sum() + _xlogx(between.sum(1)).sum()
    return float(_xlogx(between).sum() - ends) / max(1, between.sum())


def move_words(runs: DataFrame, of: np.ndarray, between: np.ndarray) -> np.ndarray:
    """New classes of all units: for each one, the class that makes its neighbours' classes likeliest."""
    classes = len(between)
    groups = 1 + len(of) // WORDS_A_GROUP
    span = -(-len(of) // groups) * 2 * classes  # cells of a group: each unit's next and previous classes
    shared = runs.sparkSession.sparkContext.broadcast(of)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for run in batch["run"]:
                held.append(np.frombuffer(run, np.int32))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    yield added(held)
                    held, size = [], 0
        if held:
            yield added(held)

    def added(held: list[np.ndarray]) -> pd.DataFrame:
        cells = []
        for run in held:
            unit, kind = run.astype(np.int64), shared.value[run]
            cell = unit % groups * span + unit // groups * (2 * classes)
            cells += [cell[:-1] + kind[1:], cell[1:] + classes + kind[:-1]]
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        edges = np.searchsorted(cell, np.arange(groups + 1) * span)
        rows = [(g, (cell[a:b] - g * span).astype(np.uint32).tobytes(), n[a:b].astype(np.uint32).tobytes()) for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pd.DataFrame(rows, columns=["group", "cells", "n"])

    after, before = np.log(between.T + 0.5), np.log(between + 0.5)
    sizes = np.log(between.sum(1) + 0.5) + np.log(between.sum(0) + 0.5)

    def moved(key: tuple, blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(span)
        for block in blocks:
            for cells, n in zip(block["cells"], block["n"]):
                total[np.frombuffer(cells, np.uint32)] += np.frombuffer(n, np.uint32)
        total = total.reshape(-1, 2 * classes)
        count = total[:, classes:].sum(1)
        gain = total[:, :classes] @ after + total[:, classes:] @ before - count[:, None] * sizes
        gain[:, 0] = -np.inf
        old = shared.value[key[0] :: groups]
        new = np.where(count[: len(old)] > 0, gain[: len(old)].argmax(1), old).astype(np.uint8)
        yield pd.DataFrame({"group": [key[0]], "classes": [new.tobytes()]})

    parts = runs.mapInPandas(neighbours, "group int, cells binary, n binary")
    out = of.copy()
    for r in parts.groupBy("group").applyInPandas(moved, "group int, classes binary").collect():
        out[r["group"] :: groups] = np.frombuffer(r["classes"], np.uint8)
    shared.destroy()
    out[END_UNIT] = 0
    return out


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit. The end token keeps class 0 to itself; all others move until none gains."""
    counts = bigrams.astype(float)
    size = counts.sum(0)
    order = [u for u in np.argsort(-size, kind="stable") if u != END_UNIT and size[u] > 0]
    of = np.zeros(len(counts), np.int64)
    of[1:] = 1 + np.arange(len(counts) - 1) % (classes - 1)
    for rank, u in enumerate(order):
        of[u] = 1 + rank % (classes - 1)
    member = np.zeros((len(counts), classes))
    member[np.arange(len(counts)), of] = 1
    between = member.T @ counts @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old = of[u]
            after = np.bincount(of, counts[u], classes)
            before = np.bincount(of, counts[:, u], classes)
            own = counts[u, u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            # Likelihood with the unit in each class, from the cells that its move changes.
            now = _xlogx(between)
            gain = _xlogx(between + after).sum(1) - now.sum(1) + _xlogx(between + before[:, None]).sum(0) - now.sum(0)
            d = np.diag(between)
            gain += _xlogx(d + after + before + own) - _xlogx(d + after) - _xlogx(d + before) + _xlogx(d)
            rows, columns = between.sum(1), between.sum(0)
            gain -= _xlogx(rows + after.sum() + own) - _xlogx(rows) + _xlogx(columns + before.sum() + own) - _xlogx(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """Log10 probabilities of the classes, and the counts and classes of the words."""

    total: int  # training tokens
    distinct: int
    of: np.ndarray  # class of each unit
    step: np.ndarray  # step[a, b]: class b after class a, less the size of class b's vocabulary
    words: np.ndarray  # sorted hashes of the words with units of their own
    counts: np.ndarray


def learn_classes(runs: DataFrame, counts: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit, and the bigram counts of the classes; ``counts`` and ``endings`` are those of the single words."""
    top = np.argsort(-counts, kind="stable")[:FREQUENT]
    first = np.concatenate([np.arange(SHARED, dtype=np.int16), endings], dtype=np.int16)
    first[SHARED + top] = SHARED + np.arange(len(top))
    of = exchange(count_bigrams(runs, first, SHARED + FREQUENT)).astype(np.uint8)[first]
    between = count_bigrams(runs, of, CLASSES)
    for _ in range(SWEEPS):
        new = move_words(runs, of, between)
        then = count_bigrams(runs, new, CLASSES)
        rise = likelihood(then) - likelihood(between)
        if rise > 0:
            of, between = new, then
        if rise < ENOUGH:
            break
    return of, between


def learn(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the ``text`` column, and the counts ``(word, unit, n)`` of all words."""
    counts = checkpoint(count_words(docs))
    single = (F.col("n") >= LEAST) & (F.col("unit") != END_UNIT)
    words, n, endings = single_words(counts.where(single))
    shared = docs.sparkSession.sparkContext.broadcast(words)
    runs = checkpoint(as_units(docs, shared))
    shared.destroy()
    of, between = learn_classes(runs, n, endings)

    # Tokens and distinct words of each class.
    tokens, distinct = np.bincount(of[SHARED:], n, CLASSES), np.bincount(of[SHARED:], minlength=CLASSES).astype(float)
    for r in counts.where(~single).groupBy("unit").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tokens[of[r["unit"]]] += r["n"]
        distinct[of[r["unit"]]] += r["v"]
    share = (tokens + 1) / (tokens.sum() + CLASSES)
    step = np.log10((between + CLASSES * share) / (between.sum(1, keepdims=True) + CLASSES))
    # Each class keeps room for one unknown word, half as likely as a word seen once and a half times.
    step -= np.log10(tokens + 0.5 * (distinct + 1))
    return ClassModel(int(tokens.sum()), int(distinct.sum()), of, step, words, n), counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, n_tokens, n_known, base_score, score)`` of every row, by the word counts and by the classes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = counts.where(F.col("unit") == END_UNIT).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def look_up(word: bytes) -> tuple[int, int, int]:
        """Class, count (-1 if it is not in the table that was sent) and hash of a word."""
        m = shared.value
        if word == END:
            return 0, end, 0
        h = word_hash(word)
        at = int(np.searchsorted(m.words, h))
        if at < len(m.words) and m.words[at] == h:
            return m.of[SHARED + at], m.counts[at], h
        return m.of[ending(word)], -1, h

    def walked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        facts = np.empty((1 << 16, 3), np.int64)

        def number(word: bytes) -> int:
            nonlocal facts
            i = len(table)
            if i == len(facts):
                facts = np.concatenate([facts, np.empty_like(facts)])
            facts[i] = look_up(word)
            return i

        table = Remembered(number, sys.maxsize)  # cleared between texts only, since the numbers must last for one
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                if len(table) > REMEMBERED:
                    table.clear()
                numbers = np.fromiter(map(table.__getitem__, words), np.int64, len(words))
                kind, n, h = facts[numbers].T
                seen = n[n >= 0]
                steps = m.step[np.concatenate([[0], kind[:-1]]), kind]
                rows.append((len(words), int((seen > 0).sum()), float(np.log10(seen + 0.5).sum()), float(steps.sum()), h[n < 0]))
            yield pd.DataFrame(rows, columns=["n_tokens", "known", "seen", "classes", "rare"])

    fields = "n_tokens bigint, known bigint, seen double, classes double, rare array<bigint>"
    read = docs.select(F.col(key).alias("id"), F.pandas_udf(walked, fields)(F.col("text").cast("binary")).alias("t"))
    read = checkpoint(read.select(F.monotonically_increasing_id().alias("row"), "id", "t.*"))
    rare = read.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("row").agg(F.count_if(n > 0).alias("more"), F.sum(F.log10(n + 0.5)).alias("sum"))
    all_seen = F.col("seen") + F.coalesce("sum", F.lit(0.0))
    base = all_seen - F.col("n_tokens") * math.log10(model.total + 0.5 * (model.distinct + 1))
    return read.join(rest, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (all_seen + F.col("classes")).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in five is held out from learning."""
    docs = tables.read_input(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = learn(docs.where(F.col("doc_id").isNotNull() & ~in_fold("doc_id", 5, 1)))
    scored = score(docs, model, counts)
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
