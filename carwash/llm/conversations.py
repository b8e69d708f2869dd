"""Repair of conversation structure: the cheapest edits that give well-formed turns.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted, or inserted with an empty text; blank
and repeated turns must go, and truncated ones cost extra while they stay.

The cheapest repair is found by dynamic programming from the last turn to the first. Its state is a
vector of four costs, one for each place in the pattern, and after subtracting the smallest only a few
different vectors exist. So the effect of every block of ``BLOCK`` turns on every such vector is computed
once, and a conversation is then processed by one table lookup a block. The edits are read off from
the first turn on, expanding each block with the vector behind it: at each step the
alphabetically first edit that keeps the cost minimal is taken, which gives the least of all cheapest
edit strings.

Turns are ordered by number (nulls first), role and text. A conversation of any size passes through a
task as a sorted stream; held in memory is one letter for each of its turns, as in the result.

Odd input: null roles and texts count as one space. Turns without a conversation id form one
conversation. Repeated rows are duplicates of the first. Extra columns are ignored. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 4
ROWS = 2000  # in a batch that leaves a task
INSERT, RENAME, DELETE, TRUNCATED = 3, 3, 4, 3
# Places in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or renamed turn leads
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua-"
ENDINGS = ("", "II", "I", "")  # inserts that complete the pattern after the last turn
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
# What matters of a turn for its repair: role initial and truncation, or that it must go.
SYMBOLS = [(i, cut) for i in INITIALS for cut in (False, True)] + [None]
FACTS = bytes(2 * (f // 4) + f % 4 if f % 4 < REPEATED else len(SYMBOLS) - 1 for f in range(16)) + bytes(240)


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return costs


def _before(after: tuple[int, ...], symbol: tuple[str, bool] | None) -> list[int]:
    """Least cost from each place before a turn, given the costs behind it."""
    costs = [DELETE + c for c in after]
    if symbol:
        initial, cut = symbol
        for s in range(4):
            way = after[KEEP[s, initial]] if (s, initial) in KEEP else RENAME + after[NEXT[s]]
            costs[s] = min(costs[s], way + TRUNCATED * cut)
    return _with_inserts(costs)


class BlockTables:
    """For every vector and block: the vector before the block, and how much the costs rose."""

    def __init__(self, size: int = BLOCK):
        last = tuple(_with_inserts([0, 99, 99, 0]))
        self.vectors, number = [last], {last: 0}
        turns: list[list[tuple[int, int]]] = []
        for vector in self.vectors:  # grows until every vector that can occur is known
            turns.append([])
            for symbol in SYMBOLS:
                costs = _before(vector, symbol)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                turns[-1].append((number[normal], least))
        one = np.array(turns)
        before, rise = one[:, :, 0], one[:, :, 1]
        self.turn = before.tolist(), rise.tolist()
        for _ in range(size - 1):
            rise = (rise[:, None, :] + one[before, :, 1].transpose(0, 2, 1)).reshape(len(one), -1)
            before = one[before, :, 0].transpose(0, 2, 1).reshape(len(one), -1)
        self.block = before.tolist(), rise.tolist()
        self.size, self.weights = size, len(SYMBOLS) ** np.arange(size)[::-1]


@cache
def tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=1 << 16)
def _edits(symbols: bytes, vector: int, place: int) -> tuple[str, int]:
    """Edits of the given turns from ``place`` on, and the place after them; ``vector`` holds the costs behind."""
    t = tables()
    behind = [vector]
    for s in reversed(symbols):
        behind.append(t.turn[0][behind[-1]][s])
    found = []
    for s in symbols:
        now, after = t.vectors[behind.pop()], t.vectors[behind[-1]]
        symbol, rise = SYMBOLS[s], t.turn[1][behind[-1]][s]
        while True:
            cost = now[place] + rise
            if cost == DELETE + after[place]:
                found.append("D")
                break
            if cost == INSERT + now[NEXT[place]] + rise:
                found.append("I")
                place = NEXT[place]
                continue
            kept = KEEP.get((place, symbol[0]))
            stays = kept is not None and cost == after[kept] + TRUNCATED * symbol[1]
            found.append("K" if stays else "R")
            place = kept if stays else NEXT[place]
            break
    return "".join(found), place


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and edits (K keep, R rename, D delete, I insert) for turns given as indexes into ``SYMBOLS``."""
    t = tables()
    head = len(symbols) % t.size
    blocks = np.frombuffer(symbols, np.uint8)[head:].reshape(-1, t.size) @ t.weights
    vector, cost, behind = 0, 0, []
    for (before, rise), codes in ((t.block, blocks.tolist()), (t.turn, symbols[:head])):
        for code in reversed(codes):
            behind.append(vector)
            cost += rise[vector][code]
            vector = before[vector][code]
    cost += t.vectors[vector][START]
    place, edits = START, []
    for i in [*range(head), *range(head, len(symbols), t.size)]:
        found, place = _edits(symbols[i : i + 1 if i < head else i + t.size], behind.pop(), place)
        edits.append(found)
    return cost, "".join(edits) + ENDINGS[place]


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    rows = turns.select(F.col(key).alias("k"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.md5("text"))


def repair_plans(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost of its repair and the edits in order (``audit``).

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours whose roles can't follow one another.
    """
    core = F.rtrim("text", F.lit(BLANKS))
    initial = F.when(F.left("role", F.lit(1)).isin(*INITIALS[:3]), F.position(F.left("role", F.lit(1)), F.lit(INITIALS)) - 1).otherwise(3)
    rows = _ordered(turns, key, turn, role, text).select(
        "k", "turn", "role", "digest", (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(*".!?")).alias("cut"), initial.alias("initial")
    )
    seen = F.row_number().over(Window.partitionBy("k", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), BLANK).when(F.col("seen"), REPEATED).when(F.col("cut"), CUT_OFF).otherwise(SOUND)
    stream = rows.repartition("k").withColumn("seen", seen).sortWithinPartitions("k", F.asc_nulls_first("turn"), "role", "digest", "seen")
    stream = stream.select("k", (4 * F.col("initial") + fault).cast("int").alias("fact"))
    kinds = StructType([stream.schema["k"]])
    for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
        kinds = kinds.add(name, "long")
    kinds = kinds.add("audit", "string")
    numbers = turns.groupBy(F.col(key).alias("g"), F.col(turn).alias("turn")).agg(F.count(F.lit(1)).alias("n"))
    gaps = numbers.groupBy("g").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    plans = stream.mapInArrow(_planned(to_arrow_schema(kinds)), kinds).join(gaps, F.col("k").eqNullSafe(F.col("g")))
    return plans.select(F.col("k").alias(key), "gaps", *kinds.names[1:])


def _planned(kinds: pa.Schema):
    """Turn sorted ``(k, fact)`` rows into one row per conversation."""
    follows = np.zeros(16, np.int64)
    follows[[0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]] = 1  # system to user, user to assistant and back

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        facts = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for k, group in groupby(facts, itemgetter(0)):
            own = bytes(f for _, f in group)
            each = np.frombuffer(own, np.uint8)
            faults = np.bincount(each % 4, minlength=4).tolist()
            illegal = len(own) - 1 - int(follows[each[:-1] // 4 * 4 + each[1:] // 4].sum())
            yield k, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, *cheapest_edits(own.translate(FACTS))

    return lambda batches: _batches(plans(batches), kinds)


def _batches(rows: Iterator[tuple], kinds: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), kinds)], schema=kinds)


def repaired_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every repaired conversation in order: ``(key, position, role, text, edit)``.

    ``plans`` comes from :func:`repair_plans` over the same turns. A repair that deletes every turn leaves no row.
    """
    steps = plans.select(F.col(key).alias("k"), F.col("audit").alias("text"))
    rows = _ordered(turns, key, turn, role, text).withColumn("own", F.lit(True))
    both = rows.unionByName(steps.withColumn("own", F.lit(False)), allowMissingColumns=True).repartition("k")
    stream = both.sortWithinPartitions("k", "own", F.asc_nulls_first("turn"), "role", "digest").select("k", "own", "role", "text")
    kinds = StructType([stream.schema["k"]]).add("position", "long").add("role", "string").add("text", "string").add("edit", "string")
    arrow = to_arrow_schema(kinds)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        return _batches((x for k, group in groupby(rows, itemgetter(0)) for x in _apply(k, group)), arrow)

    return stream.mapInArrow(repaired, kinds).withColumnRenamed("k", key)


def _apply(k, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Carry out the edits in the first row on the turns that follow it."""
    edits, place, position = iter(next(rows)[3]), START, 0
    for edit in edits:
        if edit != "I":
            _, _, role, text = next(rows)
        if edit == "D":
            continue
        place = KEEP[place, role[0]] if edit == "K" else NEXT[place]
        yield k, position, role if edit == "K" else ROLES[place], "" if edit == "I" else text, edit
        position += 1


def conversation_hashes(turns: DataFrame, key: str = "conv_id", position: str = "position", role: str = "role", text: str = "text") -> DataFrame:
    """``(key, sha256)``: the hash of each conversation's ``role:text`` turns, joined by line breaks, read as a stream."""
    line = F.concat_ws(":", role, text)
    stream = turns.repartition(key).sortWithinPartitions(key, position).select(key, line)
    kinds = StructType([stream.schema[0]]).add("sha256", "string")
    arrow = to_arrow_schema(kinds)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for k, group in groupby(rows, itemgetter(0)):
            whole = hashlib.sha256(next(group)[1].encode())
            for _, line in group:
                whole.update(b"\n" + line.encode())
            yield k, whole.hexdigest()

    return stream.mapInArrow(lambda batches: _batches(hashed(batches), arrow), kinds)
