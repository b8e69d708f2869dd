"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from carwash.llm import conversations as C

SHAPE = re.compile(r"(s?(ua)+)?\Z")


def plain_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        core = text.strip(C.BLANKS)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """Every edit string in order of cost and alphabet, until one gives a well-formed conversation."""
    faults = plain_faults(rows)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        initials = "".join(r[:1] or "-" for r, _ in out)
        if i == len(rows) and SHAPE.match(initials):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in out)
        mark = (i, initials[:1], initials[-1:], len(initials) % 2)
        if mark in done or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        done.add(mark)
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, edits + "R", i + 1, (*out, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", i, (*out, (new, ""))))
    raise AssertionError


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(5)
    talks = {k: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " ", ""]), rng.choice(["Yes.", "No!", "cut", " ", "", "Why? ", "a", "b."]))
                 for _ in range(rng.randrange(1, 12))] for k in range(150)}
    talks[900] = [("user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(303)]
    talks[None] = [("system", "x.")]
    rows = [(k, i, r, t, 1) for k, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, position int")
    plans = C.repair_plans(turns)
    got = {r["conv_id"]: r for r in plans.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in C.conversation_hashes(C.repaired_turns(turns, plans)).collect()}
    assert got.keys() == talks.keys()
    for k, talk in talks.items():
        cost, edits, text = plain_repair(talk)
        r, faults = got[k], plain_faults(talk)
        assert (r["cost"], r["audit"]) == (cost, edits), talk
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [x[:1] for x, _ in talk]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (k in hashes) == bool(text)
        assert not text or hashes[k] == hashlib.sha256(text.encode()).hexdigest()


def test_gaps_order_and_odd_rows(spark):
    rows = [(1, 7, "assistant", "Late."), (1, 2, "user", "Early."), (1, 2, "user", "Early."), (1, None, None, None), (2, None, "user", "Hm.")]
    got = {r["conv_id"]: r for r in C.repair_plans(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["duplicate"], got[1]["audit"]) == (4, 1, 1, "DKDK")
    assert (got[2]["gaps"], got[2]["audit"]) == (0, "KI")


@pytest.mark.parametrize("turns", [0, 1])
def test_empty_tables(spark, turns):
    df = spark.createDataFrame([(1, 0, "user", " ")] * turns, "conv_id bigint, turn bigint, role string, text string")
    plans = C.repair_plans(df)
    assert plans.count() == turns
    assert C.conversation_hashes(C.repaired_turns(df, plans)).count() == 0


@pytest.mark.parametrize("size", [1, 3])
def test_block_length_has_no_effect(size, monkeypatch):
    rng = random.Random(2)
    texts = [bytes(rng.choices(range(9), k=n)) for n in range(40)]
    before = [C.cheapest_edits(t) for t in texts]
    monkeypatch.setattr(C, "tables", lambda own=C.BlockTables(size): own)
    assert [C.cheapest_edits(t) for t in texts] == before
