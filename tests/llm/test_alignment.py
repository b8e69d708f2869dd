"""Token alignment against a plain comparison of all token pairs. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carwash.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world.", "Hello world.", "tab\tand\n new\n\nline  \n x", "naïve café — «déjà vu»", "日本語のテキスト and emoji 🎉🎉", "<|endoftext|> and </s> <s>",
    "with ▁ sign", "a" * 3000, "the cat " * 500, "x y  z", "nul\x00l \x7f", "don't we'll 12345 3.14 $$$ !!!", "﻿mark", " lead", "trail ", "é ́x",
]


def ends(parts):
    at, out = 0, []
    for p in parts:
        at += len(p)
        out.append(at)
    return out


def plain(text, a, b, bytes_a, bytes_b):
    """Ids with byte ranges of both tokenizers over the whole text at once, or None."""
    if not text:
        return None
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a, parts_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return None
    return ids_a, ends(parts_a), ids_b, ends(parts_b)


def test_alignment_equals_brute_force(spark, monkeypatch):
    definition, model = alignment.tokenizer_files()
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(a), alignment.piece_tokens(model)
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab c\n\t é.,1▂", k=rng.randrange(60))) for _ in range(150)]
    whole = [plain(t, a, b, bytes_a, bytes_b) for t in texts]
    links = [[] for _ in texts]
    for x, own in zip(whole, links):
        if x:
            starts_a, starts_b = [0, *x[1]], [0, *x[3]]
            own += [(i, j) for i, s, e in zip(x[0], starts_a, x[1]) for j, t, f in zip(x[2], starts_b, x[3]) if s < f and t < e]
    counts = Counter(p for own in links for p in own)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, block string").repartition(3)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 500)
    got = {r["doc_id"]: r for r in alignment.align_texts(docs, definition, model).collect()}
    assert len(got) == len(texts)
    for i, (x, own) in enumerate(zip(whole, links)):
        r = got[i]
        if not x:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, ""), texts[i]
            continue
        common = sorted(set(x[1]) & set(x[3]))
        groups = [",".join(str(t) for t, e in zip(ids, at) if lo < e <= hi) for lo, hi in zip([0, *common], common) for ids, at in (x[:2], x[2:])]
        text = ";".join(f"{p}|{q}" for p, q in zip(groups[::2], groups[1::2]))
        assert r["groups_sha256"] == hashlib.sha256(text.encode()).hexdigest(), texts[i]
        assert tuple(r)[1:5] == (len(x[0]), len(x[2]), len(common), len(own))
        assert (r["n_best"], r["count_sum"]) == (sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own))


def test_galloping_finds_every_place():
    rng = random.Random(1)
    for _ in range(300):
        long = sorted(rng.sample(range(400), rng.randrange(1, 200)))
        short = sorted(rng.sample(range(long[-1] + 1), min(long[-1] + 1, rng.randrange(0, 20))))
        assert alignment.gallop(short, long) == [sum(y < x for y in long) for x in short]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b"), (None, "a b")]])
def test_tables_without_tokens_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = alignment.align_texts(docs, *alignment.tokenizer_files()).collect()
    assert len(got) == len(rows)
    assert all((r["n_links"] > 0) == (r["doc_id"] is None) for r in got)
