"""Packing and the piece codec against the tokenizer libraries. Texts not read from tables are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from carwash.llm import packing, pieces

TEXTS = [None, "", " ", "It's A b.c, (d)... e!!\nF", "É é é ß İ Σ", "<|endoftext|> <|EndOfText|>. x", "日本語 テスト 😀", "1234 5.6 x_y", "a  b\t\n\n c ", "z" * 9000, "<s> <0x41>"]


def test_ids_equal_the_tokenizer_library(small_dir, spark):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(200).collect()]
    definition = packing.tokenizer_json()
    library = Tokenizer.from_str(definition)
    got = packing.encode_texts([t.encode() if t else None for t in texts], definition)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_each_piece_once_and_wastes_little(seed):
    rng = random.Random(seed)
    histogram = Counter(min(4096, 1 + int(rng.lognormvariate(6, 1.2))) for _ in range(5000))
    plan, used = packing.plan(dict(histogram)), Counter()
    for held, times in plan:
        assert sum(size * n for size, n in held.items()) <= 4096
        used.update({size: n * times for size, n in held.items()})
    assert used == histogram
    assert sum(times for _, times in plan) <= 1.01 * sum(s * n for s, n in histogram.items()) / 4096 + 1


def test_packed_rows_lie_without_gaps(spark):
    rows = [(i % 50, n, "x") for i, n in enumerate([5, 5, 5, 3, 8, 8, 2, 1, None, 0, 9] * 40)]
    df = spark.createDataFrame(rows, "doc_id bigint, length bigint, size string").repartition(6)
    packed = packing.pack(df, capacity=8).toPandas()
    assert len(packed) == len(rows)
    outside = packed.length.isna() | (packed.length < 1) | (packed.length > 8)
    assert packed.sequence_id[outside].isna().all()
    inside = packed[~outside].sort_values(["sequence_id", "offset"])
    before = inside.groupby("sequence_id").length.cumsum() - inside.length
    assert (inside.offset == before).all() and (inside.offset + inside.length <= 8).all()
    assert packing.pack(df.limit(0), capacity=8).count() == 0


def test_long_texts_are_cut_and_others_kept_whole(spark):
    df = spark.createDataFrame([(1, "a " * 20), (2, None), (3, "b")], "doc_id bigint, text string")
    rows = packing.token_pieces(df, packing.tokenizer_json(), capacity=8).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["piece"], r["start"], r["length"]) for r in rows] == [(1, 0, 0, 8), (1, 1, 8, 8), (1, 2, 16, 5), (2, 0, 0, 1), (3, 0, 0, 2)]


def test_packed_documents_keep_their_tokens(spark):
    texts = {1: "the cat sat, far away", 2: None, 3: "word " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    packed = packing.pack_all(spark, docs, "").orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_str(packing.tokenizer_json())
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r["ids"] for r in packed if r["doc_id"] == doc_id), "<u4")
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    assert all(len(r["ids"]) == 4 * r["length"] and r["sequence_id"] is not None for r in packed)


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_merged_ids_equal_the_library_and_restore_the_text(small_dir, spark):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(300).collect()]
    codec, library = pieces.PieceCodec(pieces.read_model()), sentencepiece.SentencePieceProcessor(model_file=model_file())
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text or "")
        assert codec.decode(ids) == (text or "")


@pytest.mark.parametrize("seed", range(4))
def test_single_pass_finds_the_merged_pieces(seed):
    """Against joining neighbours round by round, for the model itself and for shuffled scores."""
    rng = random.Random(seed)
    model = pieces.read_model()
    if seed:
        scores = [-float(rng.randrange(1 << 30)) for _ in model.scores]
        model = pieces.PieceModel(b"shuffled", False, model.pieces, scores, model.kinds)
    codec = pieces.PieceCodec(model)
    for length in (1, 2, 7, 30, 700):
        words = ["".join(rng.choice("aeinrsthdouß日語😀ॐ") for _ in range(length)) for _ in range(2000 // length + 1)]
        table = codec.table(pieces.characters(words))
        assert (codec.joined_path(table) == codec.merge(table)).all()


def test_a_very_long_word_equals_the_library():
    word = "".join(random.Random(3).choice("etaoinshrdlu") for _ in range(30_000))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    assert pieces.PieceCodec(pieces.read_model()).encode([word])[0].tolist() == library.encode(word)


def test_best_path_scores_as_high_as_the_library(small_dir, spark):
    """The same pieces as a unigram model; equal totals, since paths may tie."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = pieces.UNIGRAM
    for p in proto.pieces:
        if p.type == pieces.NORMAL:
            p.score = max(p.score, -40_000) / 4000
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    base, scores = pieces.read_model(), [p.score for p in proto.pieces]
    codec = pieces.PieceCodec(pieces.PieceModel(b"unigram", True, base.pieces, scores, base.kinds))
    texts = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(200).collect()]
    for text, ids in zip(texts, codec.encode(texts)):
        assert codec.decode(ids) == text
        assert sum(scores[i] for i in ids) == pytest.approx(sum(scores[i] for i in library.encode(text)), rel=1e-6)


def test_column_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model = pieces.read_model()
    coded = df.withColumn("ids", pieces.encode("text", model)).withColumn("back", pieces.decode("ids", model))
    assert all(r["back"] == (r["text"] or "") for r in coded.collect())


def test_rows_with_ids_keep_their_other_columns(spark, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_CHARS", 50)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    got = {r["doc_id"]: r for r in pieces.with_ids(df, "text", pieces.read_model()).collect()}
    assert {i: r["ids"] for i, r in got.items()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r["restored"] for r in got.values())
    assert pieces.with_ids(df.limit(0), "text", pieces.read_model()).count() == 0
