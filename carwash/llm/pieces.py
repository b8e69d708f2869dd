"""SentencePiece encoding and decoding in batches of equally long words.

A text is cut into words at its spaces, which no piece crosses. Words of one length form a matrix of
characters. The hash of every short substring comes from running prefix hashes and is looked up
among the sorted hashes of the pieces, so one array holds the piece at each place of every word.
From it all words of the batch advance together, character by character, and keep the length of the
piece that ends the best path to each place as backpointer:

* for a unigram model, the best path has the largest sum of scores;
* for a byte-pair model, whose ids are defined by joining neighbours in the order of their scores, it is the
  path on which every piece may follow the one before it: joining the letters of both gives exactly these two.
  Every beginning of a word has one such path. Which pieces may follow each other is remembered.

The time grows with the length of the text, also within a word without spaces.

Characters without a piece become one piece for each of their bytes. A worker remembers the words it
has encoded. Decoding joins the pieces' bytes.

Odd input: null and empty texts have no ids, and no ids decode to the empty text. Text is
restored exactly, however long its words are; only the sign U+2581, which stands for a space in the
pieces, comes back as a space.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType
from sentencepiece import sentencepiece_model_pb2

from carwash.sources import tables

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
BEGINNING = np.uint64(44)
CELLS = 2_000_000  # most substrings looked up at once
REMEMBERED = 200_000
PAIRS = 1 << 20  # pairs of pieces remembered
STARTS = 500  # places or pairs looked at together
NO_CHARACTER = np.uint64(0x110000)  # fills up short rows; no piece holds it
GROUP_CHARS = 1_000_000
DIGITS = "0-9"
SIGNS = r"\x00-\x09\x0b-\x1f!-/:-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u2bff\u3000-\u3004"  # punctuation, controls and symbols
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM = 1

_codecs: dict[bytes, PieceCodec] = {}


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a model file in the order of their ids."""

    name: bytes
    unigram: bool
    pieces: list[str]
    scores: list[float]
    kinds: list[int]


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceModel:
    """Read a model file that keeps text as it is but for a leading space (``folder`` defaults to TOKENIZER_DIR)."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        proto.ParseFromString(f.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and proto.trainer_spec.byte_fallback):
        raise ValueError("the model must keep text unchanged, add a leading space and have byte pieces")
    return PieceModel(
        name.encode(), proto.trainer_spec.model_type == UNIGRAM, [p.piece for p in proto.pieces],
        [p.score for p in proto.pieces], [p.type for p in proto.pieces],
    )


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text into words that no piece crosses.

    Spaces always start a word. Most models also keep line breaks, digits, signs and letters apart;
    cutting between them as well leaves far fewer different words. Each cut is made only if no piece
    holds both of its sides.
    """
    kinds, rest = [], " "
    for kind in ("\n", DIGITS, SIGNS):
        crossing = re.compile(f"[{kind}][^{kind}]|[^{kind}][{kind}]")
        if not any(map(crossing.search, pieces)):
            kinds.append(f"[{kind}]+")
            rest += kind
    return re.compile(f" *(?:{'|'.join([f'[^{rest}]+', *kinds])})| +")


def prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of each row, starting with 0 for no characters."""
    out = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + chars[:, i] + np.uint64(1)
    return out


def characters(words: list[str]) -> np.ndarray:
    """Code points of equally long words."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


@dataclass
class PieceCodec:
    model: PieceModel
    words: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        m = self.model
        usable = [i for i, kind in enumerate(m.kinds) if kind in (NORMAL, USER_DEFINED)]
        if any(SPACE in m.pieces[i].lstrip(SPACE) for i in usable):
            raise ValueError("pieces must not hold a space after other characters")
        by_length = defaultdict(list)
        for i in usable:
            by_length[len(m.pieces[i])].append(i)
        keys = np.concatenate([prefix_hashes(characters([m.pieces[i] for i in own]))[:, -1] for own in by_length.values()])
        ids = np.concatenate([np.array(own) for own in by_length.values()])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.begun = np.zeros(1 << 20, bool)  # whether any key starts with these 20 bits; spares most searches
        self.begun[keys >> BEGINNING] = True
        self.longest = max(by_length)
        self.scores = np.array([*m.scores, -np.inf])  # the last one stands for "no piece"
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [p.replace(SPACE, " ").encode() for p in m.pieces]
        for i, kind in enumerate(m.kinds):
            if kind == BYTE:
                value = int(m.pieces[i][3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
        self.cut = word_pattern([m.pieces[i].lstrip(SPACE) for i in usable]).findall
        self.powers = BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        # The last row stands for "nothing before": the start of a word, or a character without a piece.
        self.sizes = np.zeros(len(m.pieces) + 1, np.int64)
        self.letters = np.full((len(m.pieces) + 1, self.longest), NO_CHARACTER)
        for size, own in by_length.items():
            self.sizes[own] = size
            self.letters[own, :size] = characters([m.pieces[i] for i in own])
        if not m.unigram and (self.table(self.letters[usable])[:, :, 1][self.letters[usable] != NO_CHARACTER] < 0).any():
            raise ValueError("every character of a byte-pair model's pieces must be a piece")
        self.pairs, self.allowed = np.full(PAIRS, -1), np.zeros(PAIRS, bool)

    def table(self, chars: np.ndarray) -> np.ndarray:
        """``out[w, i, n]``: id of the piece of ``n`` characters from character ``i`` of word ``w``, or -1."""
        n, length = chars.shape
        hashes = prefix_hashes(chars)
        out = np.full((n, length, min(self.longest, length) + 1), -1, np.int32)
        for size in range(1, out.shape[2]):
            found = hashes[:, size:] - hashes[:, : length - size + 1] * self.powers[size]
            word, start = np.nonzero(self.begun[found >> BEGINNING])
            found = found[word, start]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            out[word, start, size] = np.where(self.keys[at] == found, self.ids[at], -1)
        return out

    def viterbi(self, table: np.ndarray) -> np.ndarray:
        """``out[w, i]``: length of the piece that starts at ``i`` on the best path, or 0."""
        n, length, sizes = table.shape
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.ones((n, length + 1), np.int64)
        lowest = self.scores[:-1].min() - 10.0  # an unknown character costs more than any piece
        for end in range(1, length + 1):
            size = np.arange(min(sizes - 1, end), 0, -1)  # of equal paths, the one with the longest last piece
            value = best[:, end - size] + self.scores[table[:, end - size, size]]
            value[:, -1] = np.where(table[:, end - 1, 1] < 0, best[:, end - 1] + lowest, value[:, -1])
            pick = np.argmax(value, 1)
            best[:, end], back[:, end] = value[np.arange(n), pick], size[pick]
        return self.traced(back)

    @staticmethod
    def traced(back: np.ndarray) -> np.ndarray:
        """Lengths of the pieces at their starts, from the lengths of the last pieces up to each place."""
        n, length = back.shape[0], back.shape[1] - 1
        out = np.zeros((n, length), np.int64)
        at = np.full(n, length)
        while (open_ := np.flatnonzero(at > 0)).size:
            size = back[open_, at[open_]]
            at[open_] -= size
            out[open_, at[open_]] = size
        return out

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether joining the letters of both pieces gives exactly these two; -1 before stands for nothing."""
        code = (before + 1) * len(self.bytes) + piece
        place = (code * 0x9E3779B1 >> 12) % PAIRS
        new = np.flatnonzero(self.pairs[place] != code)
        out = self.allowed[place]
        if len(new):
            asked, at, back = np.unique(code[new], return_index=True, return_inverse=True)
            fits = self.joined_apart(before[new[at]], piece[new[at]])
            out[new] = fits[back]
            kept = place[new[at]]
            self.pairs[kept], self.allowed[kept] = -1, False
            # Of pairs that share a place, one is remembered.
            kept, first = np.unique(kept, return_index=True)
            self.pairs[kept], self.allowed[kept] = asked[first], fits[first]
        return out

    def meet(self, table: np.ndarray, start: int, stop: int) -> None:
        """Learn at once which pieces may follow each other at some places of a few long words, not place by place."""
        sizes = np.arange(table.shape[2])
        place = np.arange(start, stop)[:, None]
        before = np.where(place >= sizes, table[:, np.maximum(place - sizes, 0), sizes], -1)
        after = table[:, start:stop]
        row, at, a, b = np.nonzero((before >= 0)[..., None] & (after >= 0)[:, :, None])
        self.may_follow(before[row, at, a].astype(np.int64), after[row, at, b].astype(np.int64))

    def joined_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        out = np.empty(len(piece), bool)
        order = np.argsort(self.sizes[before] + self.sizes[piece])  # short pairs need narrower tables
        for i in range(0, len(piece), STARTS):
            part = order[i : i + STARTS]
            a, b = before[part], piece[part]
            rows, start = np.arange(len(a)), self.sizes[a]
            chars = np.full((len(a), 2 * self.longest), NO_CHARACTER)
            chars[:, : self.longest] = self.letters[a]
            np.put_along_axis(chars, start[:, None] + np.arange(self.longest), self.letters[b], 1)
            sizes = self.merge(self.table(chars[:, : int((start + self.sizes[b]).max())]))
            out[part] = (sizes[rows, start] == self.sizes[b]) & ((start == 0) | (sizes[:, 0] == start))
        return out

    def joined_path(self, table: np.ndarray) -> np.ndarray:
        """As :meth:`viterbi`, for a byte-pair model: the path on which every piece may follow the one before."""
        n, length, sizes = table.shape
        last = np.full((n, length + 1), -1, np.int64)
        back = np.ones((n, length + 1), np.int32)  # a character without a piece stands alone
        for start in range(length):
            if n < STARTS and start % STARTS == 1:
                self.meet(table, start, min(start + STARTS, length))
            row, size = np.nonzero(table[:, start] >= 0)
            piece = table[row, start, size].astype(np.int64)
            fits = self.may_follow(last[row, start], piece)
            row, end = row[fits], start + size[fits]
            back[row, end], last[row, end] = size[fits], piece[fits]
        return self.traced(back)

    def merge(self, table: np.ndarray) -> np.ndarray:
        """As :meth:`viterbi`, by joining the best-scored neighbours of each row until none is a piece.

        This defines a byte-pair model's ids, but its time grows with the square of the length.
        """
        n, length, sizes = table.shape
        out = np.ones((n, length), np.int64)
        live, where = np.arange(n), np.arange(length)
        while len(live):
            size = out[live]
            after = np.minimum(where + size, length - 1)
            both = size + np.where(where + size < length, np.take_along_axis(size, after, 1), sizes)
            found = np.where((size > 0) & (both < sizes), table[live[:, None], where, np.minimum(both, sizes - 1)], -1)
            value = self.scores[found]
            pick = np.argmax(value, 1)
            rows = np.flatnonzero(value[np.arange(len(live)), pick] > -np.inf)
            live, pick = live[rows], pick[rows]
            second = pick + size[rows, pick]
            out[live, pick] = both[rows, pick]
            out[live, second] = 0
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Encode the given words that are not remembered yet."""
        if len(self.words) > REMEMBERED:
            self.words = {w: self.words[w] for w in words if w in self.words}
        by_length = defaultdict(list)
        for w in words:
            if w not in self.words:
                by_length[len(w)].append(w)
        for length, alike in by_length.items():
            step = max(1, CELLS // (length * min(self.longest, length)))
            for i in range(0, len(alike), step):
                part = alike[i : i + step]
                table = self.table(characters([w.replace(" ", SPACE) for w in part]))
                sizes = (self.viterbi if self.model.unigram else self.joined_path)(table)
                row, at = np.nonzero(sizes)
                ids = table[row, at, sizes[row, at]]
                first = np.searchsorted(row, np.arange(len(part) + 1))
                packed = ids.tobytes()
                self.words.update(zip(part, [packed[a:b] for a, b in pairwise((first * ids.itemsize).tolist())]))
                for k in set(row[ids < 0].tolist()):
                    own = slice(first[k], first[k + 1])
                    self.words[part[k]] = self.with_bytes(part[k], ids[own], at[own]).tobytes()

    def with_bytes(self, word: str, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        parts = [[i] if i >= 0 else self.byte_ids[list(word[p].encode("utf-8", "replace"))] for i, p in zip(ids, at)]
        return np.concatenate(parts).astype(np.int32)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        out, group, size = [], [], 0
        for text in [*texts, None]:
            group.append(self.cut(f" {text}") if text else [])
            size += len(text or "")
            if size >= GROUP_CHARS:
                out += self.encode_cut(group)
                group, size = [], 0
        return (out + self.encode_cut(group))[:-1]

    def encode_cut(self, group: list[list[str]]) -> list[np.ndarray]:
        self.learn(set().union(*group))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in group]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, np.asarray(ids, np.int32).tolist())).decode("utf-8", "replace")[1:]


def codec_of(model: PieceModel) -> PieceCodec:
    """This worker's codec for a model, with the words it remembers."""
    if model.name not in _codecs or _codecs[model.name].model != model:
        _codecs[model.name] = PieceCodec(model)
    return _codecs[model.name]


def encode(text: Column | str, model: PieceModel) -> Column:
    """Ids of a text column as an array of ints."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(codec_of(shared.value).encode(texts), dtype=object)

    # Otherwise Spark would encode anew for each expression that uses the ids.
    return F.pandas_udf(encoded, "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Text of a column of ids."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([codec_of(shared.value).decode(r) for r in rows], dtype=object)

    return F.pandas_udf(decoded, "string")(ids)


def with_ids(df: DataFrame, text: str, model: PieceModel) -> DataFrame:
    """Replace a text column by ``ids`` and ``restored``: whether the ids decode to exactly the text.

    Both are done in one pass, and rows leave the task a few at a time, so its memory doesn't grow with the texts of a batch.
    Columns that already have these names are replaced.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    others = [c for c in df.columns if c not in (text, "ids", "restored")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // GROUP_CHARS
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]):
                part = batch.slice(start, stop - start)
                texts = part.column(text).to_pylist()
                ids = codec.encode(texts)
                restored = [codec.decode(i) == (t or "") for i, t in zip(ids, texts)]
                columns = [part.column(c) for c in others] + [pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "restored"])

    kept = df.select(others).schema
    return df.mapInArrow(coded, kept.add("ids", ArrayType(IntegerType())).add("restored", BooleanType()))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, and whether they decode to exactly its text."""
    docs = tables.read_input(spark, data_dir, "documents").select("doc_id", "text")
    return with_ids(docs, "text", read_model()).select("doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", "restored")
