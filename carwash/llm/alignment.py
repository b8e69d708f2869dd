"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Each token is known by the byte at which it ends. The shorter list of ends is searched in the longer
one by galloping: from the last place found, steps double until they pass the wanted end, and a binary
search finishes within the last step. Ends found in both lists cut the tokens into groups that cover the same
bytes; the difference of successive places gives the range of tokens that overlap a token. Overlaps are counted
over the whole corpus, so that a text can be judged by how usual its pairs of tokens are.

Both tokenizers start a token at a space after a non-space, so a text is a sequence of words, each with the space
before it. Texts are handled in blocks of at least ``BLOCK_CHARS`` characters (or what a partition holds). A block
aligns each different word once and keeps, for each text, only the numbers of its words. Spark adds up the pairs'
counts over all blocks and gives each block those of its own pairs, so no task sees the whole table of pairs.

Odd input: null and empty texts, and texts whose tokens don't give back the text after a space (such as texts
with the sign U+2581, or invalid UTF-8), have no tokens and count as nothing. Repeated rows are rows of their own. Extra columns are
ignored. Texts of any length are processed whole. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from carwash.llm.common import checkpoint
from carwash.sources import tables

BLOCK_CHARS = 16_000_000
WORDS_AT_ONCE = 20_000
BYTE_PIECE = 6
SPACE = "▁"


def gallop(short: Sequence[int], long: Sequence[int]) -> list[int]:
    """For each of the rising numbers in ``short``, the first place in ``long`` whose number isn't smaller."""
    places, at, n = [], 0, len(long)
    for x in short:
        step = 1
        low = at
        while at < n and long[at] < x:
            low = at + 1
            at += step
            step *= 2
        at = bisect_left(long, x, low, min(at, n))
        places.append(at)
    return places


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two tokenizations of the same bytes, given the ends of their tokens.

    The first two arrays hold the numbers of tokens of ``a`` and ``b`` before each common end, the other two the
    numbers of the tokens in each overlapping pair.
    """
    if len(a) > len(b):
        to_b, to_a, in_b, in_a = align(b, a)
        return to_a, to_b, in_a, in_b
    places = np.array(gallop(a.tolist(), b.tolist()), np.int64)
    common = b[places] == a
    first = np.concatenate([[0], places + common])[:-1]
    n = places - first + 1
    in_b = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    return np.flatnonzero(common) + 1, places[common] + 1, np.repeat(np.arange(len(a)), n), in_b


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, which writes unprintable bytes as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        if all(c in byte_of for c in token):
            tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of each piece, whose sign U+2581 stands for a space."""
    parsed = sentencepiece_model_pb2.ModelProto()
    parsed.ParseFromString(model)
    return [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE_PIECE else p.piece.replace(SPACE, " ").encode() for p in parsed.pieces]


class WordAligner:
    """Aligns words, each with the space before it."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(model)
        self.written = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]

    def words(self, words: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """For each word its numbers of tokens of a and b, of groups and of overlaps, and its written groups; then the id pairs of all overlaps.

        Where tokens don't give back the word, all of it is 0 or empty.
        """
        ids_a, ids_b = [], []
        for word, x, b in zip(words, self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False), self.b.encode(words, num_threads=1)):
            a, whole = x.ids, b" " + word.encode()
            sound = b"".join([self.bytes_a[t] for t in a]) == whole == b"".join([self.bytes_b[t] for t in b])
            ids_a.append(a if sound else [])
            ids_b.append(b if sound else [])
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        # Words end at common ends, so all are aligned as one text.
        to_a, to_b, in_a, in_b = align(*(np.cumsum(np.array([len(t) for t in known])[ids]) for known, ids in ((self.bytes_a, a), (self.bytes_b, b))))
        sizes = np.array([[len(x) for x in ids] for ids in (ids_a, ids_b)], np.int64).T
        last = np.cumsum(sizes[:, 0])
        groups, links = np.searchsorted(to_a, last, side="right"), np.searchsorted(in_a, last)
        tokens_a, tokens_b = ([self.written[i] for i in ids.tolist()] for ids in (a, b))
        bounds = zip([0, *to_a.tolist()], to_a.tolist(), [0, *to_b.tolist()], to_b.tolist())
        written = [",".join(tokens_a[i:j]) + "|" + ",".join(tokens_b[k:m]) for i, j, k, m in bounds]
        of_word = [";".join(written[i:j]).encode() for i, j in pairwise([0, *groups.tolist()])]
        return np.column_stack([sizes, np.diff(groups, prepend=0), np.diff(links, prepend=0)]), of_word, a[in_a] << 32 | b[in_b]


def split_words(text: str) -> list[str]:
    """The text cut at every space after a non-space, but for a last one; those spaces are left out."""
    words = text.split(" ")
    if any(not w or w[-1].isspace() for w in set(words)):
        return re.split(r"(?<=\S) (?!\Z)", text)
    return words


def _longs(values) -> bytes:
    return np.ascontiguousarray(values, "<i8").tobytes()


def _aligned_block(block: int, rows: list[tuple], aligner: WordAligner) -> Iterator[tuple]:
    """One row per text with the numbers of its words, then one with the block's words and pairs."""
    number: dict[str, int] = {}
    texts = []
    for _, raw in rows:
        try:
            words = split_words(raw.decode()) if raw else []
        except UnicodeDecodeError:
            words = []
        texts.append(np.array([number.setdefault(w, len(number)) for w in words], "<u4"))
    different = list(number)
    parts = [aligner.words(different[i : i + WORDS_AT_ONCE]) for i in range(0, len(different) or 1, WORDS_AT_ONCE)]
    sizes, pairs = (np.concatenate([part[i] for part in parts]) for i in (0, 2))
    written = list(chain.from_iterable(part[1] for part in parts))
    uses = np.zeros(len(number), np.int64)
    for (key, _), words in zip(rows, texts):
        size = sizes[words]
        if not len(words) or not size[:, 0].all():
            yield block, key, 0, 0, 0, 0, "", b"", None, None, None, None
            continue
        uses += np.bincount(words, minlength=len(uses))
        digest = hashlib.sha256(b";".join([written[i] for i in words.tolist()])).hexdigest()
        yield block, key, *size.sum(0).tolist(), digest, words.tobytes(), None, None, None, None
    known, where = np.unique(pairs, return_inverse=True)
    count = np.zeros(len(known), np.int64)
    np.add.at(count, where, np.repeat(uses, sizes[:, 3]))
    yield block, None, *[None] * 6, known.tolist(), count.tolist(), _longs(where), _longs(np.cumsum(sizes[:, 3]))


def align_texts(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every text under a byte-level tokenizer ``a`` (a tokenizers file) and a SentencePiece model ``b``.

    Returns ``(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``: numbers of tokens, groups
    and overlapping pairs of tokens; how many of those pairs are the most frequent of their ``b`` token in the corpus; the sum of the pairs'
    counts in the corpus; and the hash of the groups, written as ``a1,a2|b1;a3|b2``.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("raw"))
    kinds = StructType().add("block", "long").add(source.schema["key"])
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        kinds = kinds.add(name, "long")
    kinds = kinds.add("groups_sha256", "string").add("words", "binary")
    block_columns = StructType.fromDDL("pairs array<bigint>, uses array<bigint>, links binary, ends binary")
    found = StructType([*kinds, *block_columns])
    arrow = to_arrow_schema(found)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = WordAligner(definition, model), TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((row[0], row[1].as_py()))
                size += len(rows[-1][1] or b"")
                if size >= BLOCK_CHARS:
                    yield _batch(_aligned_block(block, rows, aligner), arrow)
                    rows, size, block = [], 0, block + 1
        if rows:
            yield _batch(_aligned_block(block, rows, aligner), arrow)

    texts = checkpoint(source.mapInArrow(aligned, found))
    used = texts.where(F.col("pairs").isNotNull()).select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("at", "x")).select("block", "at", "x.*")
    counts = used.groupBy("pairs").agg(F.sum("uses").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))))
    answers = used.join(counts.select("pairs", "n", (F.col("n") == most).alias("best")), "pairs").select(F.col("block").alias("of"), "at", "n", "best")
    kinds = StructType([*kinds.fields[1:7]]).add("n_best", "long").add("count_sum", "long")
    arrow_out = to_arrow_schema(kinds)

    def judged(texts: pa.Table, answers: pa.Table) -> pa.Table:
        is_text = [x is None for x in texts["links"].to_pylist()]
        own, (held,) = texts.filter(pa.array(is_text)), texts.filter(pa.array([not x for x in is_text])).to_pylist()
        links, ends = np.frombuffer(held["links"], "<i8"), np.frombuffer(held["ends"], "<i8")
        order = np.argsort(answers["at"].to_numpy())
        sums = []
        for name in ("best", "n"):
            each = answers[name].cast(pa.int64()).to_numpy()[order][links]
            upto = np.concatenate([[0], np.cumsum(each)])
            of_word = np.diff(upto[ends], prepend=0)
            sums.append([int(of_word[np.frombuffer(w, "<u4")].sum()) for w in own["words"].to_pylist()])
        columns = [own[name] for name in arrow_out.names[:6]] + [pa.array(x, pa.int64()) for x in sums]
        return pa.Table.from_arrays(columns, schema=arrow_out)

    result = texts.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(judged, kinds)
    return result.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _batch(rows: Iterator[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of the two tokenizers' files (``folder`` defaults to TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer align on every document."""
    return align_texts(tables.read_input(spark, data_dir, "documents"), *tokenizer_files())
