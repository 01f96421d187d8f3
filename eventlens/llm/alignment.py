"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers' tokens of a text are rows of a sparse matrix whose columns are the text's bytes.
The product of one with the other's transpose links the tokens that overlap, with the number of
bytes they share.  Offsets where a token of each ends cut the text into groups, the smallest
stretches that both tokenizers spell out with whole tokens; products of the group matrices
link all tokens of a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.tables import stored

#: Characters of texts that are aligned in one go.
BATCH_CHARS = 250_000
SPACE = "▁"
#: How a byte-level vocabulary cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Rows:
    """A sparse matrix in compressed rows: row r has ``values`` in ``columns``, from starts[r] up to starts[r + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, ends: np.ndarray, width: int) -> Rows:
        """Row r has a one in every column from the end of row r - 1 up to its own."""
        return cls(np.r_[0, ends], np.arange(width, dtype=np.int32), np.ones(width, np.int32), width)

    def row_of(self) -> np.ndarray:
        """The row of every stored value."""
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))]
        return Rows(starts, self.row_of()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The product, row by row: a row adds up the rows of ``other`` that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        before = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - before, sizes)
        place = np.repeat(self.row_of(), sizes) * np.int64(other.width) + other.columns[at]
        values = np.repeat(self.values, sizes) * other.values[at]
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
        row, column = np.divmod(place[first], other.width)
        starts = np.searchsorted(row, np.arange(len(self.starts)))
        return Rows(starts, column, np.add.reduceat(values, first) if len(first) else values, other.width)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Rows:
    """Bytes shared by each token of A (row) and of B (column), which end at the given offsets of one text."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    return Rows.of_runs(a_ends, size).times(Rows.of_runs(b_ends, size).transposed())


def groups(links: Rows, closing: np.ndarray) -> tuple[Rows, Rows]:
    """The tokens of A and of B in each group, as two matrices of ones; ``closing`` marks the links that end together."""
    return (Rows.of_runs(links.row_of()[closing] + 1, len(links.starts) - 1),
            Rows.of_runs(links.columns[closing] + 1, links.width))


def shared_groups(a_groups: Rows, b_groups: Rows) -> Rows:
    """Ones for each token of A (row) and of B (column) in the same group."""
    return a_groups.transposed().times(b_groups)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary file (JSON) whose ids are in merging order; special tokens are plain text."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        read, letters = json.loads(definition), _byte_letters()
        special = {t["id"] for t in read["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in read["model"]["vocab"].items() if i not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"]]
        made = [read["model"]["vocab"]["".join(m)] for m in merges]
        if made != sorted(made) or read.get("normalizer"):
            raise ValueError("the vocabulary's ids are not in merging order, or it changes texts")
        self.encoding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model file; it puts a space before each text by itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = read = SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(read.id_to_piece(i)[3:5], 16)]) if read.is_byte(i)
                      else read.id_to_piece(i).replace(SPACE, " ").encode() for i in range(read.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([text[1:] for text in texts], num_threads=1)


class Aligner:
    """Aligns texts with two tokenizers, many at a time."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.sides = (a, b)
        self.sizes = [np.array([len(t) for t in side.bytes]) for side in self.sides]
        #: Every id of A, then of B, as text with the mark after it: first within a group, then at its end.
        self.marked = [f"{i}{mark}" for side, end in zip(self.sides, "|;") for mark in ("," + end)
                       for i in range(len(side.bytes))]

    def _spelled(self, a: np.ndarray, b: np.ndarray, a_groups: Rows, b_groups: Rows) -> list[str]:
        """The ids of each group, those of A before those of B, with the marks between them."""
        out = np.empty(len(a) + len(b), np.int64)
        a_size, b_size = (len(side.bytes) for side in self.sides)
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[a_groups.starts[1:] - 1] = b_last[b_groups.starts[1:] - 1] = True
        out[np.arange(len(a)) + b_groups.starts[a_groups.row_of()]] = a + a_size * a_last
        out[np.arange(len(b)) + a_groups.starts[b_groups.row_of() + 1]] = b + 2 * a_size + b_size * b_last
        return list(map(self.marked.__getitem__, out.tolist()))

    def align(self, texts: list[str | None]) -> list[tuple[list[int], list[int], str, np.ndarray]]:
        """Per text: ids of A and B, the spelled-out groups, and its links, one row for each of LINKS."""
        spaced = [" " + t if t else "" for t in texts]
        ids = [side.encode(spaced) for side in self.sides]
        for i, text in enumerate(spaced):
            whole = text.encode()
            if any(b"".join(map(side.bytes.__getitem__, own[i])) != whole for side, own in zip(self.sides, ids)):
                ids[0][i], ids[1][i] = [], []  # a vocabulary cannot spell this text out
        flat = [np.array(list(chain.from_iterable(side)), np.int64) for side in ids]
        ends = [np.cumsum(size[tokens]) for size, tokens in zip(self.sizes, flat)]
        links = overlaps(*ends)
        row, column = links.row_of(), links.columns
        closing = ends[0][row] == ends[1][column]
        a_groups, b_groups = groups(links, closing)
        spelled = self._spelled(*flat, a_groups, b_groups)
        # tokens never reach from one text into the next, so each text has rows and groups of its own
        a_from, b_from = (np.cumsum([0, *map(len, side)]) for side in ids)
        link_from = np.searchsorted(row, a_from)
        spelled_from = a_from + b_from
        text_of = np.repeat(np.arange(len(texts)), np.diff(link_from))
        table = np.stack([row - a_from[text_of], column - b_from[text_of], flat[0][row] << 32 | flat[1][column],
                          links.values, closing])
        return [(ids[0][i], ids[1][i], "".join(spelled[spelled_from[i]:spelled_from[i + 1]])[:-1],
                 table[:, link_from[i]:link_from[i + 1]]) for i in range(len(texts))]


#: What can be told of a text's links: places in A and in B, their ids (A's in the upper 32 bits), the
#: bytes they share, and whether both end together (1) or not (0).
LINKS = {"a": T.IntegerType(), "b": T.IntegerType(), "pair": T.LongType(), "bytes": T.IntegerType(), "closing": T.IntegerType()}


def aligned(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text",
            links: tuple[str, ...] = tuple(LINKS), closing_only: bool = False) -> DataFrame:
    """``id_col`` and how the tokens of two vocabularies meet in each text, one row per input row.

    ``a_file`` is a byte-level BPE vocabulary, ``b_file`` a SentencePiece model; both read the text with a space
    before it.  ``a_ids`` and ``b_ids`` are the tokens, ``groups`` the ids of each group, written
    ``a1,a2|b1;a3|b2,b3``, and ``links`` the tokens that overlap, or with ``closing_only`` those that also end
    together: one array for each name in ``links``, which are keys of LINKS.
    Texts that are null or empty, or that a vocabulary cannot spell out byte by byte, have no tokens.
    Repeated rows are aligned each; other columns are not read.
    """
    with open(a_file, encoding="utf-8") as f:
        a_definition = f.read()
    with open(b_file, "rb") as f:
        b_definition = f.read()
    ids = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("a_ids", ids),
                           T.StructField("b_ids", ids), T.StructField("groups", T.StringType()),
                           T.StructField("links", T.StructType([T.StructField(n, T.ArrayType(LINKS[n])) for n in links]))])
    wanted = [(list(LINKS).index(n), n, pa.int64() if n == "pair" else pa.int32()) for n in links]

    def out(keys: pa.Array, found: list) -> pa.RecordBatch:
        a_ids, b_ids, spelled, tables = zip(*found)
        if closing_only:
            tables = [own[:, own[-1] == 1] for own in tables]
        ends, flat = pa.array(np.cumsum([0, *(own.shape[1] for own in tables)]), pa.int32()), np.concatenate(tables, axis=1)
        links = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(flat[at], kind)) for at, _, kind in wanted], names=[n for _, n, _ in wanted])
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(a_ids, pa.list_(pa.int32())), pa.array(b_ids, pa.list_(pa.int32())),
             pa.array(spelled, pa.string()), links], names=schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(a_definition), PieceTokenizer(b_definition))
        for batch in batches:
            start, size, texts = 0, 0, []
            for n, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > BATCH_CHARS or n == batch.num_rows:
                    yield out(batch.column(0).slice(start, n - start), aligner.align(texts))
                    start, size, texts = n, 0, []

    return docs.select(id_col, text_col).mapInArrow(align, schema)


def rated(found: DataFrame, row_col: str, pairs_col: str) -> DataFrame:
    """``row_col``, ``n_best`` and ``count_sum`` of every row with links, judged by how often ids are linked.

    ``pairs_col`` holds the ids of tokens that end together, as in LINKS.  A pair's count is the number of
    links that hold it in all rows; a link is among the best if no other partner of its B id has a higher count.
    """
    pairs = found.select(row_col, F.explode(pairs_col).alias("pair"))
    counts = stored(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    counts = counts.withColumn("b_id", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    best = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    counts = counts.join(best, "b_id").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    # of two tokens that end together one ends with the other's bytes, so there are at most
    # as many pairs as the tokens of both vocabularies have bytes
    return (pairs.join(F.broadcast(counts), "pair").groupBy(row_col)
            .agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")))
