"""SentencePiece encoding and decoding with bounded memory, for vocabularies of merges.

A model of merges gives every prefix of a text exactly one valid encoding: its last
piece is the one that the merges would not join, nor re-cut, with the piece before
it.  So a Viterbi table over text positions needs only one backpointer each, and only the
last few positions, as many as the longest piece has characters, can still be reached.
As soon as the paths from all of them run through one boundary, the ids before it are
final and leave the window.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Words and pairs of pieces that a worker remembers.
MEMO_WORDS = 800_000
MEMO_PAIRS = 400_000
#: Characters of texts that are encoded together.
BATCH_CHARS = 2_000_000
#: Characters of a long unbroken word that are read at once.
BLOCK_CHARS = 256


class PieceModel:
    """Pieces and scores of a SentencePiece model file, with an encoder and a decoder of its own."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        size = read.get_piece_size()
        plain = [i for i in range(size) if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i))]
        self.ids = {read.id_to_piece(i): i for i in plain}
        self.scores = {read.id_to_piece(i): read.get_score(i) for i in plain}
        self.bytes = [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        #: Every ending of a piece: whether it is a piece itself.
        self.ends = {p[i:]: p[i:] in self.ids for p in self.ids for i in range(len(p))}
        self.text = [b""] * size
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        # no piece reaches from a word over the next space, nor over a character that no piece has
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are joined until none form a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        if len(self.pairs) > MEMO_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def _extend(self, window: str, last: list[str | None]) -> None:
        """Fill in ``last`` up to the end of ``window``; last[i] is the piece that ends at window[:i]."""
        ends, pairs = self.ends, self.pairs
        for end in range(len(last), len(window) + 1):
            found = None
            for start in range(end - 1, -1, -1):
                piece = window[start:end]
                whole = ends.get(piece)
                if whole is None and start < end - 1:
                    break  # no piece ends like this, so none that is longer does
                before = last[start]
                if before is None or whole is False and start < end - 1:
                    continue
                if not before:
                    found = piece
                    break
                apart = pairs.get((before, piece))
                if self._stay_apart(before, piece) if apart is None else apart:
                    found = piece
                    break
            last.append(found)  # None: no valid encoding has a boundary here

    def stream(self, blocks: Iterable[str]) -> Iterator[str]:
        """Pieces of a text of any length, while its blocks are read; only a short window is held."""
        window, last = "", [""]
        for block in blocks:
            window += block
            self._extend(window, last)
            if len(window) >= 4 * self.longest:
                done = self._common(last, len(window))
                yield from self._path(last, done)
                window, last = window[done:], last[done:]
        yield from self._path(last, len(window))

    def _common(self, last: list[str | None], end: int) -> int:
        """The last boundary that the paths from all positions still in reach run through."""
        heads = {i for i in range(end - self.longest + 1, end + 1) if last[i] is not None}
        while len(heads) > 1:
            far = max(heads)
            heads.remove(far)
            heads.add(far - len(last[far]))
        return heads.pop()

    @staticmethod
    def _path(last: list[str | None], end: int) -> list[str]:
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _ids(self, pieces: Iterable[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def _remember(self, chunks: Iterable[str]) -> None:
        """Encode new words.  In sorted order, each keeps the table of the beginning it shares with the last."""
        before, last = "", [""]
        for chunk in sorted(chunks):
            if len(chunk) >= 4 * self.longest:
                self.words[chunk] = self._ids(self.stream(
                    chunk[i:i + BLOCK_CHARS] for i in range(0, len(chunk), BLOCK_CHARS)))
                continue
            same = 0
            for a, b in zip(before, chunk):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            self._extend(chunk, last)
            self.words[chunk] = self._ids(self._path(last, len(chunk)))
            before = chunk

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; characters without a piece become byte pieces."""
        cut = [self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*cut)
        new = words.difference(self.words)
        if len(self.words) + len(new) > MEMO_WORDS:
            self.words.clear()
            new = words
        self._remember(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, chunks)), dtype="<i4") for chunks in cut]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; undoes ``encode`` for every text without the character U+2581."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) of every row, as the SentencePiece library gives them.

    A null text has null ids, an empty one none.  Other columns are not read.
    """
    with open(model_file, "rb") as f:
        definition = f.read()
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(definition)
        for batch in batches:
            start, size, texts = 0, 0, []
            for n, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > BATCH_CHARS or n == batch.num_rows:
                    found = [None if t is None else ids for t, ids in zip(texts, model.encode_all(texts))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, n - start), pa.array(found, pa.list_(pa.int32()))],
                        names=schema.names)
                    start, size, texts = n, 0, []

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of a column of ids; null ids give a null text."""
    with open(model_file, "rb") as f:
        definition = f.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(definition)
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else model.decode(ids.tolist()))

    return decode(ids)
