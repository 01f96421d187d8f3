"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most one sequence.  Only the
histogram of piece lengths (as many rows as a sequence has tokens) reaches the driver.
There, lengths are placed longest first, each into the shortest pack that has room,
many equal packs at a time.  The outcome says, for each rank in the order of
lengths, which sequence and offset it gets; pieces look theirs up by rank.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.tables import numbered, stored, unused

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Words whose ids a worker remembers.
MEMO_WORDS = 1_000_000
#: Characters below this one have a lower case of one letter, whatever stands beside them.
PLAIN = "\u0130"
#: Bytes of ids after which a batch of pieces is handed on.
BATCH_BYTES = 8 << 20


class WordTokenizer:
    """Ids of texts as little-endian 32-bit bytes, by a vocabulary that drops white space.

    Such a vocabulary never joins characters across a blank, so a text's ids are
    those of its blank-separated words, and each worker encodes a word once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # the same merges for lower-case words of plain letters, which need no normalising or splitting
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closing[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        memo = self.memo
        try:
            return b"".join(map(memo.__getitem__, words))
        except KeyError:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            stems = {w: _stem(w) for w in set(words) if w not in memo}
            self._learn(list({part for pair in stems.values() for part in pair if part not in memo}))
            for word, (stem, end) in stems.items():
                if word not in memo:
                    memo[word] = memo[stem] + memo[end]
            return b"".join(map(memo.__getitem__, words))

    def _learn(self, new: list[str]) -> None:
        # words of letters alone end with the next id that closes a word, so they are encoded as one text
        letters = [w for w in new if w.isalpha() and max(w) < PLAIN]
        if letters:
            ids = np.array(self.plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            self._keep(letters, ids, np.flatnonzero(self.closing[ids]) + 1)
        rest = [w for w in new if not (w.isalpha() and max(w) < PLAIN)]
        if rest:
            found = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
            of = np.array(found.word_ids, dtype=np.float64)
            self._keep(rest, np.array(found.ids, "<u4"), np.searchsorted(of, np.arange(1, len(rest) + 1)))

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.memo[word] = data[start:end]
            start = end


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from one task to the next."""
    return WordTokenizer(definition)


def _stem(word: str) -> tuple[str, str]:
    """Two parts of a word with the same ids: in lower case, and a full stop or comma after a letter apart.

    Only for characters below PLAIN.
    """
    if not word or max(word) >= PLAIN or "<|" in word:
        return word, ""
    low = word.lower()
    return (low[:-1], low[-1]) if low[-1] in ".," and low[-2:-1].isalpha() else (low, "")


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Documents longer than ``most`` are cut every ``most`` ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, last = _tokenizer(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            key_type = batch.schema.field(0).type
            rows: list[tuple] = []
            size = 0

            def out() -> pa.RecordBatch:
                keys, *rest = zip(*rows, strict=True)
                return pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), *(pa.array(c, t) for c, t in
                     zip(rest, (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True))],
                    names=schema.names)

            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.encode(text.as_py() or "") + last
                for at in range(0, len(ids), 4 * most):
                    piece = ids[at:at + 4 * most]
                    rows.append((key, at // 4, len(piece) // 4, piece, len(ids) // 4))
                    size += len(piece)
                    if size > BATCH_BYTES:
                        yield out()
                        rows.clear()
                        size = 0
            if rows:
                yield out()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def shortest_pack_first(histogram: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go, by rank when sorted by falling length.

    Rows: first rank, first sequence, pieces per sequence, offset of the first, piece length;
    each row holds up to the next row's first rank.
    """
    packs: dict[int, list[tuple[int, int]]] = {}  # tokens used -> (first sequence, how many)
    heap: list[int] = []
    steps, rank, sequences = [], 0, 0

    def put(used: int, first: int, count: int) -> None:
        if count and used < most:
            if used not in packs:
                packs[used] = []
                heapq.heappush(heap, used)
            packs[used].append((first, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if heap and heap[0] + length <= most:
                used = heap[0]
                first, count = packs[used].pop()
                take = min(left, count)
                steps.append((rank, first, 1, used, length))
                if not packs[used]:
                    del packs[used]
                    heapq.heappop(heap)
                put(used, first + take, count - take)
                put(used + length, first, take)
            else:  # no pack has room: the next ones are filled with this length
                per = most // length
                take = left
                steps.append((rank, sequences, per, 0, length))
                full, rest = divmod(take, per)
                put(per * length, sequences, full)
                put(rest * length, sequences + full, 1 if rest else 0)
                sequences += full + (rest > 0)
            rank += take
            left -= take
    return np.array(steps, dtype=np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, keys: list[str], length_col: str = "length",
           most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where in which sequence each lies.

    Every piece must be 1 to ``most`` long.  ``keys`` settle the order of equally long ones.
    Columns called sequence_id or offset are replaced; an empty table gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row, falling, rank = (unused(pieces, n) for n in ("row", "falling", "rank"))
    pieces = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    # only lengths and keys are sorted; the ids join them again at the end
    slim = pieces.select(row, *dict.fromkeys([length_col, *keys]), (-F.col(length_col)).alias(falling))
    table = numbered(slim, [falling, *keys], rank)
    sizes = table.groupBy(length_col).count().collect()  # at most one row per length
    steps = shortest_pack_first({r[0]: r[1] for r in sizes}, most)

    @F.pandas_udf("sequence_id long, offset long")
    def where(ranks: pd.Series) -> pd.DataFrame:
        r = ranks.to_numpy()
        first, sequence, per, offset, length = steps[np.searchsorted(steps[:, 0], r, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (r - first) // per,
                             "offset": offset + (r - first) % per * length})

    places = table.select(row, where(rank).alias("place")).select(row, "place.sequence_id", "place.offset")
    return pieces.join(places, row).drop(row)
