"""Removal of every passage that occurs elsewhere, however it is embedded.

A byte goes if some string of LENGTH bytes that covers it also starts at another place.
Positions are dealt into buckets by the GRAM bytes that follow.  Bucket names are hashes, so that tasks
agree on them without sorting all positions of the corpus together.

Only few positions leave a task.  Neighbouring strings of LENGTH bytes are represented by the smallest
GRAM-byte bucket within them, a choice that depends on their content alone.  Strings
whose representative occurs once are unique.  Where a whole run of neighbours recurs, all of
it is repeated.  The rest, the edges of repeated passages, is refined down to single strings as in
bucket-pointer refinement of suffix arrays: buckets with more than one position are sorted by the
bucket at a later offset, and each round reuses the buckets of the round before.

Passages can also be measured in words.  The same steps then run over one number per word in place of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored, text_key, unused, whole_groups

LENGTH = 400
#: Bytes of the first buckets, and of those that represent their neighbourhood; powers of two.
FIRST = 8
GRAM = 64
#: Different runs with one representative that are refined in one task; more are counted by Spark.
CROWD = 2_000


@dataclass(frozen=True)
class Measure:
    """What passages are counted in: items of ``width`` bytes.

    ``length`` items make a passage, and ``gram`` items (a power of two) a bucket that represents its neighbourhood.
    """

    length: int
    gram: int
    width: int = 1

    def items(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.uint8 if self.width == 1 else np.uint64)


BYTES = Measure(LENGTH, GRAM)
WORDS = Measure(50, 8, width=8)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _named(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = _named(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, by the bucket at their start and the one ``offset`` later."""
    return _named(buckets[:max(0, len(buckets) - offset)] * _ODD + buckets[offset:])


def buckets(data: np.ndarray, length: int, known: tuple[np.ndarray, int] | None = None) -> np.ndarray:
    """The bucket of the ``length`` bytes from each position on; ``known`` buckets are refined further."""
    if known is None and data.dtype != np.uint8:
        known = _named(data), 1
    if known is None:
        found, size = data.astype(np.uint64), 1
        while size < FIRST:
            found, size = found[:max(0, len(found) - size)] | found[size:] << np.uint64(8 * size), 2 * size
        known = _named(found), FIRST
    found, size = known
    while size < length:
        step = min(size, length - size)
        found, size = _refined(found, step), size + step
    return found


def _window(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The least (or greatest) of every ``size`` neighbours."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values, have = best(values[:len(values) - step], values[step:]), have + step
    return values


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; ASCII white space parts them."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]))
    return edges[::2], edges[1::2]


def word_names(text: bytes) -> bytes:
    """A 64-bit hash for every word, one after the other."""
    start, end = word_places(text)
    if not len(start):
        return b""
    first = np.cumsum(end - start) - (end - start)
    nth = np.arange(first[-1] + end[-1] - start[-1]) - np.repeat(first, end - start)
    power = np.cumprod(np.full(nth.max() + 1, _ODD))
    letters = np.frombuffer(text, np.uint8)[np.repeat(start, end - start) + nth]
    return np.add.reduceat(_LETTERS[letters] * power[nth], first).tobytes()


def runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings with one representative: first start, count, representative, content, and
    whether the representative may occur more than once among them."""
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    grams, width = buckets(data, gram), length - gram + 1
    strings = buckets(data, length, (grams, gram))
    least = _window(grams, width, np.minimum)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    size = np.diff(np.r_[start, len(least)])
    if size.max() > width:  # periodic text: the two ends of a run must cover it
        parts = -(-size // width)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = np.repeat(start, parts) + nth * width, np.repeat(start + size, parts)
        size = np.minimum(end - start, width)
    name = least[start]
    content = _named(_refined_pair(strings[start], strings[start + size - 1]) + size.astype(np.uint64))
    padded = np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]
    chosen = np.sort(grams[_window(padded, width, np.maximum) == grams])
    again = np.isin(name, chosen[1:][chosen[1:] == chosen[:-1]])
    return start, size, name.view(np.int64), content.view(np.int64), again


def _refined_pair(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return _named(first * _ODD + last)


RUN = "a long, b long, start long, size long, gram long, content long, again boolean"


def _text_runs(batches: Iterator[pa.RecordBatch], by: Measure) -> Iterator[pa.RecordBatch]:
    names = ["a", "b", "start", "size", "gram", "content", "again"]
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        found, held = [], 0
        for i, text in enumerate(batch.column(2)):
            data = text.as_py() if by.width == 1 else word_names(text.as_py())
            own = runs(by.items(data), by.length, by.gram)
            found.append((np.full(len(own[0]), a[i]), np.full(len(own[0]), b[i]), *own))
            held += len(own[0])
            if held > 100_000 or i == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)
                found, held = [], 0


def recurring(grams: np.ndarray, at: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Which of the strings of ``length`` items that start ``at`` some positions start at another of them too.

    ``grams`` names the bucket of the ``gram`` items from each position on.
    """
    bucket = np.unique(grams, return_inverse=True)[1]
    while gram < length:
        step = min(gram, length - gram)
        open_ = np.flatnonzero(np.bincount(bucket)[bucket[:len(bucket) - step]] > 1)  # others are settled
        parts = np.unique(bucket[open_] * len(bucket) + bucket[open_ + step], return_inverse=True)[1]
        bucket, before = bucket.copy(), bucket.max() + 1
        bucket[open_] = before + parts
        gram += step
    return np.bincount(bucket[at])[bucket[at]] > 1


def _strings(group: pa.Table, by: Measure) -> tuple[np.ndarray, ...]:
    """The runs' bytes, and for every string in them its row, its number in the run, and where it starts."""
    data = by.items(b"".join(group["bytes"].to_pylist()))
    size = group["size"].to_numpy()
    at = np.cumsum(size + by.length - 1) - (size + by.length - 1)
    row = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return data, row, nth, at[row] + nth


def _few_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All runs of some representatives at a time: CROWD at most, as all their strings are expanded."""
    for table in whole_groups(batches, "gram", CROWD):
        gram = table["gram"].to_numpy()
        ends, start = np.r_[np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram)], 0
        while start < len(gram):
            end = int(ends[max(np.searchsorted(ends, start + CROWD, side="right") - 1, np.searchsorted(ends, start, side="right"))])
            yield table.slice(start, end - start)
            start = end


def _repeated_in_groups(batches: Iterator[pa.RecordBatch], by: Measure) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings, where all runs with one representative are at hand."""
    for group in _few_runs(batches):
        data, row, nth, at = _strings(group, by)
        twice = recurring(buckets(data, by.gram), at, by.length, by.gram)
        joins = np.r_[False, twice[:-1] & (row[1:] == row[:-1])] & twice
        first = np.flatnonzero(twice & ~joins)
        last = np.flatnonzero(twice & ~np.r_[joins[1:], False])
        start = group["start"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(group[c].to_numpy()[row[first]]) for c in ("a", "b")]
            + [pa.array(start[row[first]] + nth[first]), pa.array(start[row[last]] + nth[last] + by.length)],
            names=["a", "b", "start", "end"])


def _single_strings(batches: Iterator[pa.RecordBatch], by: Measure) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            group = pa.Table.from_batches([batch.slice(at, 1_000)])
            data, row, nth, start = _strings(group, by)
            bucket = _refined_pair(buckets(data, by.length)[start], group["gram"].to_numpy().view(np.uint64)[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[c].to_numpy()[row]) for c in ("a", "b")]
                + [pa.array(group["start"].to_numpy()[row] + nth), pa.array(bucket.view(np.int64))],
                names=["a", "b", "start", "bucket"])


def repeated_spans(docs: DataFrame, text_col: str, crowd: int = CROWD, by: Measure = BYTES) -> DataFrame:
    """Spans ``start`` .. ``end`` (bytes, or words if measured ``by`` them) of repeated strings per distinct text ``a``, ``b`` (its hash).

    Spans of one text may overlap.  Copies of a text are read each but then count as one row with their number.
    """
    key = text_key(F.col(text_col))
    least = by.length if by.width == 1 else 2 * by.length - 1  # words have a letter and a blank between them
    texts = docs.where(F.octet_length(text_col) >= least).select(
        key["a"].alias("a"), key["b"].alias("b"), F.col(text_col).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(partial(_text_runs, by=by), RUN).groupBy("a", "b", "start", "size", "gram", "content", "again")
                   .agg(F.count(F.lit(1)).alias("copies")), "runs")
    common = (found.groupBy("gram").agg(F.sum("copies").alias("n"), F.max("again").alias("again"))
              .where("n > 1 OR again").select("gram"))
    found = stored(found.join(common, "gram", "left_semi"), "common-runs")
    # one run of each content stands for all; alone: it has no equal
    kinds = found.groupBy("gram", "content").agg(
        F.min(F.struct("a", "b", "start", "size")).alias("one"), F.sum("copies").alias("n"), F.max("again").alias("again"))
    kinds = stored(kinds, "run-kinds")
    whole = found.join(kinds.where("n > 1").select("gram", "content"), ["gram", "content"], "left_semi").select(
        "a", "b", "start", (F.col("start") + F.col("size") + by.length - 1).alias("end"))
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.max("again").alias("again"),
                                      F.min("n").alias("least")).where("least = 1 AND (kinds > 1 OR again)")
    edges = (kinds.join(mixed.select("gram", "kinds"), "gram").select("one.*", "gram", "kinds")
             .groupBy("a", "b").agg(F.collect_list(F.struct("start", "size", "gram", "kinds")).alias("edges")))
    # back to the texts for the bytes of those runs, from one copy of each text
    read = texts.join(edges, ["a", "b"]).groupBy("a", "b").agg(F.first("text").alias("text"), F.first("edges").alias("edges"))
    if by.width > 1:
        read = read.withColumn("text", F.pandas_udf(lambda t: t.map(word_names), "binary")(F.col("text")))
    part = f"substring(text, int({by.width} * edge.start + 1), int({by.width} * (edge.size + {by.length - 1})))"
    read = (read.select("a", "b", "text", F.explode("edges").alias("edge"))
            .select("a", "b", "edge.*", F.expr(part).alias("bytes")))
    read = stored(read, "run-bytes")
    some = (read.where(F.col("kinds") <= crowd).drop("kinds").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(partial(_repeated_in_groups, by=by), "a long, b long, start long, end long"))
    single = read.where(F.col("kinds") > crowd).mapInArrow(partial(_single_strings, by=by), "a long, b long, start long, bucket long")
    twice = single.groupBy("bucket").count().where("count > 1")
    many = single.join(twice, "bucket", "left_semi").select("a", "b", "start", (F.col("start") + by.length).alias("end"))
    return whole.union(some).union(many)


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """``text`` without the given spans, and the maximal runs of removed bytes."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    removed = list(zip(starts[new].tolist(), ends[np.r_[new[1:], True]].tolist(), strict=True))
    edges = [0, *(x for span in removed for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), removed


def _in_bytes(text: bytes, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in bytes, where those marked ``words`` count words."""
    words = words.astype(bool)
    if words.any():
        first, last = word_places(text)
        start, end = start.copy(), end.copy()
        start[words], end[words] = first[start[words]], last[end[words] - 1]
    return start, end


def without_repeats(docs: DataFrame, text_col: str = "text", crowd: int = CROWD,
                    measures: tuple[Measure, ...] = (BYTES,)) -> DataFrame:
    """``docs`` with ``kept`` (the bytes of ``text_col`` that stay) and ``removed`` (array of start, end).

    Every occurrence of a repeated passage goes, the first one included; what counts is the input, not what is
    left.  A passage goes if it is long enough by any of the ``measures``.  Null texts are empty.  Every row and column stays; input columns called kept or removed are replaced.
    """
    docs = docs.drop("kept", "removed")
    same, spans, found = (unused(docs, n) for n in ("same", "spans", "found"))
    repeated = reduce(DataFrame.union, [
        repeated_spans(docs, text_col, crowd, by).withColumn("words", F.lit(by.width > 1)) for by in measures])
    by_text = (repeated.groupBy(F.struct("a", "b").alias(same))
               .agg(F.collect_list(F.struct("start", "end", "words")).alias(spans)))

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series, words: pd.Series) -> pd.DataFrame:
        out = [(None, None) if t is None else cut(t, *_in_bytes(t, a, b, w))
               for t, a, b, w in zip(texts, starts, ends, words, strict=True)]
        return pd.DataFrame({"kept": [o[0] for o in out],
                             "removed": [o[1] and [{"start": a, "end": b} for a, b in o[1]] for o in out]})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    touched = F.when(F.col(spans).isNotNull(), text)
    return (docs.withColumn(same, text_key(F.col(text_col))).join(by_text, same, "left")
            .withColumn(found, remove(touched, *(F.col(spans)[c] for c in ("start", "end", "words"))))
            .select(*docs.columns, F.coalesce(F.col(found)["kept"], text).alias("kept"),
                    F.coalesce(F.col(found)["removed"], F.array().cast("array<struct<start:long,end:long>>")).alias("removed")))
