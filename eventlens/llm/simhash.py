"""Near-duplicate documents by SimHash, compared in bit-sliced blocks.

A fingerprint holds one bit for each bit position of its shingles' hashes: the majority
value.  Distinct fingerprints are linked when at most ``radius`` of their 64 bits
differ.  Such a pair agrees on at least two of five bit fields, so ten tables
keyed by two fields each bring every pair together.  Within a bucket the fingerprints are
stored as 64 vertical bit planes; one machine word then holds one bit of 64
fingerprints, and carry-save counters add up 64 distances at a time.  Words in
which every distance has passed the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.tables import by_cell, meeting_cells, smallest_labels, stored, whole_groups

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Widths of the bit fields; a pair within the radius differs in at most three of them.
FIELDS = (13, 13, 13, 13, 12)
#: Machine words compared in one go, and shingles summed in one go.
BLOCK_WORDS = 1 << 16
BLOCK_SHINGLES = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: A-Z lower-cased, words cut at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    count, total = len(words) - k + 1, np.zeros(64, dtype=np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    for at in range(0, count, BLOCK_SHINGLES):
        part = hashes[at:at + BLOCK_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed long with the 64 bits) of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(bits.view(np.int64))

    return docs.select(id_col, simhash(text_col).alias("fingerprint"))


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j < ends[i] of fingerprints with at most ``radius`` differing bits, in blocks."""
    n = len(prints)
    planes = np.zeros((64, -(-n // 64) * 8), dtype=np.uint8)
    for b in range(64):
        bits = np.packbits((prints >> np.uint64(b)) & np.uint64(1) != 0, bitorder="little")
        planes[b, :len(bits)] = bits
    planes = planes.view("<u8")
    rows = np.flatnonzero(ends > np.arange(n) + 1)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    before = np.concatenate([[0], np.cumsum(last - first + 1)])
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # counters overflow exactly when the radius is passed
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for at in range(0, int(before[-1]), BLOCK_WORDS):
        pair = np.arange(at, min(at + BLOCK_WORDS, int(before[-1])))
        of = np.searchsorted(before, pair, side="right") - 1
        i, word = rows[of], first[of] + pair - before[of]
        low = np.clip(i + 1 - 64 * word, 0, 63).astype(np.uint64)
        high = np.clip(64 * word + 64 - ends[i], 0, 63).astype(np.uint64)
        alive = (full << low) & (full >> high)
        counters = [np.full(len(i), full if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - (prints[i] >> np.uint64(b) & np.uint64(1)))
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            alive &= ~carry
            if b % 8 == 7:
                on = alive != 0
                if 2 * np.count_nonzero(on) < len(on):
                    i, word, alive = i[on], word[on], alive[on]
                    counters = [c[on] for c in counters]
        on = np.flatnonzero(alive)
        hit, bit = np.nonzero(np.unpackbits(alive[on].astype("<u8").view(np.uint8).reshape(-1, 8),
                                            axis=1, bitorder="little"))
        yield i[on][hit], 64 * word[on][hit] + bit


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``x``, ``y`` that connect all distinct fingerprints within ``radius`` of each other.

    ``prints`` has ``fingerprint`` (distinct) and ``node`` (a long that names it).  Each bucket
    returns a spanning set of its links, not all pairs.
    """
    if radius > len(FIELDS) - 2:
        raise ValueError(f"two of {len(FIELDS)} fields must agree, so the radius is {len(FIELDS) - 2} at most")
    starts = np.cumsum((0, *FIELDS))
    field = [F.shiftrightunsigned("fingerprint", int(s)).bitwiseAND(F.lit((1 << w) - 1))
             for s, w in zip(starts, FIELDS, strict=False)]
    tables = [F.lit(t << 32).cast("long") + F.shiftleft(field[a], FIELDS[b]) + field[b]
              for t, (a, b) in enumerate(combinations(range(len(FIELDS)), 2))]
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*tables)).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            cells, node = group["cell"].to_numpy(), group["node"].to_numpy()
            bits = group["fingerprint"].to_numpy().view(np.uint64)
            labels = None
            for i, j in close_pairs(bits, np.searchsorted(cells, cells, side="right"), radius):
                labels = smallest_labels(len(node), i, j, labels)
            if labels is not None:
                moved = np.flatnonzero(labels != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[moved]), pa.array(node[labels[moved]])], names=["x", "y"])

    cells = by_cell(meeting_cells(keyed, "bucket", "fingerprint").select("cell", "fingerprint", "node"), "node")
    return cells.mapInArrow(compare, "x long, y long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links, the row's own
    included.  Null, empty and blank texts have fingerprint zero and link like any other;
    a row without id gets the component of its fingerprint and never names one.
    Repeated rows stay; other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "distinct-prints")
    found = components(close_links(nodes.where("node IS NOT NULL"), radius))
    named = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
