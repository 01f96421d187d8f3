"""Near-duplicate vectors: binary codes by iterative quantisation, then exact cosines.

A rotation is learned so that the signs of the rotated, centred vectors lose as little as
possible; the signs are the code.  Codes of several rotations are cut into short
substrings, one Hamming table each.  Within a table's key, packed codes are compared first.  Only
vectors whose code is near another's are fetched, and compared by their cosine in double precision; a
pair is counted in the first table that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.tables import CELL_ROWS, by_cell, meeting_cells, smallest_labels, stored, text_key, whole_groups

COSINE = 0.9
#: Share of the pairs exactly at the threshold that some table is to join.
RECALL = 0.99
#: Bits of the codes that are compared before vectors, and how many standard deviations of chance they allow for.
CODE_BITS = 256
CODE_SLACK = 4
#: Vectors with so strong a common direction that centred codes need more tables than this are not centred.
MOST_TABLES = 128
#: Most vectors, and numbers in them, that the rotations are learned from, and steps of learning.
SAMPLE = 20_000
SAMPLE_NUMBERS = 1 << 25
STEPS = 30
BLOCK = 1024


def flipped(cosine: float, common: float = 0.0) -> float:
    """The share of code bits in which two vectors at ``cosine`` differ, for random rotations.

    ``common`` is the squared length of the mean that unit vectors are centred by; it widens their angles.
    """
    centred = (cosine - common) / max(1 - common, 1e-9)
    return math.acos(min(1.0, max(-1.0, centred))) / math.pi


def tables_for(cosine: float, key_bits: int, common: float = 0.0) -> int:
    """How many tables join a pair at ``cosine`` with probability RECALL."""
    same_key = (1 - flipped(cosine, common)) ** key_bits
    return math.ceil(math.log(1 - RECALL) / math.log1p(-min(RECALL, max(same_key, 1e-9))))


def learn_rotations(centred: np.ndarray, bits: int, seed: int = 7) -> np.ndarray:
    """A matrix whose columns give ``bits`` code bits of a centred unit vector."""
    rng, found = np.random.default_rng(seed), []
    _, _, axes = np.linalg.svd(centred.T @ centred)
    projected, size = centred @ axes.T, centred.shape[1]
    while sum(r.shape[1] for r in found) < bits:
        turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
        for _ in range(STEPS):
            u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (u @ v).T
        found.append(axes.T @ turn)
    return np.concatenate(found, axis=1)[:, :bits]


def _usable(vector: Column) -> Column:
    real = vector.cast("array<double>")
    return (F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(real, lambda x: x != 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Coder:
    """Codes of vectors of one length: the signs of ``(unit - mean) @ turns``."""

    mean: np.ndarray
    turns: np.ndarray

    @staticmethod
    def blank(size: int, bits: int) -> Coder:
        """For lengths with too few vectors to learn from: random directions, nothing centred."""
        return Coder(np.zeros(size), np.random.default_rng(size).normal(size=(size, bits)))

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (_unit(vectors) - self.mean) @ self.turns > 0


def _vectors(column: pa.ChunkedArray, a: int, b: int) -> np.ndarray:
    """Rows a .. b-1, which have one length, as a matrix."""
    part = column.slice(a, b - a).combine_chunks()
    return part.flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)


def _pairs(near: np.ndarray, at: int, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows i < j that ``near`` (rows from ``at`` on) marks and this cell is to compare."""
    i, j = np.nonzero(near)
    i, j = i + at, j + at
    on = (i < j) & ((side[i] == 0) | (side[i] != side[j]))
    return i[on], j[on]


def _near_codes(codes: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """For the codes of one cell: whether another that it is compared with differs in ``most`` bits or fewer."""
    found = np.zeros(len(codes), dtype=bool)
    for at in range(0, len(codes), BLOCK):
        apart = sum(np.bitwise_count(codes[at:at + BLOCK, None, w] ^ codes[None, at:, w]) for w in range(codes.shape[1]))
        for rows in _pairs(apart <= most, at, side):
            found[rows] = True
    return found


def _cell_links(units: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one cell: how many others each links with, and a smaller linked row."""
    links, labels = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    for at in range(0, len(units), BLOCK):
        i, j = _pairs(units[at:at + BLOCK] @ units[at:].T >= cosine, at, side)
        on = (keys[i] == keys[j]).argmax(axis=1) == table
        i, j = i[on], j[on]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        labels = smallest_labels(len(units), i, j, labels)
    return links, labels


def _cells(group: pa.Table) -> Iterator[tuple[int, int]]:
    cell = group["cell"].to_numpy()
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
    return zip(starts[:-1], starts[1:], strict=True)


def learn_coders(usable: DataFrame, cosine: float) -> tuple[dict[int, Coder], int, int, int]:
    """A coder for each common length of ``v``, the number of tables, bits per key, and most bits that near codes differ in."""
    count, widest = usable.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    # evenly spread keys then have no more vectors than a cell
    key_bits = max(1, math.ceil(math.log2(max(1, count) / CELL_ROWS)))
    most = min(SAMPLE, SAMPLE_NUMBERS // (widest or 1))
    sample = usable.orderBy(F.xxhash64("id"), "id").select("v").limit(most).toArrow()["v"]
    sizes = pc.list_value_length(sample)
    units, tables, share = {}, tables_for(cosine, key_bits), flipped(cosine)
    for size, rows in zip(*np.unique(sizes.to_numpy(), return_counts=True), strict=True):
        if rows < max(size, len(sample) / 10):
            continue
        own = _unit(_vectors(sample.filter(pc.equal(sizes, size)), 0, rows))
        mean = own.mean(axis=0)
        if tables_for(cosine, key_bits, mean @ mean) > MOST_TABLES:
            mean = np.zeros(size)
        tables, share = max(tables, tables_for(cosine, key_bits, mean @ mean)), max(share, flipped(cosine, mean @ mean))
        units[int(size)] = own, mean
    bits = max(CODE_BITS, tables * key_bits)
    near = CODE_BITS * share + CODE_SLACK * math.sqrt(CODE_BITS * share * (1 - share))
    return ({size: Coder(mean, learn_rotations(own - mean, bits)) for size, (own, mean) in units.items()},
            tables, key_bits, math.floor(near))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = COSINE) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts the other rows whose cosine with this one is at least ``cosine``,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    rows that name their component.  Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing; the others are
    compared with those of the same length.  Rows without id never name a component.
    """
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"),
                                 text_key(F.col(vector_col)).alias("same"),
                                 F.coalesce(_usable(F.col(vector_col)), F.lit(False)).alias("ok")), "vectors")
    usable = rows.where("ok AND id IS NOT NULL")
    coders, tables, key_bits, most_apart = learn_coders(usable, cosine)

    @F.pandas_udf("keys array<int>, code array<long>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        sizes = vectors.map(len).to_numpy()
        keys, codes = np.empty((len(sizes), tables), np.int32), np.empty((len(sizes), CODE_BITS // 64), np.int64)
        for size in np.unique(sizes):
            on, coder = sizes == size, coders.get(size) or Coder.blank(size, max(CODE_BITS, tables * key_bits))
            bits = coder.bits(np.stack(vectors[on].to_numpy()))
            keys[on] = bits[:, :tables * key_bits].reshape(-1, tables, key_bits) @ (1 << np.arange(key_bits))
            codes[on] = np.packbits(bits[:, :CODE_BITS], axis=1).view(np.int64)
        return pd.DataFrame({"keys": list(keys), "code": list(codes)})

    distinct = (usable.groupBy("same")
                .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")))
    distinct = stored(distinct.withColumn("coded", coded("v")).select("*", "coded.*").drop("coded"), "vector-codes")
    keyed = distinct.select("node", "code", F.size("v").alias("size"), F.posexplode("keys").alias("table", "key")).select(
        "node", "code", "table", F.xxhash64("size", "table", "key").alias("bucket"))

    def compare_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            side, codes = group["side"].to_numpy(), _vectors(group["code"], 0, len(group)).view(np.uint64)
            near = np.concatenate([_near_codes(codes[a:b], side[a:b], most_apart) for a, b in _cells(group)])
            yield from group.drop_columns("code").filter(pa.array(near)).to_batches()

    near = by_cell(meeting_cells(keyed, "bucket", "node").select("node", "table", "cell", "side", "code"), "node")
    cells = stored(near.mapInArrow(compare_codes, "node long, table int, cell long, side byte"), "near-codes").join(
        distinct.select("node", "copies", "v", "keys"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell", 5_000):
            table, side, node, copies = (group[c].to_numpy() for c in ("table", "side", "node", "copies"))
            links, labels = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            for a, b in _cells(group):
                keys = _vectors(group["keys"], a, b)
                links[a:b], own = _cell_links(_unit(_vectors(group["v"], a, b)), copies[a:b], keys, table[a], side[a:b],
                                              cosine)
                labels[a:b] = own + a
            on = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[on]), pa.array(node[labels[on]]), pa.array(links[on])], names=["x", "y", "links"])

    found = stored(by_cell(cells, "node").mapInArrow(compare, "x long, y long, links long"), "vector-links")
    linked = found.groupBy(F.col("x").alias("node")).agg(F.sum("links").alias("links"))
    named = (distinct.join(linked, "node", "left").join(components(found.select("x", "y")), "node", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    # a row that takes no part must not find the entry of an equal one that does
    out = rows.join(named, (rows["same"] == named["same"]) & rows["ok"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
