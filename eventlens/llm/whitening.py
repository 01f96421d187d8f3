"""Whitening of vectors, from exact integer covariances.

Components are turned into integers.  Tasks pack them into bit planes: bit r of a plane's
words is that bit of row r.  The sum of products of two dimensions is then a weighted sum of the
bits that two planes have in common, which AND and a bit count give for 64 rows at a time.  The sums
are exact, so they don't depend on how rows were dealt, and they are centred as integers, before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.tables import stored, unused

#: Steps per unit, and what is added so that usual components are positive.
STEPS = 1024
OFFSET = 100_000
#: Components so large that their products might not fit are held at this many steps.
FARTHEST = 1 << 45
COMPONENTS = 8
#: Rows that are packed into bit planes together.
BLOCK_ROWS = 1 << 14

WHOLE = "decimal(38,0)"


def in_steps(vectors: np.ndarray) -> np.ndarray:
    """floor(STEPS * c) + OFFSET of every component."""
    return np.floor(np.clip(STEPS * vectors.astype(np.float64), -FARTHEST, FARTHEST)).astype(np.int64) + OFFSET


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits of non-negative integers (rows x dimensions), one row of 64-bit words per plane.

    Also each plane's dimension and its bit's number.  A dimension has as many planes as its largest value has bits.
    """
    bits = [int(top).bit_length() for top in values.max(axis=0)]
    of = np.repeat(np.arange(len(bits)), bits)
    nth = np.concatenate([np.arange(b) for b in bits]) if len(of) else of
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((len(of), rows // 64), np.uint64)
    for p, (dimension, bit) in enumerate(zip(of.tolist(), nth.tolist())):
        packed = np.packbits((values[:, dimension] >> bit).astype(np.uint8) & 1, bitorder="little")
        planes[p].view(np.uint8)[:len(packed)] = packed
    return planes, of, nth


def products(values: np.ndarray) -> np.ndarray:
    """The sums of products of every two dimensions, as Python integers; ``values`` are not negative."""
    size = values.shape[1]
    total = np.zeros((size, size), object)
    planes, of, nth = bit_planes(values)
    for p in range(len(planes)):
        common = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.int64).astype(object)
        common <<= nth[p:].astype(object) + int(nth[p])
        common[1:] *= 1 + (of[p + 1:] == of[p])  # within a dimension a pair of planes counts both ways round
        np.add.at(total[of[p]], of[p:], common)
    return total + np.triu(total, 1).T


class Scatter:
    """Number, sums and sums of products of the vectors of one length."""

    def __init__(self, size: int):
        self.n, self.sums, self.products = 0, np.zeros(size, object), np.zeros((size, size), object)

    def add(self, steps: np.ndarray) -> None:
        for at in range(0, len(steps), BLOCK_ROWS):
            block = steps[at:at + BLOCK_ROWS]
            least = block.min(axis=0)
            shifted = block - least  # the fewer bits, the fewer planes
            n, low, sums = len(block), least.astype(object), shifted.astype(object).sum(axis=0)
            self.products += products(shifted) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
            self.sums += sums + n * low
            self.n += n


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors for every length of vector that occurs."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, first = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[first[rows][:, None] + np.arange(size)]


def scatter(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``size``, ``a``, ``b``, ``total``: for the vectors of each length, sums of products of dimensions a <= b.

    The sums themselves stand under a = -1, and the number of vectors under a = b = -1.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Scatter] = {}
        for batch in batches:
            for _, block in _matrix(batch.column(0)):
                size = block.shape[1]
                held.setdefault(size, Scatter(size)).add(in_steps(block))
        for size, own in held.items():
            a, b = np.triu_indices(size)
            total = [own.n, *own.sums, *own.products[a, b]]
            a, b = np.r_[-1, np.full(size, -1), a], np.r_[-1, np.arange(size), b]
            for at in range(0, len(a), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a[part]), size, np.int32)), pa.array(a[part].astype(np.int32)),
                     pa.array(b[part].astype(np.int32)), pa.array(map(Decimal, total[part]), pa.decimal128(38, 0))],
                    names=["size", "a", "b", "total"])

    found = vectors.select(vector_col).mapInArrow(partial, f"size int, a int, b int, total {WHOLE}")
    return found.groupBy("size", "a", "b").agg(F.sum("total").cast(WHOLE).alias("total"))


def principal(n: int, sums: np.ndarray, squares: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest eigenvalues of the covariance, their unit vectors as rows, and the covariance's trace."""
    centred = n * squares - np.outer(sums, sums)  # n * n times the covariance, exact
    covariance = (centred / (n * n)).astype(float)
    values, columns = np.linalg.eigh(covariance)
    return values[::-1][:most], columns.T[::-1][:most], float(np.trace(covariance))


MODEL = ("size int, n long, sums array<decimal(38,0)>, mean array<double>, directions array<array<double>>, "
         "spread array<double>, explained array<double>")


def fitted(totals: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per length of vector with what it takes to whiten such vectors.

    A component along which the vectors do not differ has no spread (null): nothing can be divided by it.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        size = int(group["size"].iloc[0])
        a, b, total = group["a"].to_numpy(), group["b"].to_numpy(), np.array([int(t) for t in group["total"]], object)
        n = total[(a < 0) & (b < 0)][0]
        sums, squares = np.zeros(size, object), np.zeros((size, size), object)
        own = (a < 0) & (b >= 0)
        sums[b[own]] = total[own]
        squares[a[a >= 0], b[a >= 0]] = squares[b[a >= 0], a[a >= 0]] = total[a >= 0]
        values, directions, trace = principal(n, sums, squares, components)
        flat = values <= values.max() * size * np.finfo(float).eps
        return pd.DataFrame([{
            "size": size, "n": n, "sums": [Decimal(s) for s in sums], "mean": [s / n for s in sums],
            "directions": directions.tolist(), "spread": [None if z else float(v) ** 0.5 for v, z in zip(values, flat)],
            "explained": [max(0.0, float(v)) / trace if trace else 0.0 for v in values]}])

    return totals.groupBy("size").applyInPandas(fit, MODEL)  # a group has one row per two dimensions


def _deviations(steps: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """The sum of squares of n * x - S over the dimensions, for every row x; None beyond 38 digits."""
    reach = max(max(abs(n * int(steps[:, i].min()) - s), abs(n * int(steps[:, i].max()) - s)) for i, s in enumerate(sums))
    fits = reach ** 2 * len(sums) < 1 << 63 and n * int(np.abs(steps).max()) < 1 << 63
    exact = np.int64 if fits else object
    far = steps.astype(exact) * n - np.array(sums, exact)
    return [Decimal(d) if d < 10 ** 38 else None for d in (far * far).sum(axis=1).tolist()]


def whitened(docs: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """``id_col`` and the largest ``components`` of every vector, uncorrelated and with variance one.

    Also returns ``n`` (vectors of that length), ``deviation`` (the exact sum of squares of n * x - S over the
    dimensions; x is the vector in steps, S the sum of all), ``explained`` (each component's share
    of the variance) and ``identity_error``: how far the covariance of the result is from the identity at most.

    Vectors that are null or empty, or have null or non-finite components, are left out.  Vectors of
    different lengths are whitened apart.  Components along which all vectors agree are null, and so is a
    deviation of over 38 digits.  Repeated rows count each; other columns are not read.
    """
    key = unused(docs.select(vector_col), "key")
    vectors = docs.select(F.col(id_col).alias(key), F.col(vector_col).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    models = {m.size: m for m in fitted(scatter(vectors, "vector"), components).collect()}  # one per length of vector
    schema = T.StructType([
        T.StructField(key, docs.schema[id_col].dataType), T.StructField("size", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("explained", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _matrix(batch.column(1)):
                steps, model = in_steps(block), models[block.shape[1]]
                spread = np.array([np.nan if s is None else s for s in model.spread], float)
                white = ((steps - np.array(model.mean)) @ np.array(model.directions).T / spread).ravel()
                ends = np.arange(len(rows) + 1, dtype=np.int32) * len(spread)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), block.shape[1], np.int32)),
                    pa.array(np.full(len(rows), model.n)),
                    pa.array(_deviations(steps, model.n, [int(s) for s in model.sums]), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, pa.array(white, mask=np.isnan(white))),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(model.explained, len(rows))))], names=schema.names)

    rows = stored(vectors.mapInArrow(project, schema), "whitened")
    parts = [F.get("whitened", F.lit(i)) for i in range(components)]
    off = [F.abs(F.covar_pop(parts[i], parts[j]) - float(i == j)) for j in range(components) for i in range(j + 1)]
    errors = rows.groupBy("size").agg(F.array_max(F.array(*off)).alias("identity_error"))
    return rows.join(F.broadcast(errors), "size").select(
        F.col(key).alias(id_col), "n", "deviation", "whitened", "explained", "identity_error")
