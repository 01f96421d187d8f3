"""A reproducible global shuffle into shards, with computable positions.

Rows are numbered 0 .. n-1 in the order of their keys.  A Feistel network permutes
the row numbers: it is a bijection on a power of two, and walking its cycles until the value is
below n makes it one on 0 .. n-1.  Position p then lies in shard p mod k at slot p div
k, so shard sizes differ by one row at most, and where a row went (or which row a
slot holds) can be computed without any table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import numbered, unused

ROUNDS = 4
SEED = 20_240_607


def _scrambled(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint64(salt % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(rows: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """The positions of row numbers below ``n`` in the shuffle (``inverse``: the other way)."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(rows).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_scrambled(left, seed * ROUNDS + r) & low), left
            else:
                left, right = right, left ^ (_scrambled(right, seed * ROUNDS + r) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]  # outside: walk on along the cycle
    return out.astype(np.int64)


def into_shards(rows: DataFrame, shards: int, keys: list[str], seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 .. shards-1) and ``slot`` (0, 1, .. in each shard).

    The result depends on the rows, ``shards`` and ``seed`` alone, not on files or
    partitions: equal keys are told apart only among rows equal in ``keys``.  Null keys come first;
    an empty table gives an empty one; columns called shard or slot are replaced.
    """
    number, place = unused(rows, "number"), unused(rows, "place")
    table = numbered(rows.drop("shard", "slot"), keys, number)
    n = table.count()

    @F.pandas_udf("long")
    def position(row: pd.Series) -> pd.Series:
        return pd.Series(permuted(row.to_numpy(), n, seed))

    return (table.withColumn(place, position(number))
            .withColumn("shard", (F.col(place) % shards).cast("int"))
            .withColumn("slot", F.floor(F.col(place) / shards)).drop(number, place))
