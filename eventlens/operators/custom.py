"""User-defined aggregates and flat maps, kept JVM-side where possible.

* :func:`custom_aggregate` - an aggregate described as create / add / result:
  the accumulator fields are built-in aggregate expressions (they combine
  partially before the shuffle), and ``result`` is an expression over them.
* :func:`merged_aggregate` - an aggregate written in Python as create / add /
  merge / result, for what no built-in aggregate can express.  Every task folds
  the rows that it holds; only the partial results of a key meet.
* :func:`flat_map` - a function that emits zero or more rows per input row:
  with a column expression producing an array of structs it stays native
  (``inline``); with a pandas function it runs batch-wise in ``mapInPandas``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def custom_aggregate(df: DataFrame, keys: list[str], accumulators: dict[str, Column],
                     result: dict[str, Column]) -> DataFrame:
    """Group by ``keys``, fold rows into the accumulators, and emit ``result``."""
    folded = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in accumulators.items()])
    return folded.select(*keys, *[expr.alias(name) for name, expr in result.items()])


class Aggregate(Protocol):
    """A user aggregate.  ``merge(a, b)`` joins partial results of rows where those of ``a`` come first."""

    schema: str

    def create(self) -> Any: ...
    def add(self, state: Any, row: tuple) -> Any: ...
    def merge(self, a: Any, b: Any) -> Any: ...
    def result(self, state: Any) -> tuple | None: ...


def merged_aggregate(df: DataFrame, key: str, values: list[str], order: list[str], aggregate: Aggregate) -> DataFrame:
    """``key`` and the aggregate's result over each key's ``values``, taken in the order of ``order``.

    Rows are dealt into even ranges of key and order, so a busy key spreads over many tasks and each
    range gives one partial result per key.  A result of None gives no row.  NULL keys form a group.
    """
    out = f"{key} {df.schema[key].dataType.simpleString()}"
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number given outright is kept, however small the rows
    ranged = (df.select(key, *dict.fromkeys([*order, *values])).repartitionByRange(parts, key, *order)
              .sortWithinPartitions(key, *order))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, state, place, done = None, None, 0, []
        for pdf in batches:
            keys = pdf[key].astype(object).where(pdf[key].notna(), None).tolist()
            for k, row in zip(keys, zip(*(pdf[v].tolist() for v in values))):
                if group is None or group[0] != k:
                    if group is not None:
                        done.append((group[0], *group[1], pickle.dumps(state)))
                    group, state = (k, tuple(pdf[c].iloc[place] for c in order)), aggregate.create()
                state = aggregate.add(state, row)
                place += 1
            place = 0
            yield pd.DataFrame(done, columns=[key, *order, "_state"])
            done = []
        if group is not None:
            yield pd.DataFrame([(group[0], *group[1], pickle.dumps(state))], columns=[key, *order, "_state"])

    types = [f"{c} {df.schema[c].dataType.simpleString()}" for c in order]
    partial = ranged.mapInPandas(fold, ", ".join([out, *types, "_state binary"]))

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        state = aggregate.create()
        for part in pdf.sort_values(order)["_state"]:
            state = aggregate.merge(state, pickle.loads(part))
        found = aggregate.result(state)
        names = [key, *(f.split()[0] for f in aggregate.schema.split(", "))]
        return pd.DataFrame([] if found is None else [(pdf[key].iloc[0], *found)], columns=names)

    return partial.groupBy(key).applyInPandas(merge, f"{out}, {aggregate.schema}")  # one row per range of a key


def flat_map(df: DataFrame, rows: Column | Callable[[pd.DataFrame], pd.DataFrame],
             schema: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Emit 0..n rows per input row.

    ``rows`` is either an array-of-structs column (exploded natively next to
    the ``keep`` columns) or a pandas function applied to each Arrow batch
    (``schema`` required).
    """
    if isinstance(rows, Column):
        return df.select(*(keep or []), F.inline(rows))
    if schema is None:
        raise ValueError("a pandas flat map needs its output schema")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield rows(pdf)

    return df.mapInPandas(run, schema)
