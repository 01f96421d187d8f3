"""Distributed prefix scans over an arrival order, per key or over a whole table.

Running totals, running extremes, "latest value so far" and the arrival-order
watermark are all prefix scans: each row needs an aggregate over the rows of
its key that arrived before it.  A plain ``Window.partitionBy(key)`` sends a
whole key to one task, so a key holding a third of the data (or the global
watermark, which has no key at all) would run in a single task.

``keyed_scan`` instead cuts the order column into value ranges ("chunks") of a
bounded expected size:

1. rows are hash-partitioned by ``(key, chunk)``; each task scans its chunks
   with an ordinary window (local prefix);
2. each ``(key, chunk)`` is summarised to one row (its total, extremes, last
   value) - a table far smaller than the input;
3. an exclusive prefix over the summaries gives each chunk the carry of all
   earlier chunks of its key;
4. the carry is joined back on ``(key, chunk)`` - the big side is already
   partitioned that way - and combined with the local prefix.

All steps are built-in DataFrame operations, so they stay in whole-stage code
generation and spill like any sort or aggregate.  Every input takes this path,
whatever its size.  A stream hands in what its earlier micro-batches carried
over; it joins step 3 as one more, earliest range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 2_000_000
CHUNK = "_chunk"
KINDS = ("sum", "min", "max", "last", "prev", "count")


@dataclass(frozen=True)
class Scan:
    """One prefix aggregate.

    ``kind``: ``sum``, ``count`` (non-null values), ``min``, ``max`` (any
    orderable type, structs included), ``last`` (latest non-null value) or
    ``prev`` (value of the previous row of the key; NULL for the first).
    ``inclusive`` decides whether the row itself is part of its prefix
    (``prev`` is always exclusive).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def order_bounds(df: DataFrame, order: str) -> tuple[int | None, int | None, int]:
    """Min, max and row count of the order column: one small aggregate job."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def _frame(window, inclusive: bool):
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _local(scan: Scan, window) -> Column:
    frame = _frame(window, scan.inclusive)
    if scan.kind == "sum":
        return F.sum(scan.expr).over(frame)
    if scan.kind == "count":
        return F.count(scan.expr).over(frame)
    if scan.kind == "min":
        return F.min(scan.expr).over(frame)
    if scan.kind == "max":
        return F.max(scan.expr).over(frame)
    if scan.kind == "last":
        return F.last(scan.expr, ignorenulls=True).over(frame)
    return F.lag(scan.expr, 1).over(window)


def _summary(scan: Scan, position: Column) -> Column:
    if scan.kind == "sum":
        return F.sum(scan.expr)
    if scan.kind == "count":
        return F.count(scan.expr)
    if scan.kind == "min":
        return F.min(scan.expr)
    if scan.kind == "max":
        return F.max(scan.expr)
    if scan.kind == "last":
        return F.max_by(scan.expr, F.when(scan.expr.isNotNull(), position))
    return F.max_by(scan.expr, position)


def _carry(kind: str, col: Column, frame) -> Column:
    if kind in ("sum", "count"):
        return F.sum(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    # the row before a range may hold a NULL, which counts for prev
    return F.last(col, ignorenulls=kind == "last").over(frame)


def _combine(scan: Scan, local: Column, carry: Column, first_in_chunk: Column) -> Column:
    if scan.kind in ("sum", "count"):
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if scan.kind == "min":
        return F.least(carry, local)
    if scan.kind == "max":
        return F.greatest(carry, local)
    if scan.kind == "last":
        return F.coalesce(local, carry)
    return F.when(first_in_chunk, carry).otherwise(local)


def chunked(df: DataFrame, keys: list[str], order: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
            bounds: tuple[int | None, int | None, int] | None = None) -> DataFrame:
    """``df`` with the range of ``order`` that each row lies in.

    A table without keys is cut into at least as many ranges as there are cores.
    """
    lo, hi, n = bounds if bounds is not None else order_bounds(df, order)
    lo, hi = lo or 0, hi or 0
    chunks = max(1, math.ceil(n / max(1, rows_per_chunk)))
    if not keys:
        chunks = max(chunks, df.sparkSession.sparkContext.defaultParallelism)
    width = max(1, math.ceil((hi - lo + 1) / chunks))
    return df.withColumn(CHUNK, F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))


def gathered(placed: DataFrame, keys: list[str], dedup_on: list[str] | None = None) -> DataFrame:
    """Each range of a key in one task, without repeated copies of a row (equal in ``dedup_on``)."""
    part = [*keys, CHUNK]
    base = placed.repartition(*part)
    return base.dropDuplicates(part + [c for c in dedup_on if c not in part]) if dedup_on else base


def with_carry(local: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``local`` with the columns of its range in ``carry``; NULL keys match each other."""
    part = [*keys, CHUNK]
    named = carry.withColumnsRenamed({c: f"_of_{c}" for c in part})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part]
    return local.join(named, same, "left").drop(*[f"_of_{c}" for c in part])


def keyed_scan(df: DataFrame, keys: list[str], order: str, scans: list[Scan],
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
               bounds: tuple[int | None, int | None, int] | None = None,
               dedup_on: list[str] | None = None,
               tiebreak: list[str] | None = None,
               carried: DataFrame | None = None) -> DataFrame:
    """Add one column per :class:`Scan`, computed over each key's rows in ``order``.

    ``order`` must be an integral column; rows with equal ``order`` are put
    in ``tiebreak`` order (which must make the order unique within a key).  ``keys`` may be empty for a scan over the whole
    table.  ``dedup_on`` drops repeated copies of a row (equal in those
    columns) inside the same shuffle.  ``bounds`` (min, max, count of the
    order column) may be passed to skip the sizing job.  ``carried`` holds, per
    key, the scans' values after all rows before these (columns: ``keys`` and the scans' names).

    The range summaries read the input a second time, but only the key, order
    and scanned columns; copies change nothing but sums and counts, so other
    summaries are aggregated where the rows are read, before any shuffle.
    """
    part = [*keys, CHUNK]
    placed = chunked(df, keys, order, rows_per_chunk, bounds)
    base = gathered(placed, keys, dedup_on)

    sort_cols = [order] + list(tiebreak or [])
    window = Window.partitionBy(*part).orderBy(*sort_cols)
    first_col = "_first_in_chunk"
    local = base.withColumn(first_col, F.row_number().over(window) == 1)
    for s in scans:
        local = local.withColumn(f"_local_{s.name}", _local(s, window))

    position = F.struct(*[F.col(c) for c in sort_cols]) if tiebreak else F.col(order)
    counts_copies = any(s.kind in ("sum", "count") for s in scans)
    summary = (base if counts_copies else placed).groupBy(*part).agg(
        *[_summary(s, position).alias(f"_sum_{s.name}") for s in scans])
    if carried is not None:
        summary = summary.unionByName(carried.select(
            *keys, F.lit(-1).cast("long").alias(CHUNK),
            *[F.col(s.name).alias(f"_sum_{s.name}") for s in scans]))
    before = (Window.partitionBy(*keys).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *part, *[_carry(s.kind, F.col(f"_sum_{s.name}"), before).alias(f"_carry_{s.name}")
                 for s in scans])
    out = with_carry(local, carry, keys)
    for s in scans:
        out = out.withColumn(s.name, _combine(
            s, F.col(f"_local_{s.name}"), F.col(f"_carry_{s.name}"), F.col(first_col)))
    return out.drop(CHUNK, first_col, *[f"_{side}_{s.name}" for s in scans for side in ("local", "carry")])
