"""Per-key running aggregates over an arrival order (batch forms).

Every operator emits one row per input row, in the spirit of a keyed stream
that updates its state and emits after each element.  They share one input
convention: a change table with a key column, a value column and a unique
arrival id (``seq``); rows repeating an earlier ``seq`` are copies and count
once; rows whose key or value is NULL are skipped.  All of them are built on
:func:`eventlens.operators.scan.keyed_scan`, so a hot key is spread over many
tasks instead of one.  ``carried`` is each key's state after earlier input (see
:mod:`eventlens.streaming.carried`, which runs these operators on a stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.levels import risk_level
from eventlens.operators.scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, Scan, chunked, gathered, keyed_scan, with_carry


def clean_changes(df: DataFrame, key: str = "area_key", value: str = "delta") -> DataFrame:
    """Drop rows whose key or value is NULL."""
    return df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())


def running_sum(df: DataFrame, key: str = "area_key", value: str = "delta", order: str = "seq",
                out: str = "total", keys: list[str] | None = None,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                carried: DataFrame | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one."""
    src = clean_changes(df, key, value)
    return keyed_scan(src, keys or [key], order,
                      [Scan(out, "sum", F.col(value).cast("long"))],
                      rows_per_chunk=rows_per_chunk, dedup_on=[order], carried=carried)


def running_sum_history(df: DataFrame, key: str = "area_key", value: str = "delta",
                        order: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                        carried: DataFrame | None = None) -> DataFrame:
    """Running total plus ``history_len``: how many totals the key's history holds."""
    src = clean_changes(df, key, value)
    return keyed_scan(src, [key], order,
                      [Scan("total", "sum", F.col(value).cast("long")),
                       Scan("history_len", "count", F.lit(1))],
                      rows_per_chunk=rows_per_chunk, dedup_on=[order], carried=carried)


REDUCERS = {"sum": "sum", "min": "min", "max": "max"}


def running_reduce(df: DataFrame, key: str = "area_key", value: str = "delta", order: str = "seq",
                   op: str = "sum", out: str = "value",
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                   carried: DataFrame | None = None) -> DataFrame:
    """Fold each key's values with an associative binary operator, emitting after every row.

    ``op`` is ``sum``, ``min`` or ``max``; associativity is what lets the
    fold run as a distributed scan.  The first row yields its own value.
    """
    if op not in REDUCERS:
        raise ValueError(f"unsupported reduce operator {op!r}; use one of {sorted(REDUCERS)}")
    src = clean_changes(df, key, value)
    return keyed_scan(src, [key], order, [Scan(out, REDUCERS[op], F.col(value).cast("long"))],
                      rows_per_chunk=rows_per_chunk, dedup_on=[order], carried=carried)


def running_aggregate(df: DataFrame, key: str, order: str,
                      accumulators: dict[str, tuple[str, Column]],
                      result: dict[str, Column],
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                      required: list[str] | None = None,
                      carried: DataFrame | None = None) -> DataFrame:
    """Fold rows through an accumulator (create, add, result) and emit the result after each row.

    ``accumulators`` maps an accumulator field to ``(kind, input column)``
    with ``kind`` one of the scan kinds (``sum``, ``count``, ``min``, ``max``,
    ``last``): the field starts empty (create) and each row adds its input
    (add).  ``result`` maps output names to expressions over the accumulator
    fields (result).
    """
    src = df
    for c in required or []:
        src = src.filter(F.col(c).isNotNull())
    scans = [Scan(name, kind, expr) for name, (kind, expr) in accumulators.items()]
    scanned = keyed_scan(src, [key], order, scans, rows_per_chunk=rows_per_chunk,
                         dedup_on=[order], carried=carried)
    return scanned.withColumns(result)


def running_extremes(df: DataFrame, key: str = "area_key", value: str = "delta",
                     order: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                     carried: DataFrame | None = None) -> DataFrame:
    """Running min and max of ``value`` and the earliest arrival holding each.

    The minimum is the smallest ``(value, seq)`` pair; the maximum is the
    largest ``(value, -seq)`` pair, so ties go to the earliest row in both.
    """
    src = clean_changes(df, key, value)
    if carried is not None:
        carried = carried.select(
            key, F.struct(F.col(f"min_{value}").alias("v"), F.col(f"min_{order}").alias("s")).alias("_min"),
            F.struct(F.col(f"max_{value}").alias("v"), (-F.col(f"max_{order}")).alias("s")).alias("_max"))
    scanned = keyed_scan(
        src, [key], order,
        [Scan("_min", "min", F.struct(F.col(value).alias("v"), F.col(order).alias("s"))),
         Scan("_max", "max", F.struct(F.col(value).alias("v"), (-F.col(order)).alias("s")))],
        rows_per_chunk=rows_per_chunk, dedup_on=[order], carried=carried)
    return (scanned
            .withColumn(f"min_{value}", F.col("_min.v"))
            .withColumn(f"max_{value}", F.col("_max.v"))
            .withColumn(f"min_{order}", F.col("_min.s"))
            .withColumn(f"max_{order}", -F.col("_max.s"))
            .drop("_min", "_max"))


def running_sum_floored(df: DataFrame, key: str = "area_key", value: str = "delta",
                        order: str = "seq", floor: int = 0, out: str = "total",
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                        carried: DataFrame | None = None) -> DataFrame:
    """``total = max(total + value, floor)`` per key, starting from ``floor``.

    With ``S`` the plain running sum, the floored total is
    ``S - min(0, min of S so far) + floor``.  A range of rows passes on its sum
    and the lowest point of its own running sum, so one layout serves both.
    """
    part = [key, CHUNK]
    rows = gathered(chunked(clean_changes(df, key, value), [key], order, rows_per_chunk), [key], [order])
    so_far = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = (rows.withColumn("_s", F.sum(F.col(value).cast("long")).over(so_far))
             .withColumn("_low", F.min("_s").over(so_far)))
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ranges = local.groupBy(*part).agg(F.sum(F.col(value).cast("long")).alias("sum"), F.min("_s").alias("low"))
    if carried is not None:  # as if one row had brought the total up to where it is
        reached = F.col(out) - F.lit(floor)
        ranges = ranges.unionByName(carried.select(
            key, F.lit(-1).cast("long").alias(CHUNK), reached.alias("sum"), reached.alias("low")))
    carry = (ranges.withColumn("_s0", F.coalesce(F.sum("sum").over(before), F.lit(0)))
             .withColumn("_low0", F.min(F.col("_s0") + F.col("low")).over(before))
             .select(*part, "_s0", "_low0"))
    lowest = F.least(F.lit(0), F.col("_low0"), F.col("_s0") + F.col("_low"))
    return (with_carry(local, carry, [key])
            .withColumn(out, F.col("_s0") + F.col("_s") - lowest + F.lit(floor))
            .drop(CHUNK, "_s", "_low", "_s0", "_low0"))


def running_sum_ttl(df: DataFrame, key: str = "area_key", value: str = "delta", order: str = "seq",
                    ts: str = "ts_ms", ttl_ms: int = 60_000, out: str = "total",
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                    carried: DataFrame | None = None) -> DataFrame:
    """Running sum that restarts when the key was silent for ``ttl_ms`` or more.

    A row restarts the total when it is the key's first row or its ``ts``
    is at least ``ttl_ms`` after the ``ts`` of the key's previous row in
    arrival order (a late row, with a smaller ``ts``, never restarts).

    Each range of rows is totalled on its own and passes on its first and last
    ``ts``, whether it restarted within, and its last total.  That decides what
    the rows before the next range's first restart take over.  ``carried``
    holds ``ts`` and ``out`` of each key's last row before these.
    """
    part = [key, CHUNK]
    rows = gathered(chunked(clean_changes(df, key, value), [key], order, rows_per_chunk), [key], [order])
    within = Window.partitionBy(*part).orderBy(order)
    silent = F.coalesce((F.col(ts) - F.lag(ts).over(within) >= ttl_ms).cast("int"), F.lit(0))
    local = (rows.withColumn("_silent", silent).withColumn("_restarts", F.sum("_silent").over(within))
             .withColumn("_t", F.sum(F.col(value).cast("long")).over(
                 Window.partitionBy(*part, "_restarts").orderBy(order))))
    ranges = local.groupBy(*part).agg(
        F.min_by(ts, order).alias("first"), F.max_by(ts, order).alias("last"),
        (F.max("_restarts") > 0).cast("int").alias("inside"), F.max_by("_t", order).alias("tail"))
    if carried is not None:
        ranges = ranges.unionByName(carried.select(
            key, F.lit(-1).cast("long").alias(CHUNK), F.col(ts).alias("first"), F.col(ts).alias("last"),
            F.lit(0).alias("inside"), F.col(out).alias("tail")))
    in_order = Window.partitionBy(key).orderBy(CHUNK)
    afresh = F.coalesce((F.col("first") - F.lag("last").over(in_order) >= ttl_ms).cast("int"), F.lit(0))
    carry = (ranges.withColumn("afresh", afresh)
             .withColumn("run", F.sum(F.col("afresh") + F.col("inside")).over(in_order))
             .withColumn("end", F.sum("tail").over(Window.partitionBy(key, "run").orderBy(CHUNK)))
             .withColumn("_t0", F.when(F.col("afresh") == 0, F.lag("end").over(in_order)))
             .select(*part, "_t0"))
    taken_over = F.when(F.col("_restarts") == 0, F.coalesce(F.col("_t0"), F.lit(0))).otherwise(0)
    return (with_carry(local, carry, [key]).withColumn(out, F.col("_t") + taken_over)
            .drop(CHUNK, "_silent", "_restarts", "_t", "_t0"))


def running_risk_level(df: DataFrame, key: str = "area_key", value: str = "delta",
                       order: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                       carried: DataFrame | None = None) -> DataFrame:
    """Running total and the risk level of that total, for every row."""
    return running_sum(df, key, value, order, rows_per_chunk=rows_per_chunk, carried=carried).withColumn(
        "level", risk_level(F.col("total")))


def running_fold(df: DataFrame, fn, key: str = "area_key", value: str = "delta",
                 order: str = "seq", out: str = "value", out_type: str = "long") -> DataFrame:
    """Fold each key's values with any Python binary function ``fn(acc, value)``.

    The slow path for folds that are not associative built-ins (use
    :func:`running_reduce` for those): rows are hash-partitioned by key,
    sorted by arrival inside each partition and folded in ``mapInPandas``,
    carrying a key's value across Arrow batches.  Each key is folded in one
    task, in order.
    """
    import pandas as pd

    src = clean_changes(df, key, value).select(order, key, value).dropDuplicates([order])
    ordered = src.repartition(key).sortWithinPartitions(key, order)
    schema = f"{order} long, {key} string, {value} {src.schema[value].dataType.simpleString()}, {out} {out_type}"

    def run(batches):
        current, acc = None, None
        for pdf in batches:
            seqs, keys, values, outs = (pdf[order].tolist(), pdf[key].tolist(),
                                        pdf[value].tolist(), [])
            for k, v in zip(keys, values):
                if k != current:
                    current, acc = k, v
                else:
                    acc = fn(acc, v)
                outs.append(acc)
            yield pd.DataFrame({order: seqs, key: keys, value: values, out: outs})

    return ordered.mapInPandas(run, schema)
