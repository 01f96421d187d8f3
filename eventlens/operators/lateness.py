"""Event-time windows and the arrival-order watermark, in batch form.

A stream processor keeps a watermark: the greatest event time seen so far
minus an allowed delay.  A row whose window already ended at or before the
watermark is late and is dropped.  Because the watermark depends on every
earlier arrival, the batch form computes, for every row, the greatest event
time among the *earlier valid* rows in arrival order - a prefix maximum over
the whole table, run as a distributed scan (:mod:`eventlens.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK, Scan, keyed_scan


def arrival_clock(df: DataFrame, event_time: Column, order: str = "recv_seq",
                  out: str = "clock", dedup_on: list[str] | None = None,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  bounds: tuple | None = None) -> DataFrame:
    """``out`` = greatest ``event_time`` (NULLs ignored) over rows arriving before this one."""
    return keyed_scan(df.withColumn("_event_time", event_time), [], order,
                      [Scan(out, "max", F.col("_event_time"), inclusive=False)],
                      rows_per_chunk=rows_per_chunk, dedup_on=dedup_on,
                      bounds=bounds).drop("_event_time")


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def add_ms(ts: Column, ms: int) -> Column:
    return F.timestamp_millis(F.unix_millis(ts) + F.lit(ms))


def tumbling(df: DataFrame, ts: str, size_ms: int, start: str = "window_start",
             end: str = "window_end") -> DataFrame:
    """Assign each row to its tumbling window ``[start, start + size)``."""
    return (df.withColumn(start, window_start(F.col(ts), size_ms))
            .withColumn(end, add_ms(F.col(start), size_ms)))


def sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int, start: str = "window_start",
            end: str = "window_end") -> DataFrame:
    """One row per (row, sliding window holding it): ``size/slide`` windows each."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_row = size_ms // slide_ms
    base = window_start(F.col(ts), slide_ms)
    return (df.withColumn("_k", F.explode(F.array(*[F.lit(k) for k in range(per_row)])))
            .withColumn(start, F.timestamp_millis(F.unix_millis(base) - F.col("_k") * slide_ms))
            .withColumn(end, add_ms(F.col(start), size_ms))
            .drop("_k"))


def is_late(window_end: Column, clock: Column, delay_ms: int) -> Column:
    """True when the window ended at or before ``clock - delay`` (never NULL)."""
    return F.coalesce(F.unix_millis(window_end) <= F.unix_millis(clock) - F.lit(delay_ms),
                      F.lit(False))
