"""Timer alerts over a keyed change stream (batch form).

Both alerts are per-key state machines driven by event time (``ts``): a row
may set or cancel timers, and a timer due at or before a row's time fires
before the row is applied.  After the last row all remaining timers fire.

* :func:`sustained_value_alerts` - one optional deadline per key.  A value of
  at least ``threshold`` sets it to ``ts + hold`` unless one is pending (later
  high values do not move it); a lower value cancels it; at expiry the key
  alerts.  Values are never summed.
* :func:`cumulative_delta_alerts` - a floored running total, a set of live
  timers and one remembered timer.  A key's first row only stores
  ``max(delta, 0)``.  Later rows update ``total = max(total + delta, 0)``;
  at or above ``threshold`` they add a timer at ``ts + hold`` and remember
  it, below it they cancel only the remembered timer.  A firing timer alerts
  when the total is strictly above ``threshold`` and then deletes the total
  (the next row starts afresh); either way the remembered timer is forgotten.

The machines are sequential, so rows are hash-partitioned and sorted inside
each partition; ``mapInPandas`` then streams each partition through the
machine in Arrow batches, carrying one group's state across batch boundaries.
Memory stays bounded by the batch size, not by the size of a key.  For the
sustained alert a row below the threshold always ends in the same state (no
deadline), so a key's rows are first cut into independent segments, each
closed by such a row (a distributed prefix count), and the segments of one
hot key run in parallel.  The cumulative alert is cut at silences of the hold time: every timer has fired by
their end, so only the total goes on into the next block.  All blocks run at once from no
total; those that should have started from another one run again, until all totals meet.  An alert or
a floor at zero makes a block's end independent of its start, so few run more than twice.
The streaming forms live in :mod:`eventlens.streaming.alerts`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import Scan, keyed_scan

ALERT_SCHEMA = "area_key string, alert_ms long"
#: A key's rows of so long a time are cut at most once.
BLOCK_MS = 21_600_000


class SustainedValueMachine:
    """One key's deadline; ``step`` returns the alerts fired before the row."""

    def __init__(self, threshold: int, hold_ms: int):
        self.threshold, self.hold_ms = threshold, hold_ms
        self.deadline: int | None = None

    def fire_until(self, now: int | None) -> list[int]:
        if self.deadline is not None and (now is None or self.deadline <= now):
            fired, self.deadline = self.deadline, None
            return [fired]
        return []

    def next_due(self) -> int | None:
        return self.deadline

    def dump(self) -> dict:
        return {"deadline": self.deadline}

    def load(self, data: dict) -> "SustainedValueMachine":
        self.deadline = data.get("deadline")
        return self

    def step(self, ts: int, value: int) -> list[int]:
        fired = self.fire_until(ts)
        if value >= self.threshold:
            if self.deadline is None:
                self.deadline = ts + self.hold_ms
        else:
            self.deadline = None
        return fired


class CumulativeDeltaMachine:
    """One key's floored total and timers; ``step`` returns the alerts fired before the row."""

    def __init__(self, threshold: int, hold_ms: int):
        self.threshold, self.hold_ms = threshold, hold_ms
        self.total: int | None = None
        self.timers: deque[int] = deque()
        self.remembered: int | None = None

    def fire_until(self, now: int | None) -> list[int]:
        fired = []
        while self.timers and (now is None or self.timers[0] <= now):
            at = self.timers.popleft()
            if self.total is not None and self.total > self.threshold:
                fired.append(at)
                self.total = None
            self.remembered = None
        return fired

    def next_due(self) -> int | None:
        return self.timers[0] if self.timers else None

    def dump(self) -> dict:
        return {"total": self.total, "timers": list(self.timers), "remembered": self.remembered}

    def load(self, data: dict) -> "CumulativeDeltaMachine":
        self.total = data.get("total")
        self.timers = deque(data.get("timers") or [])
        self.remembered = data.get("remembered")
        return self

    def step(self, ts: int, delta: int) -> list[int]:
        fired = self.fire_until(ts)
        if self.total is None:
            self.total = max(delta, 0)
            return fired
        self.total = max(self.total + delta, 0)
        if self.total >= self.threshold:
            at = ts + self.hold_ms
            if not self.timers or self.timers[-1] != at:
                self.timers.append(at)
            self.remembered = at
        elif self.remembered is not None:
            try:
                self.timers.remove(self.remembered)
            except ValueError:
                pass
            self.remembered = None
        return fired


MACHINES = {"sustained": SustainedValueMachine, "cumulative": CumulativeDeltaMachine}


def _run_segments(threshold: int, hold_ms: int, key: str, value: str, ts: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, machine = None, None
        for pdf in batches:
            out_keys, out_at = [], []
            groups = zip(pdf[key].tolist(), pdf["_segment"].tolist())
            for g, t, v in zip(groups, pdf[ts].tolist(), pdf[value].tolist()):
                if g != current:
                    if machine is not None:
                        for at in machine.fire_until(None):
                            out_keys.append(current[0])
                            out_at.append(at)
                    current, machine = g, SustainedValueMachine(threshold, hold_ms)
                for at in machine.step(int(t), int(v)):
                    out_keys.append(g[0])
                    out_at.append(at)
            if out_keys:
                yield pd.DataFrame({"area_key": out_keys, "alert_ms": out_at})
        if machine is not None:
            tail = machine.fire_until(None)
            if tail:
                yield pd.DataFrame({"area_key": [current[0]] * len(tail), "alert_ms": tail})

    return run


def _clean(df: DataFrame, key: str, value: str, ts: str, order: str) -> DataFrame:
    return df.select(key, value, ts, order).dropna()


def sustained_value_alerts(df: DataFrame, key: str = "area_key", value: str = "delta",
                           ts: str = "ts_ms", order: str = "seq", threshold: int = 3,
                           hold_ms: int = 10_000) -> DataFrame:
    """``(key, alert_ms)`` for every deadline that expires (see module docstring)."""
    # segment = number of low rows before this row in (ts, seq) order
    grouped = keyed_scan(
        _clean(df, key, value, ts, order), [key], ts,
        [Scan("_segment", "count", F.when(F.col(value) < threshold, F.lit(1)), inclusive=False)],
        dedup_on=[order], tiebreak=[order]).withColumn("_segment", F.coalesce("_segment", F.lit(0)))
    ordered = grouped.repartition(key, "_segment").sortWithinPartitions(key, "_segment", ts, order)
    return (ordered.mapInPandas(_run_segments(threshold, hold_ms, key, value, ts), ALERT_SCHEMA)
            .withColumnRenamed("area_key", key))


def silence_blocks(rows: DataFrame, key: str, ts: str, order: str, hold_ms: int, block_ms: int = BLOCK_MS) -> DataFrame:
    """``rows`` with ``_block``: successive numbers within a key that only change after a silence of ``hold_ms``.

    A block starts with a stretch of ``block_ms`` if that follows a silence, else after the first silence
    within it, if any; a key without silences is one block.
    """
    own = Window.partitionBy(key, "_span").orderBy(ts, order)
    silent = F.coalesce(F.col(ts) - F.lag(ts).over(own) >= hold_ms, F.lit(False))
    rows = (rows.withColumn("_span", F.floor(F.col(ts) / block_ms)).withColumn("_silent", silent)
            .withColumn("_opened", F.max("_silent").over(own)))
    spans = rows.groupBy(key, "_span").agg(  # one row per key and stretch
        F.max("_silent").alias("inside"), F.min(ts).alias("first"), F.max(ts).alias("last"))
    by_span = Window.partitionBy(key).orderBy("_span")
    at_once = F.coalesce(F.col("first") - F.lag("last").over(by_span) >= hold_ms, F.lit(False))
    spans = spans.withColumn("_at_once", at_once)
    cut = F.max(F.when(F.col("inside") | F.col("_at_once"), F.col("_span")))
    earlier = spans.select(key, "_span", "_at_once", cut.over(
        by_span.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    none = F.lit(-(1 << 62))
    return (rows.join(earlier, [key, "_span"])
            .withColumn("_block", F.when(F.col("_opened") | F.col("_at_once"), F.col("_span"))
                        .otherwise(F.coalesce("_earlier", none)))
            .drop("_span", "_silent", "_opened", "_earlier", "_at_once"))


BLOCK_RESULT = "area_key string, _block long, alert_ms long, start long, total long"


def _run_blocks(threshold: int, hold_ms: int, key: str, value: str, ts: str):
    """Alerts of each block, and one row (without alert time) with the total it started from and that it left."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, machine, start, out = None, None, None, []

        def close() -> None:
            out.extend((*current, at, None, None) for at in machine.fire_until(None))
            out.append((*current, None, start, machine.total))

        def taken() -> pd.DataFrame:
            frame = pd.DataFrame(out, columns=["area_key", "_block", "alert_ms", "start", "total"])
            out.clear()
            return frame.astype({c: "Int64" for c in ("alert_ms", "start", "total")})

        for pdf in batches:
            groups = zip(pdf[key].tolist(), pdf["_block"].tolist())
            for g, given, t, v in zip(groups, pdf["_given"].tolist(), pdf[ts].tolist(), pdf[value].tolist()):
                if g != current:
                    if machine is not None:
                        close()
                    current, machine, start = g, CumulativeDeltaMachine(threshold, hold_ms), None
                if given:  # the block's first row: not a change, but the total to start from
                    machine.total = start = int(v)
                else:
                    out.extend((*g, at, None, None) for at in machine.step(int(t), int(v)))
            yield taken()
        if machine is not None:
            close()
            yield taken()

    return run


def block_results(rows: DataFrame, key: str, value: str, ts: str, order: str, threshold: int, hold_ms: int,
                  carried: DataFrame | None = None) -> DataFrame:
    """Cumulative alerts of ``rows`` that :func:`silence_blocks` has cut, as BLOCK_RESULT rows.

    ``carried`` has the ``total`` that each key starts from, if not from none.
    """
    rows = rows.withColumn("_given", F.lit(False)).checkpoint()
    block, done, todo, again = [key, "_block"], None, rows, None
    while True:
        ordered = todo.repartition(*block).sortWithinPartitions(*block, F.desc("_given"), ts, order)
        found = ordered.mapInPandas(_run_blocks(threshold, hold_ms, key, value, ts), BLOCK_RESULT).withColumnRenamed("area_key", key)
        done = (found if done is None else done.join(again, block, "left_anti").unionByName(found)).checkpoint()
        own = Window.partitionBy(key).orderBy("_block")
        ends = done.where("alert_ms IS NULL").select(
            *block, "start", F.lag("total").over(own).alias("right"), F.row_number().over(own).alias("nth"))  # one row per block
        if carried is not None:
            ends = ends.join(carried.select(key, F.col("total").alias("first")), key, "left").withColumn(
                "right", F.when(F.col("nth") == 1, F.col("first")).otherwise(F.col("right")))
        again = ends.where(~F.col("start").eqNullSafe(F.col("right"))).select(*block, "right").checkpoint()
        if again.isEmpty():
            return done
        starts = again.where("right IS NOT NULL").select(
            key, F.col("right").alias(value), F.lit(0).cast("long").alias(ts), F.lit(0).cast("long").alias(order),
            "_block", F.lit(True).alias("_given"))
        again = again.select(block)
        todo = rows.join(again, block, "left_semi").unionByName(starts)


def cumulative_delta_alerts(df: DataFrame, key: str = "area_key", value: str = "delta",
                            ts: str = "ts_ms", order: str = "seq", threshold: int = 100,
                            hold_ms: int = 10_000, block_ms: int = BLOCK_MS) -> DataFrame:
    """``(key, alert_ms)`` for every timer that fires while the total is above the threshold."""
    clean = _clean(df, key, value, ts, order).dropDuplicates([order]).withColumn(value, F.col(value).cast("long"))
    rows = silence_blocks(clean, key, ts, order, hold_ms, block_ms)
    return (block_results(rows, key, value, ts, order, threshold, hold_ms)
            .where("alert_ms IS NOT NULL").select(key, "alert_ms"))
