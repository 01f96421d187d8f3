"""Streaming alerts with timers, on event time or on processing time.

The same state machines as the batch form (:mod:`eventlens.operators.alerts`)
run inside ``applyInPandasWithState``; their state (deadline, total, timers)
is stored per key as JSON and committed with every micro-batch.  Each batch
applies a key's new rows in ``(ts, seq)`` order; afterwards the key's earliest
pending timer becomes the group's timeout, so silent keys still fire:

* event time: the timeout fires when the watermark passes it;
* processing time: row times are the wall clock at processing, and timeouts
  fire by the clock (results depend on timing).

Repeated copies of a row are removed with ``dropDuplicatesWithinWatermark``
(copies carry the same event time).
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.alerts import ALERT_SCHEMA, MACHINES

STATE = "machine string"


def _processor(kind: str, threshold: int, hold_ms: int, processing_time: bool):
    factory = MACHINES[kind]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        machine = factory(threshold, hold_ms)
        if state.exists:
            machine.load(json.loads(state.get[0]))
        area = key[0]
        fired: list[int] = []
        if state.hasTimedOut:
            now = (state.getCurrentProcessingTimeMs() if processing_time
                   else state.getCurrentWatermarkMs())
            fired += machine.fire_until(now)
        else:
            pdf = pd.concat(list(batches), ignore_index=True).sort_values(["ts_ms", "seq"])
            now = state.getCurrentProcessingTimeMs() if processing_time else None
            for t, v in zip(pdf["ts_ms"].tolist(), pdf["delta"].tolist()):
                fired += machine.step(int(now if processing_time else t), int(v))
        due = machine.next_due()
        state.update((json.dumps(machine.dump()),))
        if due is not None:
            if processing_time:
                state.setTimeoutDuration(max(1, due - state.getCurrentProcessingTimeMs()))
            else:
                state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"area_key": [area] * len(fired), "alert_ms": fired})

    return step


def alert_stream(changes: DataFrame, kind: str, threshold: int, hold_ms: int,
                 processing_time: bool = False, delay: str = "10 seconds") -> DataFrame:
    """``(area_key, alert_ms)`` rows of a change stream (``seq, area_key, delta, ts_ms``)."""
    clean = (changes.filter(F.col("area_key").isNotNull() & F.col("delta").isNotNull())
             .select("seq", "area_key", "delta", "ts_ms")
             # with processing-time timers a row counts when it arrives, however old it is
             .withColumn("event_time", F.current_timestamp() if processing_time
                         else F.timestamp_millis("ts_ms"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["seq"]))
    timeout = (GroupStateTimeout.ProcessingTimeTimeout if processing_time
               else GroupStateTimeout.EventTimeTimeout)
    return clean.groupBy("area_key").applyInPandasWithState(
        _processor(kind, threshold, hold_ms, processing_time), ALERT_SCHEMA, STATE, "append",
        timeout)


def sustained_alert_stream(changes: DataFrame, threshold: int = 3, hold_ms: int = 10_000,
                           processing_time: bool = False) -> DataFrame:
    return alert_stream(changes, "sustained", threshold, hold_ms, processing_time)


def cumulative_alert_stream(changes: DataFrame, threshold: int = 100, hold_ms: int = 10_000,
                            processing_time: bool = False) -> DataFrame:
    return alert_stream(changes, "cumulative", threshold, hold_ms, processing_time)
