"""Running a streaming query until its input is read."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` and wait until it has read everything, however long.

    Progress is committed to ``checkpoint`` after every micro-batch, so a
    second call resumes where the first stopped: nothing is lost and nothing
    is processed twice.  A query that fails raises its error.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:  # the wait was interrupted
            query.stop()
    return query


def run_until_quiet(writer: DataStreamWriter, checkpoint: str, quiet_batches: int = 3,
                    quiet_s: float = 0.0, source: str = "FileStreamSource",
                    interval: str = "1 second") -> StreamingQuery:
    """Run ``writer`` on a processing-time trigger until its files are read and their effects are out.

    For jobs that need the clock to go on after the last row: timers come due, or
    a heartbeat closes windows.  The query stops once ``source`` has had no new rows for
    ``quiet_batches`` micro-batches, the last of which began ``quiet_s`` seconds after the last rows were processed
    and has finished, so that timers due by then have fired.  One that ends earlier raises an error.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    seen, quiet, since, begun = -1, 0, time.time(), 0.0
    try:
        while not query.awaitTermination(0.25):
            for progress in query.recentProgress:
                if progress.batchId <= seen:
                    continue
                seen = progress.batchId
                if any(s.numInputRows for s in progress.sources if source in s.description):
                    quiet, since = 0, time.time()
                else:
                    quiet, begun = quiet + 1, datetime.fromisoformat(progress.timestamp).timestamp()
            if quiet >= quiet_batches and begun - since >= quiet_s:
                return query
        raise RuntimeError("the streaming query ended before its input was read")
    finally:
        if query.isActive:
            query.stop()
