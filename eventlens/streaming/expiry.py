"""Running totals whose state expires by processing time (a processing-time state TTL).

Rows applied in one micro-batch share one processing time.  A key whose last write is
``ttl_ms`` or more of wall-clock time ago starts again from nothing, so the outcome depends on
how the input is paced - which is the point of this form.  The event-time form is
:func:`eventlens.operators.running.running_sum_ttl`, which does the work here too.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import running_sum_ttl

#: What a key's last row leaves behind for the next micro-batch.
STATE = ["total", "written_ms"]


def running_sum_expiring(batch: DataFrame, carried: DataFrame | None, ttl_ms: int = 60_000) -> DataFrame:
    """The rows of a micro-batch with ``total`` and ``written_ms``, the time at which they are applied."""
    now = F.lit(time.time_ns() // 1_000_000)
    return running_sum_ttl(batch.withColumn("written_ms", now), ts="written_ms", ttl_ms=ttl_ms, carried=carried)
