"""A keyed file table that micro-batches upsert, where only newer rows win.

Streams deliver results at least once: a micro-batch can be replayed, late,
after newer batches.  ``LatestWinsTable`` keeps, next to each row, the order
value (window end, event time, ...) of the update it reflects, and applies an
update only when its order is greater.  Replays and stale deliveries therefore
change nothing, and the table converges to "the latest update per key done
once" whatever the delivery order.  Each delivery writes a new version of the
table (see :class:`~eventlens.sinks.files.VersionedTable`); re-running a
delivery id rewrites that same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.latest import latest_per_key
from eventlens.sinks.files import VersionedTable

APPLIED = "_applied_order"


class LatestWinsTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str,
                 set_cols: list[str], replace: bool = False):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.keys, self.order, self.set_cols, self.replace = keys, order, set_cols, replace

    def initialize(self, current: DataFrame) -> None:
        """Version 0: the table as it stands; no update applied to any key yet."""
        self.table.write(current.withColumn(APPLIED, F.lit(None).cast("timestamp")), 0)

    def _stored(self, before: int) -> DataFrame:
        older = [v for v in self.table.versions() if v < before]
        return self.table.read(older[-1])

    def apply(self, updates: DataFrame, delivery_id: int) -> None:
        """Upsert one delivered micro-batch (``keys``, ``order`` and ``set_cols`` columns).

        The batch is reduced to its newest row per key, then merged with the
        stored table in a single full outer join: a key takes the update only
        when the update is newer than the order already applied to it.
        """
        if delivery_id < 1:
            raise ValueError("delivery ids start at 1; version 0 is the initial table")
        stored = self._stored(delivery_id)
        value_cols = [c for c in self.set_cols if c != self.order]
        latest = latest_per_key(updates, self.keys, self.order, value_cols)
        incoming = latest.select(*self.keys, F.col(self.order).alias("_u_order"),
                                 *[F.col(c).alias(f"_u_{c}") for c in value_cols])
        joined = stored.join(incoming, self.keys, "full_outer")
        take = F.col("_u_order").isNotNull() & (
            F.col(APPLIED).isNull() | (F.col("_u_order") > F.col(APPLIED)))
        out = []
        for c in stored.columns:
            if c in self.keys:
                out.append(F.col(c))
            elif c == APPLIED:
                out.append(F.when(take, F.col("_u_order").cast("timestamp"))
                           .otherwise(F.col(APPLIED)).alias(APPLIED))
            elif c == self.order and c in self.set_cols:
                out.append(F.when(take, F.col("_u_order")).otherwise(F.col(c))
                           .cast(stored.schema[c].dataType).alias(c))
            elif c in value_cols:
                out.append(F.when(take, F.col(f"_u_{c}")).otherwise(F.col(c))
                           .cast(stored.schema[c].dataType).alias(c))
            elif self.replace:
                out.append(F.when(take, F.lit(None)).otherwise(F.col(c))
                           .cast(stored.schema[c].dataType).alias(c))
            else:
                out.append(F.col(c))
        self.table.write(joined.select(*out), delivery_id)

    def read(self) -> DataFrame:
        df = self.table.read()
        return df.drop(APPLIED)
