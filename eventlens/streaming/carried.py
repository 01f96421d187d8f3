"""Running results over a stream, with the state that the next micro-batch or a restart needs.

Each micro-batch runs a batch operator of :mod:`eventlens.operators`, so a hot key
spreads over many tasks.  What each key's last row left behind is kept in a table with
one row per key; the operator takes it in as ``carried``.  A micro-batch that is
delivered again starts from the same state and replaces its own results.

Rows count in the order in which they arrive: within a micro-batch by arrival id, and after
all rows of earlier micro-batches.  Copies of a row count once, whichever micro-batch they come in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import order_bounds
from eventlens.sinks.files import VersionedTable
from eventlens.streaming.runner import run_available

#: ``(rows, carried state or None) -> rows with the state columns``
Operator = Callable[[DataFrame, DataFrame | None], DataFrame]


class CarriedState:
    """Applies ``operator`` to every micro-batch; ``state`` names the result columns that it carries over."""

    def __init__(self, spark: SparkSession, root: str, operator: Operator, keys: list[str], state: list[str],
                 order: str = "seq", record: list[str] | None = None):
        self.results = VersionedTable(spark, f"{root}/results")
        self.carried = VersionedTable(spark, f"{root}/carried")
        self.operator, self.keys, self.state = operator, keys, state
        self.order, self.record = order, record or [order]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in self.carried.versions() if v < batch_id]
        if earlier:
            lowest, _, _ = order_bounds(batch, self.order)
            # rows are stored by arrival, so this reads the few files that reach up to the batch
            known = self._stored(earlier).where(F.col(self.order) >= F.lit(lowest)).select(self.record)
            batch = batch.join(known, self.record, "left_anti").select(batch.columns)
        carried = self.carried.read(earlier[-1]) if earlier else None
        self.results.write(self.operator(batch, carried), batch_id)
        self.carried.write(self._after(self.results.read(batch_id), carried), batch_id)

    def _after(self, rows: DataFrame, carried: DataFrame | None) -> DataFrame:
        """The state columns of each key's last row."""
        last = (rows.groupBy(self.keys).agg(F.max_by(F.struct(self.state), self.order).alias("last"))
                .select(*self.keys, "last.*"))
        if carried is None:
            return last
        same = reduce(lambda a, b: a & b, [carried[k].eqNullSafe(last[k]) for k in self.keys])
        return last.unionByName(carried.join(last, same, "left_anti"))

    def _stored(self, versions: list[int]) -> DataFrame:
        return self.results.spark.read.parquet(*map(self.results.path, versions))

    def rows(self) -> DataFrame:
        """The results of all rows so far."""
        return self._stored(self.carried.versions())

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Take in all that ``stream`` has to offer since the last run; returns :meth:`rows`."""
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint)
        return self.rows()
