"""Small job state kept as versioned tables, one version per micro-batch.

``foreachBatch`` jobs that need state beyond what Spark's stateful operators
offer (an arrival-order clock, open windows, per-partition offsets) keep it in
:class:`~eventlens.sinks.files.VersionedTable` folders.  Batch ``N`` reads the
newest version below ``N`` and writes version ``N``; a replayed batch therefore
recomputes from the same inputs and overwrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.sinks.files import VersionedTable


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def previous_version(self, name: str, batch_id: int) -> int | None:
        older = [v for v in self.table(name).versions() if v < batch_id]
        return older[-1] if older else None

    def read_before(self, name: str, batch_id: int, schema: T.StructType,
                    initial: DataFrame | None = None) -> DataFrame:
        version = self.previous_version(name, batch_id)
        if version is None:
            return initial if initial is not None else self.spark.createDataFrame([], schema)
        return self.table(name).read(version)

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.table(name).write(df, batch_id)

    def latest(self, name: str) -> DataFrame:
        return self.table(name).read()

    def latest_or_closed(self, name: str) -> DataFrame:
        """Table ``closed`` if it was written after the last batch, else the newest version of ``name``."""
        last, closed = self.last_version("clock"), self.last_version("closed")
        after_last = closed is not None and closed == (-1 if last is None else last) + 1
        return self.latest("closed" if after_last else name)

    def last_version(self, name: str) -> int | None:
        return self.table(name).latest_version()
