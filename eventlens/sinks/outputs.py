"""Other sinks: exactly-once appends to files, console."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.sinks.files import VersionedTable


class AppendOnceTable:
    """Appends micro-batches so that a replayed batch id replaces, not repeats, its rows.

    Each batch lands in its own folder ``batch=N``; readers union all complete
    batches.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.batches = VersionedTable(spark, root)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.batches.write(df, batch_id)

    def read(self, schema, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches ``before`` a batch id."""
        paths = [self.batches.path(v) for v in self.batches.versions() if before is None or v < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def console(df: DataFrame, rows: int = 20) -> None:
    """Print a batch (for interactive checks)."""
    df.show(rows, truncate=False)
