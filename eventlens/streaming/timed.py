"""Timer alerts of a stream in event time, kept across micro-batches and restarts.

Rows may arrive after later-timed ones, so none is judged before ``wait_ms`` have gone by in
event time.  Then each key's rows up to its last silence of the hold time are settled: their timers have
fired, their alerts are final, and of their state only the key's total goes on.  The rows since that
silence stay open; they are stored, and their alerts so far are worked out whenever alerts are read.

Results are those of the batch form (:mod:`eventlens.operators.alerts`) for any cut into micro-batches, unless a
row comes so late that later ones of its key are settled; it is then left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.alerts import ALERT_SCHEMA, BLOCK_MS, block_results, silence_blocks, sustained_value_alerts
from eventlens.operators.joins import lookup_join
from eventlens.streaming.runner import run_available
from eventlens.streaming.state import BatchState

OPEN = "area_key string, delta long, ts_ms long, seq long"
SETTLED = "area_key string, until_ms long, total long"


class TimedAlerts:
    """Alerts of one change stream; ``cumulative`` tells whether changes add up or values are judged one by one."""

    def __init__(self, spark: SparkSession, work: str, cumulative: bool, threshold: int, hold_ms: int = 10_000,
                 wait_ms: int = 3_600_000, block_ms: int = BLOCK_MS):
        self.spark, self.state = spark, BatchState(spark, f"{work}/state")
        self.checkpoint = f"{work}/checkpoint"
        self.cumulative, self.threshold = cumulative, threshold
        self.hold_ms, self.wait_ms, self.block_ms = hold_ms, wait_ms, block_ms

    def _judged(self, rows: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Alerts of rows that are followed by a silence, and each key's total after them."""
        if not self.cumulative:
            return sustained_value_alerts(rows, threshold=self.threshold, hold_ms=self.hold_ms), None
        found = block_results(rows, "area_key", "delta", "ts_ms", "seq", self.threshold, self.hold_ms, settled)
        totals = found.where("alert_ms IS NULL").groupBy("area_key").agg(F.max_by("total", "_block").alias("total"))
        return found.where("alert_ms IS NOT NULL").select("area_key", "alert_ms"), totals

    def _blocks(self, rows: DataFrame) -> DataFrame:
        return silence_blocks(rows, "area_key", "ts_ms", "seq", self.hold_ms, self.block_ms)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        waiting = self.state.read_before("open", batch_id, OPEN)
        settled = self.state.read_before("settled", batch_id, SETTLED)
        changes = batch.select("area_key", F.col("delta").cast("long").alias("delta"), "ts_ms", "seq").dropna()
        changes = (lookup_join(changes, settled.select("area_key", "until_ms"), ["area_key"], "left")
                   .where("until_ms IS NULL OR ts_ms > until_ms").drop("until_ms"))
        rows = self._blocks(waiting.unionByName(changes).dropDuplicates(["seq"])).checkpoint()
        newest = rows.agg(F.max("ts_ms")).first()[0]
        follows = F.lead("first").over(Window.partitionBy("area_key").orderBy("_block"))
        blocks = (rows.groupBy("area_key", "_block").agg(F.min("ts_ms").alias("first"))
                  .withColumn("next", follows).where(F.col("next") <= F.lit((newest or 0) - self.wait_ms))).checkpoint()
        done = rows.join(blocks, ["area_key", "_block"], "left_semi")
        alerts, totals = self._judged(done, settled)
        ends = blocks.groupBy("area_key").agg((F.max("next") - 1).alias("until_ms"))
        ends = (ends.withColumn("total", F.lit(None).cast("long")) if totals is None
                else ends.join(totals, "area_key", "left"))
        self.state.write("alerts", alerts, batch_id)
        self.state.write("open", rows.join(blocks, ["area_key", "_block"], "left_anti").drop("_block"), batch_id)
        self.state.write("settled", ends.unionByName(settled.join(ends, "area_key", "left_anti")), batch_id)

    def alerts(self) -> DataFrame:
        """``area_key, alert_ms`` of all rows so far, as if no more were to come."""
        last = self.state.last_version("settled")
        if last is None:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        table = self.state.table("alerts")
        final = self.spark.read.schema(ALERT_SCHEMA).parquet(*map(table.path, table.versions()))
        rows = self._blocks(self.state.table("open").read(last))
        return final.unionByName(self._judged(rows, self.state.table("settled").read(last))[0])

    def run(self, changes: DataFrame) -> DataFrame:
        """Take in all that the stream ``changes`` has to offer since the last run; returns :meth:`alerts`."""
        run_available(changes.writeStream.foreachBatch(self.process), self.checkpoint)
        return self.alerts()
