"""The product sales stream: order topic -> 5 s windows -> product sales table.

A ``foreachBatch`` job that gives exactly the batch result of
:mod:`eventlens.plans.orders` for any split of the topic into micro-batches,
and survives restarts and replays:

* replayed records are recognised by offset: the job keeps the ranges of offsets that it has
  consumed (:mod:`eventlens.streaming.consumed`), so records may also arrive after later ones;
* the watermark is per arrival: inside a micro-batch it is a distributed
  prefix maximum (:func:`~eventlens.operators.lateness.arrival_clock`) started
  from the clock carried over from earlier batches;
* on-time amounts accumulate in an open-window table; a window is emitted once
  the watermark passes its end (a later row for it would be late), and the
  remaining windows are emitted when the input ends (:meth:`finish`);
* emitted windows are upserted into the sales table only when newer than the
  window the product already shows, and every table is written as the version
  of the batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.messages import decode_orders
from eventlens.functions.names import goods_name
from eventlens.operators.lateness import arrival_clock, is_late, tumbling
from eventlens.operators.latest import merge_upsert, newest_updates
from eventlens.plans.orders import SALES_COLUMNS, WATERMARK_DELAY_MS, WINDOW_MS
from eventlens.sources.topics import RECORD_ID
from eventlens.streaming.consumed import OFFSETS, advance_offsets, new_records
from eventlens.streaming.runner import run_available
from eventlens.streaming.state import BatchState

CLOCK = T.StructType([T.StructField("clock_ms", T.LongType())])
WINDOWS = T.StructType([T.StructField("goodsId", T.IntegerType()),
                        T.StructField("window_start", T.TimestampType()),
                        T.StructField("amount", T.DecimalType(33, 10))])
REJECTS = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                        T.StructField("partition_offset", T.LongType()),
                        T.StructField("recv_seq", T.LongType()),
                        T.StructField("reason", T.StringType()),
                        T.StructField("value", T.StringType())])


class ProductSalesJob:
    """State and sink of one product sales stream (see module docstring)."""

    def __init__(self, spark: SparkSession, work_dir: str, initial_sales: DataFrame,
                 window_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS):
        self.spark = spark
        self.state = BatchState(spark, f"{work_dir}/state")
        self.sales_schema = initial_sales.schema
        self.initial_sales = initial_sales
        self.window_ms, self.delay_ms = window_ms, delay_ms

    # -- state access
    def _clock(self, batch_id: int) -> int | None:
        row = self.state.read_before("clock", batch_id, CLOCK).first()
        return row["clock_ms"] if row else None

    def _sales(self, batch_id: int) -> DataFrame:
        return self.state.read_before("sales", batch_id, self.sales_schema, self.initial_sales)

    def _emit(self, sales: DataFrame, closed: DataFrame) -> DataFrame:
        rows = closed.select(F.col("goodsId").cast("long").alias("goodsId"),
                             goods_name(F.col("goodsId")).alias("goodsName"),
                             F.col("amount").try_cast("decimal(23,10)").alias("amount"),
                             F.col("window_start").alias("rowtime"))
        newer = newest_updates(sales.select("goodsId", "rowtime"), rows, ["goodsId"], "rowtime")
        return merge_upsert(sales, newer, ["goodsId"], ["goodsName", "amount", "rowtime"])

    # -- one micro-batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        offsets = self.state.read_before("offsets", batch_id, OFFSETS)
        windows = self.state.read_before("windows", batch_id, WINDOWS)
        clock_before = self._clock(batch_id)
        sales = self._sales(batch_id)

        records = new_records(batch, offsets)
        # decode once: the clock scan, the window sums and the quarantine all reuse it
        decoded = decode_orders(records).withColumn("valid", F.col("reject").isNull()).persist()
        stats = decoded.agg(F.min("recv_seq").alias("lo"), F.max("recv_seq").alias("hi"),
                            F.count(F.lit(1)).alias("n"),
                            F.max(F.when(F.col("valid"), F.unix_millis("rt"))).alias("m")).first()
        bounds = (stats["lo"], stats["hi"], int(stats["n"]))
        clocked = arrival_clock(decoded, F.when(F.col("valid"), F.col("rt")), "recv_seq",
                                out="_clock", bounds=bounds)
        carried = F.lit(clock_before).cast("long")
        clock_ms = F.greatest(F.unix_millis(F.col("_clock")), carried)
        arrivals = tumbling(clocked, "rt", self.window_ms).withColumn(
            "late", F.col("valid") & is_late(F.col("window_end"), F.timestamp_millis(clock_ms),
                                             self.delay_ms))
        ontime = (arrivals.filter(F.col("valid") & ~F.col("late"))
                  .groupBy("goodsId", "window_start").agg(F.sum("amount").alias("amount")))
        # open windows after this batch; cached because emission and state both read it
        merged = (windows.unionByName(ontime.select("goodsId", "window_start",
                                                    F.col("amount").cast("decimal(33,10)")))
                  .groupBy("goodsId", "window_start").agg(F.sum("amount").alias("amount"))
                  ).persist()
        batch_max = stats["m"]
        clock_after = max([c for c in (clock_before, batch_max) if c is not None], default=None)

        if clock_after is None:
            closed_flag = F.lit(False)
        else:
            closed_flag = (F.unix_millis("window_start") + self.window_ms
                           <= F.lit(clock_after - self.delay_ms))
        self.state.write("sales", self._emit(sales, merged.filter(closed_flag)), batch_id)
        self.state.write("windows", merged.filter(~closed_flag), batch_id)
        self.state.write("offsets", advance_offsets(offsets, decoded), batch_id)
        self.state.write("clock", self.spark.createDataFrame([(clock_after,)], CLOCK), batch_id)
        self.state.write("rejects", decoded.filter(~F.col("valid")).select(
            *RECORD_ID, "recv_seq", F.col("reject").alias("reason"), "value"), batch_id)
        merged.unpersist()
        decoded.unpersist()

    def finish(self) -> None:
        """End of input: emit every open window (the closing sentinel of a replay).

        The outcome is kept apart from the batches' own tables and holds until another batch
        is processed, so input that arrives after a closing, or after several, goes on from the open windows.
        """
        last = self.state.last_version("clock")
        batch_id = (last if last is not None else -1) + 1
        windows = self.state.read_before("windows", batch_id, WINDOWS)
        sales = self._sales(batch_id)
        self.state.write("closed", self._emit(sales, windows), batch_id)

    def sales_table(self) -> DataFrame:
        return self.state.latest_or_closed("sales").select(*SALES_COLUMNS)

    def rejects(self) -> DataFrame:
        """Quarantined records of every batch (id, reason and text)."""
        table = self.state.table("rejects")
        written = [table.path(v) for v in table.versions()]
        return self.spark.read.schema(REJECTS).parquet(*written) if written else self.spark.createDataFrame([], REJECTS)


def run_product_sales(spark: SparkSession, orders_stream: DataFrame, job: ProductSalesJob,
                      checkpoint: str, finish: bool = True) -> None:
    """Consume what is available on the order stream; optionally close all windows after."""
    run_available(orders_stream.writeStream.foreachBatch(job.process), checkpoint)
    if finish:
        job.finish()
