"""Native Structured Streaming windows for the sales and risk jobs.

These use Spark's own watermark (``withWatermark``) and ``window`` in append
mode - the plan a Spark user writes first.  Spark advances the watermark once
per micro-batch, from the greatest event time of the previous batches, so a
row is judged late against the watermark of the batch boundary rather than of
the row before it; rows that share a micro-batch are never late to each other.
With one arrival per micro-batch the result equals the per-row rule;
:mod:`eventlens.streaming.sales` and :mod:`eventlens.streaming.risk` give the
per-row rule for any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.levels import risk_level
from eventlens.functions.messages import decode_cases, decode_orders
from eventlens.functions.names import goods_name
from eventlens.plans.cases import case_memberships
from eventlens.sources.topics import RECORD_ID
from eventlens.streaming.runner import run_available


def product_windows_stream(orders: DataFrame, size: str = "5 seconds",
                           delay: str = "2 seconds") -> DataFrame:
    """Closed product windows (append mode): goodsId, goodsName, amount, rowtime."""
    valid = decode_orders(orders).filter(F.col("reject").isNull())
    return (valid.withWatermark("rt", delay)
            .groupBy(F.window("rt", size), "goodsId")
            .agg(F.sum("amount").alias("amount"))
            .select(F.col("goodsId").cast("long").alias("goodsId"),
                    goods_name(F.col("goodsId")).alias("goodsName"),
                    F.col("amount").try_cast("decimal(23,10)").alias("amount"),
                    F.col("window.start").alias("rowtime")))


def city_windows_stream(cases: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                        delay: str = "3 seconds") -> DataFrame:
    """Closed sliding city windows (append mode) with reports, sum, level and last payload time.

    A report that is delivered again counts once.  Copies are looked for within each window, so
    that they are forgotten when it closes, and reports that are late for one window still count in the next.
    """
    valid = decode_cases(cases).filter(F.col("reject").isNull())
    members = (valid.withWatermark("record_time", delay)
               .select(F.window("record_time", size, slide).alias("window"), *RECORD_ID, "city_code", "count",
                       "timestamp", "recv_seq")
               .dropDuplicates([*RECORD_ID, "window"]))
    return (members.groupBy("window", "city_code")
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("count").alias("total"),
                 F.max_by("timestamp", "recv_seq").alias("timestamp"))
            .select("city_code", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "reports", "total",
                    risk_level(F.col("total")).alias("level"), "timestamp"))


class EngineWindows:
    """City windows that the engine's own watermark closes, kept under ``work`` across restarts."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.table, self.checkpoint = spark, f"{work}/windows", f"{work}/checkpoint"

    def take_in(self, cases: DataFrame) -> None:
        """Read all that the stream ``cases`` has to offer since the last call."""
        writer = city_windows_stream(cases).writeStream.format("parquet").option("path", self.table)
        run_available(writer, self.checkpoint)

    def beside_arrival_rule(self, records: DataFrame) -> DataFrame:
        """The closed windows next to what the per-arrival lateness rule counts in them, from the same ``records``."""
        on_time = (case_memberships(records).filter(~F.col("late")).groupBy("city_code", "window_start")
                   .agg(F.count(F.lit(1)).alias("reports"), F.sum("count").alias("total")))
        own = self.spark.read.parquet(self.table).select(
            "city_code", "window_start", "window_end", F.col("reports").alias("native_reports"),
            F.col("total").alias("native_total"), "level")
        return own.join(on_time, ["city_code", "window_start"], "left").select(
            *own.columns, F.coalesce("reports", F.lit(0)).alias("ontime_reports"),
            F.coalesce("total", F.lit(0)).alias("ontime_total"))
