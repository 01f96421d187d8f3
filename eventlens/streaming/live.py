"""The city risk stream with a wall-clock watermark.

Here the watermark is the system clock minus three seconds, so windows close
even when the topic goes idle.  Spark's watermark follows the
greatest event time seen, so a ``rate`` source is unioned in as a heartbeat:
its rows carry the current time, which keeps the watermark at "now minus
three seconds".  Heartbeat rows form their own (NULL city) windows and are
dropped inside ``foreachBatch``, after the aggregate; filtering them out
before the aggregate would stop them from moving the watermark.

Windows are native ``window(record_time, '10 seconds', '5 seconds')`` in append
mode.  Results depend on the wall clock: replayed history is older than the
clock, so after the first micro-batch its rows are late.  The exact,
clock-free form is :mod:`eventlens.streaming.risk`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.levels import risk_level
from eventlens.functions.messages import decode_cases
from eventlens.operators.latest import latest_per_key
from eventlens.sinks.upsert import LatestWinsTable


def heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.lit(None).cast("string").alias("city_code"),
                    F.lit(0).cast("int").alias("count"),
                    F.lit(None).cast("long").alias("timestamp"),
                    F.lit(None).cast("long").alias("recv_seq"),
                    F.col("timestamp").alias("record_time")))


def live_windows(cases_stream: DataFrame, beat: DataFrame, lag: str = "3 seconds",
                 size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    decoded = decode_cases(cases_stream).filter(F.col("reject").isNull()).select(
        "city_code", "count", "timestamp", "recv_seq", "record_time")
    return (decoded.unionByName(beat)
            .withWatermark("record_time", lag)
            .groupBy(F.window("record_time", size, slide), "city_code")
            .agg(F.sum("count").alias("total"),
                 F.max_by("timestamp", "recv_seq").alias("timestamp")))


class LiveCityRisk:
    def __init__(self, spark: SparkSession, work_dir: str, docs: DataFrame):
        self.sink = LatestWinsTable(spark, f"{work_dir}/docs", ["city_code"], "window_end",
                                    ["level", "timestamp"])
        self.sink.initialize(docs)
        self.deliveries = 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(F.col("city_code").isNotNull())
                .select("city_code", F.col("window.end").alias("window_end"),
                        risk_level(F.col("total")).alias("level"), "timestamp"))
        latest = latest_per_key(rows, ["city_code"], "window_end", ["level", "timestamp"])
        self.sink.apply(latest, batch_id + 1)

    def documents(self) -> DataFrame:
        return self.sink.read()
