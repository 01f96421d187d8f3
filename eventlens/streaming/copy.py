"""The country message copy: topic -> decoded rows appended to a table, exactly once.

Each micro-batch decodes its messages and appends the accepted ones; rejected
messages go to a quarantine table.  A replay of an earlier message (same
``recv_seq``) is skipped by looking it up among the ids copied before, of which
only those in the batch's own range are read, and a replayed micro-batch rewrites its own batch folder, so a
resumed run never appends a message twice.  The production sink is a JDBC
table (:func:`eventlens.sinks.jdbc.append_batch`); the default here is a
Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.messages import decode_countries
from eventlens.sinks.outputs import AppendOnceTable
from eventlens.streaming.runner import run_available
from eventlens.streaming.state import BatchState

SEEN = T.StructType([T.StructField("recv_seq", T.LongType())])
COUNTRY = T.StructType([T.StructField("country_id", T.LongType()),
                        T.StructField("country_msg", T.StringType())])


class CountryFeedCopy:
    def __init__(self, spark: SparkSession, work_dir: str, jdbc: dict | None = None):
        self.spark = spark
        self.state = BatchState(spark, f"{work_dir}/state")
        self.table = AppendOnceTable(spark, f"{work_dir}/table")
        self.ids = AppendOnceTable(spark, f"{work_dir}/ids")
        self.jdbc = jdbc

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lo, hi = batch.agg(F.min("recv_seq"), F.max("recv_seq")).first()
        seen = self.ids.read(SEEN, before=batch_id).where(F.col("recv_seq").between(lo, hi))
        fresh = batch.join(seen, "recv_seq", "left_anti")
        decoded = decode_countries(fresh.dropDuplicates(["recv_seq"])).persist()
        accepted = decoded.filter(F.col("reject").isNull()).select("country_id", "country_msg")
        if self.jdbc:
            from eventlens.sinks.jdbc import append_batch
            append_batch(accepted, batch_id, job="country_feed", **self.jdbc)
        else:
            self.table.append(accepted, batch_id)
        self.state.write("rejects", decoded.filter(F.col("reject").isNotNull()).select(
            "recv_seq", F.col("reject").alias("reason"), "value"), batch_id)
        self.ids.append(decoded.select("recv_seq"), batch_id)
        decoded.unpersist()

    def rows(self) -> DataFrame:
        return self.table.read(COUNTRY)


def run_country_copy(feed_stream: DataFrame, job: CountryFeedCopy, checkpoint: str) -> None:
    run_available(feed_stream.writeStream.foreachBatch(job.process), checkpoint)
