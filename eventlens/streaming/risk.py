"""The city risk stream: case topic -> sliding city windows -> risk level -> city documents.

Like :mod:`eventlens.streaming.sales`, a ``foreachBatch`` job that reproduces
the batch result of :mod:`eventlens.plans.cases` for any micro-batch split:

* replays are recognised by per-partition offsets;
* the clock is the greatest record time of earlier valid reports, carried
  across batches and extended inside a batch by a distributed prefix maximum;
* open windows keep their running sum and the payload time of their latest
  arrival; a window is emitted once the clock minus three seconds passes its
  end, and the rest when the input ends;
* each city document is partially updated (level and timestamp; other fields
  kept) only by a window ending later than the one it already reflects, which
  a small ``applied`` table records - so replays and late deliveries never
  move a city back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.levels import risk_level
from eventlens.functions.messages import decode_cases
from eventlens.operators.lateness import arrival_clock, is_late, sliding
from eventlens.operators.latest import merge_upsert, newest_updates
from eventlens.plans.cases import CLOCK_LAG_MS, SLIDE_MS, WINDOW_MS
from eventlens.streaming.consumed import OFFSETS, advance_offsets, new_records
from eventlens.streaming.runner import run_available
from eventlens.streaming.sales import CLOCK
from eventlens.streaming.state import BatchState

WINDOWS = T.StructType([T.StructField("city_code", T.StringType()),
                        T.StructField("window_start", T.TimestampType()),
                        T.StructField("window_end", T.TimestampType()),
                        T.StructField("total", T.LongType()),
                        T.StructField("last", T.StructType([
                            T.StructField("recv_seq", T.LongType()),
                            T.StructField("timestamp", T.LongType())]))])
APPLIED = T.StructType([T.StructField("city_code", T.StringType()),
                        T.StructField("window_end", T.TimestampType())])


def newer_city_windows(applied: DataFrame, windows: DataFrame) -> DataFrame:
    """Per city, its latest window, kept only when it ends after the one already applied."""
    return newest_updates(applied, windows.select("city_code", "window_end", "level", "timestamp"),
                          ["city_code"], "window_end")


def apply_city_windows(docs: DataFrame, applied: DataFrame, newer: DataFrame,
                       replace: bool = False) -> tuple[DataFrame, DataFrame]:
    """Documents and applied-window table after applying the newer window results.

    ``newer`` comes from :func:`newer_city_windows`.  A partial update keeps
    the documents' other fields; ``replace`` swaps whole documents.
    """
    docs_after = merge_upsert(docs, newer, ["city_code"], ["level", "timestamp"], replace=replace)
    applied_after = (applied.join(newer.select("city_code"), ["city_code"], "left_anti")
                     .unionByName(newer.select("city_code", "window_end")))
    return docs_after, applied_after


class CityRiskJob:
    """State and sink of one city risk stream (see module docstring)."""

    def __init__(self, spark: SparkSession, work_dir: str, initial_docs: DataFrame,
                 size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS, lag_ms: int = CLOCK_LAG_MS,
                 replace: bool = False):
        self.spark = spark
        self.state = BatchState(spark, f"{work_dir}/state")
        self.initial_docs = initial_docs
        self.size_ms, self.slide_ms, self.lag_ms = size_ms, slide_ms, lag_ms
        self.replace = replace

    def _emit(self, batch_id: int, closed: DataFrame, finished: bool = False) -> None:
        docs = self.state.read_before("docs", batch_id, self.initial_docs.schema,
                                      self.initial_docs)
        applied = self.state.read_before("applied", batch_id, APPLIED)
        rows = closed.select("city_code", "window_end", risk_level(F.col("total")).alias("level"),
                             F.col("last.timestamp").alias("timestamp"))
        # one row per updated city; cached because both tables below are built from it
        newer = newer_city_windows(applied, rows).persist()
        docs_after, applied_after = apply_city_windows(docs, applied, newer, self.replace)
        self.state.write("closed" if finished else "docs", docs_after, batch_id)
        if not finished:
            self.state.write("applied", applied_after, batch_id)
        newer.unpersist()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        offsets = self.state.read_before("offsets", batch_id, OFFSETS)
        windows = self.state.read_before("windows", batch_id, WINDOWS)
        row = self.state.read_before("clock", batch_id, CLOCK).first()
        clock_before = row["clock_ms"] if row else None

        records = new_records(batch, offsets)
        # decode once: the clock scan, the window sums and the quarantine all reuse it
        decoded = decode_cases(records).withColumn("valid", F.col("reject").isNull()).persist()
        stats = decoded.agg(F.min("recv_seq").alias("lo"), F.max("recv_seq").alias("hi"),
                            F.count(F.lit(1)).alias("n"),
                            F.max(F.when(F.col("valid"), F.unix_millis("record_time"))).alias("m")
                            ).first()
        bounds = (stats["lo"], stats["hi"], int(stats["n"]))
        clocked = arrival_clock(decoded, F.when(F.col("valid"), F.col("record_time")),
                                "recv_seq", out="_clock", bounds=bounds)
        clock_ms = F.greatest(F.unix_millis(F.col("_clock")), F.lit(clock_before).cast("long"))
        members = sliding(clocked.filter(F.col("valid")), "record_time", self.size_ms,
                          self.slide_ms)
        ontime = members.filter(~is_late(F.col("window_end"), F.timestamp_millis(clock_ms),
                                         self.lag_ms))
        fresh = ontime.groupBy("city_code", "window_start", "window_end").agg(
            F.sum("count").cast("long").alias("total"),
            F.max(F.struct(F.col("recv_seq"), F.col("timestamp"))).alias("last"))
        # open windows after this batch; cached because emission and state both read it
        merged = (windows.unionByName(fresh)
                  .groupBy("city_code", "window_start", "window_end")
                  .agg(F.sum("total").alias("total"), F.max("last").alias("last"))).persist()
        batch_max = stats["m"]
        clock_after = max([c for c in (clock_before, batch_max) if c is not None], default=None)
        closed_flag = (F.lit(False) if clock_after is None else
                       F.unix_millis("window_end") <= F.lit(clock_after - self.lag_ms))
        self._emit(batch_id, merged.filter(closed_flag))
        self.state.write("windows", merged.filter(~closed_flag), batch_id)
        self.state.write("offsets", advance_offsets(offsets, decoded), batch_id)
        self.state.write("clock", self.spark.createDataFrame([(clock_after,)], CLOCK), batch_id)
        self.state.write("rejects", decoded.filter(~F.col("valid")).select(
            "recv_seq", F.col("reject").alias("reason"), "value"), batch_id)
        merged.unpersist()
        decoded.unpersist()

    def finish(self) -> None:
        """End of input: emit every open window, apart from the batches' own tables.

        The outcome holds until another batch is processed; that one goes on from the open windows.
        """
        last = self.state.last_version("clock")
        batch_id = (last if last is not None else -1) + 1
        windows = self.state.read_before("windows", batch_id, WINDOWS)
        self._emit(batch_id, windows, finished=True)

    def documents(self) -> DataFrame:
        return self.state.latest_or_closed("docs").select(*self.initial_docs.columns)


def run_city_risk(spark: SparkSession, cases_stream: DataFrame, job: CityRiskJob,
                  checkpoint: str, finish: bool = True) -> None:
    run_available(cases_stream.writeStream.foreachBatch(job.process), checkpoint)
    if finish:
        job.finish()
