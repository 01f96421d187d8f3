"""Which records of a topic a job has consumed, as ranges of offsets.

A topic may deliver records again, and in any order, so the highest offset seen doesn't tell
whether a lower one was. Offsets are dense, so what was consumed is a few ranges for every
CHUNK of offsets, however many records there were.  Chunks keep a busy partition spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.joins import lookup_join
from eventlens.sources.topics import RECORD_ID

CHUNK = 1 << 18

RANGE = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
OFFSETS = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("chunk", T.LongType()),
                        T.StructField("ranges", T.ArrayType(RANGE))])


def _chunk() -> Column:
    return F.floor(F.col("partition_offset") / CHUNK).alias("chunk")


def new_records(batch: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row for each record of ``batch`` that lies in none of the consumed ``offsets``."""
    met = lookup_join(batch.select("*", _chunk()), offsets, ["topic_partition", "chunk"], "left")
    seen = F.exists("ranges", lambda r: F.col("partition_offset").between(r["first"], r["last"]))
    return met.filter(~F.coalesce(seen, F.lit(False))).select(batch.columns).dropDuplicates(RECORD_ID)


def advance_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """``offsets`` with those of ``records``; ranges that touch become one."""
    at = F.col("partition_offset")
    spans = offsets.select("topic_partition", "chunk", F.inline("ranges")).unionByName(
        records.select("topic_partition", _chunk(), at.alias("first"), at.alias("last")))
    by_first = Window.partitionBy("topic_partition", "chunk").orderBy("first", "last")
    before = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    merged = (spans.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(by_first))
              .groupBy("topic_partition", "chunk", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return merged.groupBy("topic_partition", "chunk").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
