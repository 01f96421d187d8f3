"""Topic records: the rows a message broker hands to a consumer.

A topic table has ``recv_seq`` (arrival id), ``topic_partition``,
``partition_offset``, ``record_time`` and ``value`` (the message text).  A
record is identified by ``(topic_partition, partition_offset)``; a row that
repeats an earlier record is a replay of the same delivery and is dropped,
whereas a producer resend is a new record with its own offset and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.tables import table_path

RECORD_ID = ["topic_partition", "partition_offset"]

TOPIC_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def distinct_records(records: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """One row per record: replayed deliveries of a record collapse to one.

    Replays are full copies of the record, so any copy may be kept.  The
    aggregate runs partially before the shuffle, so repeated copies cost
    little network even when a record is replayed many times.
    """
    return records.dropDuplicates(record_id or RECORD_ID)


def records_with_copies(records: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """Distinct records with ``copies``: how many input rows carried each."""
    key = record_id or RECORD_ID
    other = [c for c in records.columns if c not in key]
    return records.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in other], F.count(F.lit(1)).alias("copies"))


def stream_path(root: str, name: str) -> str:
    """Where a stream finds the table ``name``: the pattern matches a single file as well as a folder."""
    return f"{table_path(root, name)}*"


def read_topic_stream(spark: SparkSession, root: str, name: str,
                      schema: T.StructType = TOPIC_SCHEMA,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic table, one file or a folder of part files, as a streaming source.

    In production the same plans run on ``readStream.format('kafka')``; see
    :func:`read_kafka_topic`.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def arrival_id(time: Column, partition: Column, offset: Column) -> Column:
    """A long that orders records by broker time (ms), and tells those of one millisecond apart.

    The low 21 bits hold the partition (up to 1023) and the last 11 bits of the offset, so two records
    share an id only if one partition takes in over 2048 of them within a millisecond.
    """
    low = F.shiftleft(partition.cast("long") % 1024, 11) + offset % 2048
    return F.shiftleft(F.unix_millis(time), 21) + low


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic in the topic-table shape (needs the Kafka connector jar).

    The record position is kept in the streaming checkpoint, not a consumer
    group, so restarts resume exactly where the last committed batch ended.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        arrival_id(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("recv_seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("value"),
    )
