"""Jobs over raw topic records: union, metadata, replay collapse, rejects, country copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.messages import decode_cases, decode_countries, decode_orders
from eventlens.sources.tables import read_table
from eventlens.sources.topics import RECORD_ID, distinct_records, records_with_copies

TOPIC_COLUMNS = ["recv_seq", "topic_partition", "partition_offset", "record_time", "value"]


def tag_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.select(F.lit(topic).alias("topic"), *TOPIC_COLUMNS)


def union_topics(*tagged: DataFrame) -> DataFrame:
    """Merge streams of one record shape, keeping every row (duplicates included)."""
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other)
    return out


def record_metadata(records: DataFrame, topic: str) -> DataFrame:
    """Each distinct record's metadata with its text and UTF-8 size."""
    return distinct_records(records).select(
        F.lit(topic).alias("topic"), "recv_seq", "topic_partition", "partition_offset",
        "record_time", F.octet_length("value").cast("int").alias("value_bytes"), "value")


def reject_rows(decoded: DataFrame, topic: str, record_id: list[str]) -> DataFrame:
    """The distinct rejects; replays are removed last, so that only rejects are shuffled."""
    return distinct_records(decoded.filter(F.col("reject").isNotNull()), record_id).select(
        F.lit(topic).alias("topic"), "recv_seq", F.col("reject").alias("reason"), "value")


def message_rejects_from(orders: DataFrame, cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Every message its job cannot decode, with topic and reason."""
    return union_topics(
        reject_rows(decode_orders(orders), "order", RECORD_ID),
        reject_rows(decode_cases(cases), "case", RECORD_ID),
        reject_rows(decode_countries(countries), "country", ["recv_seq"]))


def country_rows(feed: DataFrame) -> DataFrame:
    """Accepted country messages, one row per distinct ``recv_seq`` (resends kept)."""
    return distinct_records(decode_countries(feed).filter(F.col("reject").isNull()), ["recv_seq"])


# ---------------------------------------------------------------- jobs on a folder of tables

def topic_record_union(spark: SparkSession, root: str) -> DataFrame:
    return union_topics(tag_topic(read_table(spark, root, "order_log"), "order"),
                        tag_topic(read_table(spark, root, "case_log"), "case"))


def case_record_metadata(spark: SparkSession, root: str) -> DataFrame:
    return record_metadata(read_table(spark, root, "case_log"), "case")


def order_replay_collapse(spark: SparkSession, root: str) -> DataFrame:
    recs = records_with_copies(read_table(spark, root, "order_log"))
    return recs.select("topic_partition", "partition_offset", "recv_seq", "record_time", "value",
                       "copies")


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All rejects, written to the quarantine table (one folder per topic) and read back."""
    from eventlens.plans.outputs import written
    rejects = message_rejects_from(read_table(spark, root, "order_log"),
                                   read_table(spark, root, "case_log"),
                                   read_table(spark, root, "country_feed"))
    return written(spark, rejects, "quarantine", partition_col="topic")


def country_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return country_rows(read_table(spark, root, "country_feed")).select("country_id",
                                                                        "country_msg")
