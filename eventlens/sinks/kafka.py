"""Publishing rows as keyless JSON messages (needs the Kafka connector jar)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """``key`` NULL and ``value`` = the row as JSON (NULL fields omitted), unless given."""
    value = F.col(value_col) if value_col else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.lit(None).cast("binary").alias("key"), value.cast("string").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, value_col: str | None = None) -> None:
    """Batch write of the messages to a topic."""
    (as_messages(df, value_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_topic_files(df: DataFrame, path: str, value_col: str | None = None) -> None:
    """The same messages as a file table (for environments without a broker)."""
    as_messages(df, value_col).write.mode("append").json(path)
