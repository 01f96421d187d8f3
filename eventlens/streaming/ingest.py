"""Resumable copies of a topic into file tables.

The source position lives in the checkpoint, and every micro-batch writes a folder of
its own, so a copy can be stopped at any time and restarted any number of times.  Records that are delivered
again are recognised by the ranges of offsets that were copied before: each record lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sinks.files import VersionedTable
from eventlens.sources.topics import TOPIC_SCHEMA, stream_path
from eventlens.streaming.consumed import OFFSETS, advance_offsets, new_records
from eventlens.streaming.runner import run_available
from eventlens.streaming.state import BatchState


def ingest_available(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                     pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Copy whatever has arrived in ``source_dir`` into the Parquet table at ``table_dir``, nothing decoded or filtered."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table, state = VersionedTable(spark, table_dir), BatchState(spark, f"{checkpoint}-consumed")

    def copy(batch: DataFrame, batch_id: int) -> None:
        offsets = state.read_before("offsets", batch_id, OFFSETS)
        table.write(new_records(batch, offsets), batch_id)
        state.write("offsets", advance_offsets(offsets, table.read(batch_id)), batch_id)

    run_available(reader.parquet(source_dir).writeStream.foreachBatch(copy), checkpoint)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    table = VersionedTable(spark, table_dir)
    written = [table.path(v) for v in table.versions()]
    return spark.read.schema(TOPIC_SCHEMA).parquet(*written) if written else spark.createDataFrame([], TOPIC_SCHEMA)


def land_lines_stream(lines: DataFrame) -> DataFrame:
    """Landed rows of a log-line stream (see :func:`eventlens.plans.logs.landing_rows`)."""
    from eventlens.plans.logs import landing_rows
    return landing_rows(lines)


def land_available(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint: str,
                   schema, pattern: str = "*.parquet") -> None:
    """Land the log lines that arrived in ``source_dir`` in hourly folders, resumably."""
    stream = land_lines_stream(
        spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(source_dir))
    writer = stream.writeStream.format("parquet").option("path", landing_dir).partitionBy(
        "partdate")
    run_available(writer, checkpoint)


def case_topic_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Copy the case topic into a file table, restart the copy, and read the table back."""
    from eventlens.session import new_work_dir
    work = new_work_dir(spark, "ingest")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        ingest_available(spark, stream_path(root, "case_log"), table, checkpoint)
    return read_ingested(spark, table).select(
        "recv_seq", "topic_partition", "partition_offset", "record_time", "value")


__all__ = ["case_topic_ingest", "ingest_available", "land_available", "read_ingested"]
