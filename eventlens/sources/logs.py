"""Application log lines as a table of text rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@F.pandas_udf(LongType())
def _place(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each row's place in its file block; a task reads a block's lines in order, one after the other."""
    last, rows = None, 0
    for block in blocks:
        place = block.groupby(block).cumcount() + (block == last) * rows
        if len(block):
            last, rows = block.iloc[-1], place.iloc[-1] + 1
        yield place


def _with_ids(lines: DataFrame) -> DataFrame:
    """Lines with an id made of their file, the block of it that they were read in, and their place there.

    Every line is an event of its own, also one that repeats another's text.  A task that runs again, or a second
    reading with the same ``spark.sql.files.maxPartitionBytes``, gives each line the same id.  Only a hash of the block
    goes through Python, not the text.
    """
    block = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return lines.select(F.xxhash64(block, _place(block)).alias("line_id"),
                        F.col("value"), F.current_timestamp().alias("received_at"))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text log files as ``line_id, value, received_at`` rows."""
    return _with_ids(spark.read.text(path))


def read_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """New log files in ``path`` as a stream of rows stamped with their arrival time."""
    return _with_ids(spark.readStream.text(path))
