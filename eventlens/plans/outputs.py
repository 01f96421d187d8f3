"""Writing a job's outputs to the work folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import new_work_dir
from eventlens.sinks.files import write_partitioned


def written(spark: SparkSession, df: DataFrame, label: str,
            partition_col: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under a fresh work folder and return the table."""
    path = f"{new_work_dir(spark, label)}/{label}"
    if partition_col:
        write_partitioned(df, path, partition_col, static_overwrite=True)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def with_side_output(spark: SparkSession, good: DataFrame, side: DataFrame,
                     label: str, source: DataFrame | None = None) -> DataFrame:
    """Write ``good`` and ``side`` (rejects, late rows) as two tables; return the first.

    ``source``, when given, is the cached frame both were cut from; it is
    released once both tables are written.
    """
    written(spark, side, f"{label}_side")
    good_out = written(spark, good, label)
    if source is not None:
        source.unpersist()
    return good_out
