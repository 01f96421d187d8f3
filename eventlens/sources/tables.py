"""Reading named Parquet tables from a folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table (``<root>/<name>.parquet``).

    Every job reads its inputs here, so this is also where a session gets the
    settings the jobs rely on (UTC session time, checkpoint folder, the
    package on the Python workers); see :func:`eventlens.session.prepare`.
    """
    from eventlens.session import prepare
    prepare(spark)
    return spark.read.parquet(table_path(root, name))
