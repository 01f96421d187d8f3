"""Partition registration in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_partitioned_table(spark: SparkSession, name: str, schema: T.StructType,
                             partition_col: str, location: str, fmt: str = "parquet") -> None:
    """Declare an external table over ``location`` whose partitions are registered explicitly.

    Folders that exist but are not registered stay invisible to scans.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{_quote(location)}'")


def register_partitions(spark: SparkSession, name: str, partition_col: str,
                        values: list[str], location: str, per_statement: int = 500) -> list[str]:
    """Add each listed partition unless already present; repeating it changes nothing.

    Partitions are added in statements of up to ``per_statement`` partitions,
    so registering a long history costs few catalog round trips.
    """
    wanted = list(dict.fromkeys(values))
    root = _quote(location.rstrip("/"))
    for i in range(0, len(wanted), per_statement):
        specs = " ".join(
            f"PARTITION (`{partition_col}` = '{_quote(v)}') "
            f"LOCATION '{root}/{partition_col}={_quote(v)}'"
            for v in wanted[i:i + per_statement])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    return wanted
