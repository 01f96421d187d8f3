"""File-table writers.

``VersionedTable`` is a table kept as Parquet under ``<root>/version=N``.  Each
write produces a whole new version in its own folder; readers take the highest
*complete* version (one whose folder holds the ``_SUCCESS`` marker Spark writes
when a job commits), so a crash mid-write never exposes half a table.  Writing
version N again replaces exactly that folder, which makes a re-run of the same
micro-batch id rewrite the same version instead of adding a second copy - the
replay safety an upserting ``foreachBatch`` sink needs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
_VERSION_DIR = re.compile(rf"^{VERSION}=(\d+)$")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions present under the root, ascending."""
        fs, root = _filesystem(self.spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            match = _VERSION_DIR.match(status.getPath().getName())
            if status.isDirectory() and match and fs.exists(
                    status.getPath().suffix("/_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION}={int(version)}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no version written under {self.root}")
        return self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                      static_overwrite: bool = True,
                      max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``df`` as one folder per partition value.

    Rows are rebalanced by the partition value first (the ``rebalance`` hint:
    adaptive execution clusters each value into few files and splits a value
    too large for one task), so folders do not get one small file per input
    partition; files hold at most ``max_records_per_file`` rows.
    ``static_overwrite`` empties the whole table first, so partitions whose
    value no longer occurs disappear (a full refresh); otherwise only the
    partitions present in ``df`` are replaced.
    """
    mode = "static" if static_overwrite else "dynamic"
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).format(fmt).save(path))
