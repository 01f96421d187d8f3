"""Helpers that cut a topic table into arrival-ordered files for stream tests."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F


def split_by_arrival(spark, table_path: str, name: str, parts: int, order: str = "recv_seq",
                     extra_rows=None) -> str:
    """Write ``parts`` files holding consecutive arrival ranges; return the folder.

    File modification times follow arrival order, so a file source with
    ``maxFilesPerTrigger=1`` reads one range per micro-batch.
    """
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(table_path)
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)])
                       .alias("q")).first()["q"]
    cut = F.lit(0)
    for b in bounds:
        cut = cut + (F.col(order) > b).cast("int")
    df.withColumn("_part", cut).repartition(1).write.partitionBy("_part").parquet(f"{work}/split")
    src = f"{work}/src"
    os.makedirs(src)
    for i, folder in enumerate(sorted(glob.glob(f"{work}/split/_part=*"),
                                      key=lambda p: int(p.rsplit("=", 1)[1]))):
        target = f"{src}/{name}_{i:03d}.parquet"
        shutil.copy(glob.glob(f"{folder}/*.parquet")[0], target)
        os.utime(target, (1_000 + i, 1_000 + i))
    return src
