"""The per-row watermark scan gives the same answer however the arrival range is cut."""

import os

from pyspark.sql import functions as F

from eventlens.operators.lateness import arrival_clock


def test_arrival_clock_independent_of_chunking(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_log.parquet"))
    et = F.col("record_time")
    ref = {r["recv_seq"]: r["clock"] for r in arrival_clock(
        df, et, dedup_on=["topic_partition", "partition_offset"]).collect()}
    for chunk in (50, 333):
        got = {r["recv_seq"]: r["clock"] for r in arrival_clock(
            df, et, dedup_on=["topic_partition", "partition_offset"],
            rows_per_chunk=chunk).collect()}
        assert got == ref
    rows = sorted({(r["recv_seq"], r["record_time"]) for r in df.collect()})
    best, expected = None, {}
    for seq, t in rows:
        expected[seq] = best
        best = t if best is None or t > best else best
    assert ref == expected
