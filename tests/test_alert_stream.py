"""Event-time alert streams keep timers across micro-batches and fire silent keys."""

import os
import tempfile

from pyspark.sql import types as T

from eventlens.streaming.alerts import cumulative_alert_stream, sustained_alert_stream
from eventlens.streaming.runner import run_available
from tests.test_alerts import CUMULATIVE, SUSTAINED

BASE = 1_772_409_600_000  # trace times start here (ms)
SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("area_key", T.StringType()),
                       T.StructField("delta", T.IntegerType()), T.StructField("ts_ms", T.LongType()),
                       T.StructField("task_index", T.IntegerType())])


def _write_batches(spark, traces):
    """One file per trace position, so each micro-batch holds one row per key."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    steps = {}
    for n, (trace, _) in enumerate(traces):
        for i, item in enumerate(trace.split(",")):
            t, v = item.split(":")
            steps.setdefault(i, []).append((100 * n + i, f"K{n}", int(v), BASE + int(t) * 1000, 0))
    last = max(steps) + 1
    # two sentinel batches: the first moves the watermark, the second runs with it
    steps[last] = [(10_000, "SENTINEL", 0, BASE + 1_000_000, 0)]
    steps[last + 1] = [(10_001, "SENTINEL", 0, BASE + 1_000_001, 0)]
    for i in sorted(steps):
        path = f"{src}/b{i:03d}"
        spark.createDataFrame(steps[i], SCHEMA).coalesce(1).write.parquet(path)
    return src


def _run(spark, op, traces):
    src = _write_batches(spark, traces)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    run_available(op(stream).writeStream.format("parquet").option("path", f"{work}/out"),
                  f"{work}/ck")
    got = {}
    for r in spark.read.parquet(f"{work}/out").collect():
        got.setdefault(r["area_key"], []).append((r["alert_ms"] - BASE) // 1000)
    return got


def test_sustained_stream(spark):
    got = _run(spark, sustained_alert_stream, SUSTAINED)
    for n, (_, expected) in enumerate(SUSTAINED):
        assert sorted(got.get(f"K{n}", [])) == expected


def test_cumulative_stream(spark):
    got = _run(spark, cumulative_alert_stream, CUMULATIVE)
    for n, (_, expected) in enumerate(CUMULATIVE):
        assert sorted(got.get(f"K{n}", [])) == expected
