"""Replay-safe sinks, versioned tables and user-defined aggregate / flat map helpers."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from eventlens.operators.custom import custom_aggregate, flat_map
from eventlens.sinks.files import VersionedTable
from eventlens.sinks.outputs import AppendOnceTable
from eventlens.sinks.upsert import LatestWinsTable


def _t(s):
    return dt.datetime(2026, 3, 2, 0, 0, s)


def test_latest_wins_table_ignores_replays_and_stale_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = spark.createDataFrame([("SZ", 1, 10, "keep"), ("BJ", 0, 5, "old")],
                                    "city_code string, level int, timestamp long, city_name string")
    sink = LatestWinsTable(spark, root, ["city_code"], "window_end", ["level", "timestamp"])
    sink.initialize(current)
    schema = "city_code string, window_end timestamp, level int, timestamp long"
    b1 = spark.createDataFrame([("SZ", _t(10), 2, 100), ("SZ", _t(15), 1, 150)], schema)
    b2 = spark.createDataFrame([("SZ", _t(20), 0, 200), ("NEW", _t(20), 2, 7)], schema)
    for delivery, batch in enumerate([b1, b2, b1, b1], start=1):  # b1 replayed after b2
        sink.apply(batch, delivery)
    got = {r["city_code"]: tuple(r) for r in sink.read().collect()}
    assert got == {"SZ": ("SZ", 0, 200, "keep"), "BJ": ("BJ", 0, 5, "old"),
                   "NEW": ("NEW", 2, 7, None)}


def test_versioned_table_rewrites_a_version_and_keeps_empty_ones(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, root)
    table.write(spark.range(3), 1)
    table.write(spark.range(5), 1)  # replay of version 1 replaces it
    table.write(spark.range(0), 2)  # an empty version still counts
    assert table.versions() == [1, 2]
    assert table.read(1).count() == 5 and table.read().count() == 0


def test_append_once_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = AppendOnceTable(spark, root)
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "id long, msg string")
    table.append(rows, 0)
    table.append(rows, 0)  # the same batch delivered twice
    table.append(rows.limit(1), 1)
    assert table.read("id long, msg string").count() == 3


def test_custom_aggregate_and_flat_map(spark):
    df = spark.createDataFrame([("SZ", 6, 1), ("SZ", 5, 2), ("BJ", 60, 3)],
                               "city string, n int, seq long")
    agg = custom_aggregate(df, ["city"], {"total": F.sum("n"), "last": F.max_by("n", "seq")},
                           {"level": F.when(F.col("total") > 50, 2).when(F.col("total") > 10, 1)
                            .otherwise(0), "last": F.col("last")})
    assert {tuple(r) for r in agg.collect()} == {("SZ", 1, 5), ("BJ", 2, 60)}
    native = flat_map(df, F.array(F.struct(F.col("n").alias("v")),
                                  F.struct((F.col("n") * 10).alias("v"))), keep=["city"])
    assert native.count() == 6

    def double(pdf):
        return pdf.assign(n=pdf["n"] * 2)[["city", "n"]]
    assert sorted(r["n"] for r in flat_map(df, double, "city string, n int").collect()) == [10, 12, 120]
