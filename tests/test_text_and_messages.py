"""Log text files as rows, and rows as keyless JSON messages."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from eventlens.sinks.kafka import as_messages, write_topic_files
from eventlens.sources.logs import read_log_text


def test_every_line_of_a_large_log_has_its_own_id(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.log", "b.log"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.writelines("the same line\n" for _ in range(30_000))
    lines = read_log_text(spark, folder)
    assert lines.count() == lines.select("line_id").distinct().count() == 60_000


def test_rows_as_keyless_messages(spark):
    df = spark.createDataFrame([(1, None, "x")], "orderId long, userId int, address string")
    msg = as_messages(df).collect()[0]
    assert msg["key"] is None and json.loads(msg["value"]) == {"orderId": 1, "address": "x"}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    write_topic_files(df.withColumn("value", F.lit("v")), path, value_col="value")
    assert spark.read.json(path).first()["value"] == "v"
