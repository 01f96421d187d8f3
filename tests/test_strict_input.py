"""Messages that only look right, late closings, and streams over folders and out-of-order feeds."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.functions.messages import decode_cases, decode_orders
from eventlens.operators.scan import Scan, keyed_scan
from eventlens.plans import orders, streams
from eventlens.sources.topics import FEED_SCHEMA, TOPIC_SCHEMA, arrival_id
from eventlens.streaming.copy import CountryFeedCopy
from eventlens.streaming.sales import ProductSalesJob
from tests.oracle import normalized

ORDER = '{"address":"a","amount":1.5,"goodsId":1,"orderId":%s,"payTime":"2026-03-02 10:00:04.9","userId":3}'


def records(spark, values):
    return spark.createDataFrame([(i, 0, i, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_text_after_the_object_and_integer_text_with_a_newline_are_rejected(spark):
    good = ORDER % 7
    bad = [good + ' {"x":2}', good + " junk}", good + "," + good, good + "] , [" + good, good + ',"x":{}', ORDER % '"123\\n"']
    rows = decode_orders(records(spark, [good, f" {good}\n", *bad])).orderBy("recv_seq").collect()
    assert [r["reject"] is None for r in rows] == [True, True] + [False] * len(bad)


def test_only_json_numbers_count_as_numbers_in_text(spark):
    want = {"6": 6, "6.9": 6, "-2": -2, "6d": 0, "0x1p3": 0, "x": 0, "1e2": 100}
    rows = decode_cases(records(spark, ['{"city_code":"QH","count":"%s","timestamp":1}' % t for t in want])
                        ).orderBy("recv_seq").collect()
    assert [r["count"] for r in rows] == list(want.values())
    exact = '{"city_code":"QH","count":1,"timestamp":"9007199254740993"}'
    assert decode_cases(records(spark, [exact])).first()["timestamp"] == 9007199254740993


def test_input_after_two_closings_is_not_lost(spark, data_root):
    sf = f"{data_root}/sf0.001"
    topic = spark.read.parquet(f"{sf}/order_log.parquet")
    middle = topic.approxQuantile("recv_seq", [0.5], 0.01)[0]
    job = ProductSalesJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                          spark.read.parquet(f"{sf}/goods_sale_current.parquet"))
    job.process(topic.where(F.col("recv_seq") <= middle), 0)
    job.finish()
    job.finish()
    job.process(topic.where(F.col("recv_seq") > middle), 1)
    job.finish()
    rows = lambda df: normalized(tuple(r) for r in df.collect())
    assert rows(job.sales_table()) == rows(orders.product_sales(spark, sf))


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    for name in ("country_feed", "area_deltas"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(12).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = lambda df: normalized(tuple(r) for r in df.collect())
    assert rows(streams.country_feed_copy(spark, str(tmp_path))) == rows(streams.country_feed_copy(spark, sf)) != []
    assert (streams.running_sum_processing_ttl(spark, str(tmp_path)).count()
            == streams.running_sum_processing_ttl(spark, sf).count() > 0)


def test_alerts_by_processing_time_wait_for_their_timers(spark, tmp_path):
    schema = "seq long, area_key string, delta int, ts_ms long, task_index int"
    spark.createDataFrame([(1, "AA", 150, 10_000_000, 0), (2, "BB", 1, 5, 0)], schema).write.parquet(
        f"{tmp_path}/area_deltas.parquet")
    assert [r["area_key"] for r in streams.sustained_alerts_processing_time(spark, str(tmp_path)).collect()] == ["AA"]


def test_messages_with_lower_arrival_ids_are_copied_once(spark):
    job = CountryFeedCopy(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    feed = lambda *ids: spark.createDataFrame(
        [(i, None, '{"country_id":"%d","country_msg":"m"}' % i) for i in ids], FEED_SCHEMA)
    for batch, ids in enumerate([(10, 12), (5, 10), (11,), ()]):
        job.process(feed(*ids), batch)
    job.process(feed(5, 10), 1)  # a retried batch
    assert sorted(r["country_id"] for r in job.rows().collect()) == [5, 10, 11, 12]


def test_arrival_ids_tell_partitions_apart_and_follow_time(spark):
    rows = spark.sql("SELECT timestamp_millis(t) t, p, o FROM VALUES (1000, 0, 5L), (1000, 1, 5L), (1001, 0, 3000000L), (1002, 0, 6L) AS v(t, p, o)")
    ids = [r[0] for r in rows.select(arrival_id(F.col("t"), F.col("p"), F.col("o"))).collect()]
    assert ids == sorted(set(ids))


@pytest.mark.parametrize("rows_per_chunk", [2, 100])
def test_previous_values_keep_nulls_for_any_number_of_ranges(spark, rows_per_chunk):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 3), (4, None), (5, 5)], "seq long, v int")
    scan = [Scan("before", "prev", F.col("v"))]
    out = keyed_scan(df.withColumn("k", F.lit("a")), ["k"], "seq", scan, rows_per_chunk=rows_per_chunk)
    assert [r["before"] for r in out.orderBy("seq").collect()] == [None, 1, None, 3, None]
    empty = keyed_scan(df.withColumn("k", F.lit("a")).where("false"), ["k"], "seq", scan)
    assert dict(empty.dtypes)["before"] == "int" and empty.count() == 0
