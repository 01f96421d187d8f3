"""Streaming jobs equal their batch forms for any split into micro-batches, and resume."""

import os
import tempfile

from eventlens.plans import cases, orders
from eventlens.sources.topics import TOPIC_SCHEMA
from eventlens.streaming.ingest import ingest_available, read_ingested
from eventlens.streaming.risk import CityRiskJob, run_city_risk
from eventlens.streaming.sales import ProductSalesJob, run_product_sales
from tests.oracle import normalized
from tests.streams_util import split_by_arrival


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _stream(spark, src, files_per_batch=1):
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(src))


def test_product_sales_stream_equals_batch(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    want = _rows(orders.product_sales(spark, sf))
    src = split_by_arrival(spark, f"{sf}/order_log.parquet", "order_log", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = ProductSalesJob(spark, work, spark.read.parquet(f"{sf}/goods_sale_current.parquet"))
    run_product_sales(spark, _stream(spark, src), job, f"{work}/ckpt")
    assert _rows(job.sales_table()) == want


def test_city_risk_stream_equals_batch_after_restart(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    want = _rows(cases.city_risk_documents(spark, sf))
    src = split_by_arrival(spark, f"{sf}/case_log.parquet", "case_log", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.read.parquet(f"{sf}/city_risk_docs.parquet")
    # first run sees two files and stops without closing windows
    hidden = sorted(os.listdir(src))[2:]
    for f in hidden:
        os.rename(f"{src}/{f}", f"{work}/{f}")
    run_city_risk(spark, _stream(spark, src), CityRiskJob(spark, work, docs), f"{work}/ckpt",
                  finish=False)
    for i, f in enumerate(hidden):
        os.rename(f"{work}/{f}", f"{src}/{f}")
        os.utime(f"{src}/{f}", (2_000 + i, 2_000 + i))
    job = CityRiskJob(spark, work, docs)  # a restarted process
    run_city_risk(spark, _stream(spark, src), job, f"{work}/ckpt")
    assert _rows(job.documents()) == want


def test_topic_ingest_lands_each_record_once_across_restarts(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    src = split_by_arrival(spark, f"{sf}/case_log.parquet", "case_log", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(3):
        ingest_available(spark, src, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    got = read_ingested(spark, f"{work}/table")
    want = spark.read.parquet(f"{sf}/case_log.parquet").dropDuplicates(
        ["topic_partition", "partition_offset"])
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_replayed_micro_batch_changes_nothing(spark, data_root):
    """Delivering the same micro-batch twice (a foreachBatch retry) gives the same table."""
    sf = os.path.join(data_root, "sf0.001")
    want = _rows(orders.product_sales(spark, sf))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = ProductSalesJob(spark, work, spark.read.parquet(f"{sf}/goods_sale_current.parquet"))
    batch = spark.read.parquet(f"{sf}/order_log.parquet")
    job.process(batch, 0)
    job.process(batch, 0)  # retried batch id
    job.process(batch, 1)  # the same records delivered again as a new batch
    job.finish()
    assert _rows(job.sales_table()) == want


def test_country_copy_appends_each_message_once(spark, data_root):
    from eventlens.plans.topics import country_rows
    from eventlens.sources.topics import FEED_SCHEMA
    from eventlens.streaming.copy import CountryFeedCopy, run_country_copy
    sf = os.path.join(data_root, "odd")
    src = split_by_arrival(spark, f"{sf}/country_feed.parquet", "country_feed", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(src))
    for _ in range(2):  # the second run resumes and must append nothing
        job = CountryFeedCopy(spark, work)
        run_country_copy(stream, job, f"{work}/ckpt")
    want = country_rows(spark.read.parquet(f"{sf}/country_feed.parquet")).select(
        "country_id", "country_msg")
    assert _rows(job.rows()) == _rows(want)
