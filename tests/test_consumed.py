"""Records may arrive in any order and again; each counts once."""

import random

from eventlens.plans import topics
from eventlens.sources.topics import RECORD_ID
from eventlens.streaming import consumed
from eventlens.streaming.ingest import ingest_available, read_ingested
from eventlens.streaming.sales import ProductSalesJob


def test_ranges_hold_exactly_the_records_seen(spark, monkeypatch):
    monkeypatch.setattr(consumed, "CHUNK", 16)
    rng, seen = random.Random(3), set()
    offsets = spark.createDataFrame([], consumed.OFFSETS)
    for _ in range(4):
        ids = [(rng.randint(0, 2), rng.randint(0, 60)) for _ in range(50)]
        batch = spark.createDataFrame(ids, "topic_partition int, partition_offset long")
        fresh = [tuple(r) for r in consumed.new_records(batch, offsets).collect()]
        assert len(fresh) == len(set(fresh)) and set(fresh) == set(ids) - seen
        offsets = spark.createDataFrame(consumed.advance_offsets(offsets, batch).collect(), consumed.OFFSETS)
        seen |= set(ids)
        held = [(r.topic_partition, i) for r in offsets.collect() for s in r.ranges for i in range(s.first, s.last + 1)]
        assert sorted(held) == sorted(seen)
    assert sum(len(r.ranges) for r in offsets.collect()) < len(seen) / 2


def test_later_offsets_first(spark, data_root, tmp_path):
    orders = spark.read.parquet(f"{data_root}/odd/order_log.parquet")
    middle = orders.approxQuantile("partition_offset", [0.5], 0.01)[0]
    high, low = orders.where(f"partition_offset > {middle}"), orders.where(f"partition_offset <= {middle}")
    job = ProductSalesJob(spark, str(tmp_path), spark.read.parquet(f"{data_root}/odd/goods_sale_current.parquet"))
    for n, batch in enumerate((high, low, high)):
        job.process(batch, n)
    got = [tuple(r) for r in job.rejects().select(RECORD_ID).collect()]
    want = topics.message_rejects(spark, f"{data_root}/odd").where("topic = 'order'").count()
    assert len(got) == len(set(got)) == want > 0

    for n, part in enumerate((high, low, high)):
        part.coalesce(1).write.parquet(str(tmp_path / "topic" / str(n)))
        ingest_available(spark, str(tmp_path / "topic" / "*"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    rows = read_ingested(spark, str(tmp_path / "table"))
    assert rows.count() == rows.select(RECORD_ID).distinct().count() == orders.select(RECORD_ID).distinct().count()
