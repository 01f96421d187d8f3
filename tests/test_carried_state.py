"""Jobs with carried state, stopped and started again, give what the batch forms give for all rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators import running
from eventlens.plans import areas, streams
from eventlens.streaming import expiry
from eventlens.streaming.carried import CarriedState

JOBS = {
    streams.running_history: areas.area_running_history,
    streams.running_entries: areas.area_running_map,
    streams.running_reduced: areas.area_running_reduce,
    streams.running_accumulated: areas.area_running_aggregate,
    streams.running_expiring: areas.area_running_sum_ttl,
    streams.enriched_by_rules: areas.enrich_with_rules_as_of,
    streams.released_groups: areas.buffered_release,
    streams.released_groups_by_shard: areas.buffered_release_tagged,
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarted_jobs_match_the_batch_form(spark, data_root, job):
    source = f"{data_root}/sf0.001"
    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    deltas = spark.read.parquet(f"{source}/area_deltas.parquet")
    cut = deltas.agg(F.percentile_approx("seq", 0.4)).first()[0]

    def deliver(rows):
        for name in ("area_deltas", "area_rules"):
            (spark.read.parquet(f"{source}/{name}.parquet").where(rows).coalesce(1)
             .write.mode("append").parquet(f"{root}/{name}.parquet"))

    deliver(F.col("seq") <= cut)
    job(spark, root, work)
    deliver(F.col("seq") > cut - 50)  # some rows come again
    want = JOBS[job](spark, source)
    assert _rows(job(spark, root, work).select(want.columns)) == _rows(want)


@pytest.mark.parametrize("operator, state", [
    (running.running_sum_floored, ["total"]),
    (running.running_extremes, ["min_delta", "max_delta", "min_seq", "max_seq"]),
    (running.running_risk_level, ["total"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_batches_delivered_again_change_nothing(spark, operator, state):
    rows = [(i, "ab"[i % 3 == 0], (i * 7) % 11 - 6) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, area_key string, delta int")
    job = CarriedState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                       lambda batch, carried: operator(batch, carried=carried), ["area_key"], state)
    for batch_id, low, high in [(0, 0, 15), (1, 15, 30), (1, 15, 30), (2, 30, 40)]:
        job.process(df.where((F.col("seq") >= low) & (F.col("seq") < high)), batch_id)
    want = operator(df)
    assert _rows(job.rows().select(want.columns)) == _rows(want)


def test_a_row_with_a_lower_id_counts_when_it_arrives(spark):
    job = CarriedState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                       lambda batch, carried: running.running_sum(batch, carried=carried), ["area_key"], ["total"])
    for batch_id, rows in enumerate([[(10, "a", 1), (10, "a", 1)], [(5, "a", 2), (10, "a", 1)], [(11, "b", 4)], []]):
        job.process(spark.createDataFrame(rows, "seq long, area_key string, delta int"), batch_id)
    assert _rows(job.rows().select("seq", "total")) == [(10, 1), (11, 4), (5, 3)]


def test_totals_expire_by_the_clock_and_lose_no_row(spark, monkeypatch):
    clock = iter([1_000, 60_999, 121_000])
    monkeypatch.setattr(expiry.time, "time_ns", lambda: next(clock) * 1_000_000)
    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for rows in [[(10, "a", 1), (11, "b", 1)], [(5, "a", 2), (10, "a", 1)], [(12, "a", 4), (13, "a", 8)]]:
        (spark.createDataFrame(rows, "seq long, area_key string, delta int").coalesce(1)
         .write.mode("append").parquet(f"{root}/area_deltas.parquet"))
        found = streams.running_sum_processing_ttl(spark, root, work)
    assert _rows(found.select("seq", "total")) == [(10, 1), (11, 1), (12, 4), (13, 12), (5, 3)]
