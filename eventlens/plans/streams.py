"""Stream jobs run over a folder of tables: start, drain what is available, read back.

Each function runs the Structured Streaming form of a job on the topic table
(one file source), keeping checkpoints and state under a fresh folder of the
session's checkpoint root, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import running
from eventlens.operators.buffered import complete_groups, numbered_rows
from eventlens.operators.rules import codes_as_of, with_rules
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table
from eventlens.sources.topics import read_topic_stream, stream_path
from eventlens.streaming import expiry
from eventlens.streaming.carried import CarriedState
from eventlens.streaming.timed import TimedAlerts


def product_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the product sales stream over the order topic; return the sales table."""
    from eventlens.streaming.sales import ProductSalesJob, run_product_sales
    work = new_work_dir(spark, "sales")
    job = ProductSalesJob(spark, work, read_table(spark, root, "goods_sale_current"))
    run_product_sales(spark, read_topic_stream(spark, root, "order_log"), job,
                      f"{work}/checkpoint")
    return job.sales_table()


def product_sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Run the product sales stream over the order topic; return its quarantine table."""
    from eventlens.streaming.sales import ProductSalesJob, run_product_sales
    work = new_work_dir(spark, "sales")
    job = ProductSalesJob(spark, work, read_table(spark, root, "goods_sale_current"))
    run_product_sales(spark, read_topic_stream(spark, root, "order_log"), job,
                      f"{work}/checkpoint", finish=False)
    return job.rejects()


def city_risk_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the city risk stream over the case topic; return the city documents."""
    from eventlens.streaming.risk import CityRiskJob, run_city_risk
    work = new_work_dir(spark, "risk")
    job = CityRiskJob(spark, work, read_table(spark, root, "city_risk_docs"))
    run_city_risk(spark, read_topic_stream(spark, root, "case_log"), job, f"{work}/checkpoint")
    return job.documents()


def _deltas_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "area_deltas").schema
    return spark.readStream.schema(schema).parquet(stream_path(root, "area_deltas"))


def _alerts_by_processing_time(spark: SparkSession, root: str, kind: str) -> DataFrame:
    from eventlens.streaming.alerts import alert_stream
    from eventlens.streaming.runner import run_until_quiet
    threshold = 3 if kind == "sustained" else 100
    hold_ms = 10_000
    work = new_work_dir(spark, f"{kind}-alerts")
    out = alert_stream(_deltas_stream(spark, root), kind, threshold, hold_ms,
                       processing_time=True)
    # every timer set by the last rows comes due within the hold time
    run_until_quiet(out.writeStream.format("parquet").option("path", f"{work}/alerts"),
            f"{work}/checkpoint", quiet_s=hold_ms / 1000 + 2)
    return spark.read.schema("area_key string, alert_ms long").parquet(f"{work}/alerts")


def sustained_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Areas where a change of at least 3 is not followed by a lower one within ten seconds; kept across restarts."""
    work = work or new_work_dir(spark, "sustained-alerts")
    return TimedAlerts(spark, work, cumulative=False, threshold=3).run(_deltas_stream(spark, root))


def cumulative_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Areas whose total is above 100 when a ten-second timer expires; totals and timers are kept across restarts."""
    work = work or new_work_dir(spark, "cumulative-alerts")
    return TimedAlerts(spark, work, cumulative=True, threshold=100).run(_deltas_stream(spark, root))


def sustained_alerts_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Sustained-value alerts with processing-time timers (wall-clock dependent)."""
    return _alerts_by_processing_time(spark, root, "sustained")


def cumulative_alerts_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative-total alerts with processing-time timers (wall-clock dependent)."""
    return _alerts_by_processing_time(spark, root, "cumulative")


def country_feed_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the country topic: append each accepted message once; return the copied rows."""
    from eventlens.sources.topics import FEED_SCHEMA
    from eventlens.streaming.copy import CountryFeedCopy, run_country_copy
    work = new_work_dir(spark, "country-copy")
    job = CountryFeedCopy(spark, work)
    stream = read_topic_stream(spark, root, "country_feed", schema=FEED_SCHEMA)
    run_country_copy(stream, job, f"{work}/checkpoint")
    return job.rows()


def city_risk_wall_clock_live(spark: SparkSession, root: str) -> DataFrame:
    """Run the wall-clock city risk stream until the topic's windows are closed; return the documents.

    The first batch takes in the topic; the heartbeat then moves the
    watermark to the wall clock, which closes the topic's windows in the
    following batches.
    """
    from eventlens.streaming.live import LiveCityRisk, heartbeat, live_windows
    from eventlens.streaming.runner import run_until_quiet
    work = new_work_dir(spark, "live-risk")
    job = LiveCityRisk(spark, work, read_table(spark, root, "city_risk_docs"))
    windows = live_windows(read_topic_stream(spark, root, "case_log"), heartbeat(spark))
    run_until_quiet(windows.writeStream.outputMode("append").foreachBatch(job.process),
                f"{work}/checkpoint")
    return job.documents()


def _carried(spark: SparkSession, root: str, label: str, operator, keys: list[str], state: list[str],
             work: str | None, stream: DataFrame | None = None, record: list[str] | None = None) -> CarriedState:
    """Take in what the stream has to offer; with the ``work`` folder of an earlier run, go on from there."""
    work = work or new_work_dir(spark, label)
    job = CarriedState(spark, f"{work}/state", operator, keys, state, record=record)
    job.run(_deltas_stream(spark, root) if stream is None else stream, f"{work}/checkpoint")
    return job


def running_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each area's running total and the length of its history, kept across restarts."""
    job = _carried(spark, root, "history", lambda rows, carried: running.running_sum_history(rows, carried=carried),
                   ["area_key"], ["total", "history_len"], work)
    return job.rows().select("seq", "area_key", "total", "history_len")


def running_entries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running totals per area and task, kept across restarts."""
    keys = ["area_key", "task_index"]
    job = _carried(spark, root, "entries", lambda rows, carried: running.running_sum(
        rows.where("task_index is not null"), keys=keys, carried=carried), keys, ["total"], work)
    return job.rows().select("seq", "area_key", "task_index", "total")


def running_reduced(spark: SparkSession, root: str, work: str | None = None, op: str = "sum") -> DataFrame:
    """Each area's changes folded with ``op``, kept across restarts."""
    job = _carried(spark, root, "reduced", lambda rows, carried: running.running_reduce(rows, op=op, carried=carried),
                   ["area_key"], ["value"], work)
    return job.rows().select("seq", "area_key", "value")


def running_accumulated(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each area's accumulator (key, sum of changes) after every row, kept across restarts."""
    fields = {"acc_key": ("last", F.col("area_key")), "acc_sum": ("sum", F.col("delta").cast("long"))}
    result = {"result_key": F.col("acc_key"), "result_value": F.col("acc_sum")}
    job = _carried(spark, root, "accumulated", lambda rows, carried: running.running_aggregate(
        rows, "area_key", "seq", fields, result, required=["area_key", "delta"], carried=carried),
        ["area_key"], list(fields), work)
    return job.rows().select("seq", "result_key", "result_value")


def running_expiring(spark: SparkSession, root: str, work: str | None = None, ttl_ms: int = 60_000) -> DataFrame:
    """Each area's running total since its last silence of ``ttl_ms`` or more, kept across restarts."""
    job = _carried(spark, root, "expiring", lambda rows, carried: running.running_sum_ttl(
        rows, ttl_ms=ttl_ms, carried=carried), ["area_key"], ["total", "ts_ms"], work)
    return job.rows().select("seq", "area_key", "delta", "total")


def running_sum_processing_ttl(spark: SparkSession, root: str, work: str | None = None,
                               ttl_ms: int = 60_000) -> DataFrame:
    """Running totals whose state expires ``ttl_ms`` after its last write by processing time, kept across restarts."""
    job = _carried(spark, root, "expiring-sums", lambda rows, carried: expiry.running_sum_expiring(
        rows, carried, ttl_ms), ["area_key"], expiry.STATE, work)
    return job.rows().select("seq", "area_key", "delta", "total")


def enriched_by_rules(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each change with the code its area had when it arrived; the rule table is kept across restarts."""
    facts = _deltas_stream(spark, root).where("area_key is not null").select("seq", "area_key", "delta", "ts_ms")
    rules = read_table(spark, root, "area_rules")
    merged = with_rules(facts, spark.readStream.schema(rules.schema).parquet(stream_path(root, "area_rules")))
    job = _carried(spark, root, "enriched", codes_as_of, ["area_key"], ["code"], work, merged, ["seq", "_is_rule"])
    return job.rows().where("not _is_rule").select("seq", "code", "delta", "ts_ms")


def _released(spark: SparkSession, root: str, work: str | None, shard: str, stream: DataFrame, n: int) -> DataFrame:
    job = _carried(spark, root, "released", lambda rows, carried: numbered_rows(rows, carried, shard),
                   [shard], ["_number"], work, stream)
    rows = job.rows()
    return complete_groups(rows, rows.groupBy(shard).agg(F.max("_number").alias("_rows")), shard, n).select(
        "seq", shard, "area_key", "delta", "group_no")


def released_groups(spark: SparkSession, root: str, work: str | None = None, n: int = 10) -> DataFrame:
    """Changes released per task in groups of ``n``; the rest stay buffered, across restarts too."""
    return _released(spark, root, work, "task_index", _deltas_stream(spark, root), n)


def released_groups_by_shard(spark: SparkSession, root: str, work: str | None = None, n: int = 10,
                             shards: int = 2) -> DataFrame:
    """The same with tasks dealt to ``shards`` buffers."""
    shard = F.pmod(F.col("task_index"), F.lit(shards)).cast("int")
    return _released(spark, root, work, "shard", _deltas_stream(spark, root).withColumn("shard", shard), n)
