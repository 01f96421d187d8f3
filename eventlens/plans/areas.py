"""Jobs over the keyed change stream (``area_deltas``) and its rule stream (``area_rules``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import running as R
from eventlens.operators.buffered import release_full_groups
from eventlens.operators.rules import enrich_as_of, enrich_latest, rule_table
from eventlens.operators.skyline import skyline
from eventlens.sources.tables import read_table


def _deltas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_deltas")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_rules")


def area_running_sum(spark: SparkSession, root: str) -> DataFrame:
    return R.running_sum(_deltas(spark, root)).select("seq", "area_key", "delta", "total")


def area_running_sum_floored(spark: SparkSession, root: str) -> DataFrame:
    return R.running_sum_floored(_deltas(spark, root)).select("seq", "area_key", "delta", "total")


def area_running_extremes(spark: SparkSession, root: str) -> DataFrame:
    return R.running_extremes(_deltas(spark, root)).select(
        "seq", "area_key", "min_delta", "max_delta", "min_seq", "max_seq")


def area_running_sum_ttl(spark: SparkSession, root: str, ttl_ms: int = 60_000) -> DataFrame:
    return R.running_sum_ttl(_deltas(spark, root), ttl_ms=ttl_ms).select(
        "seq", "area_key", "delta", "total")


def area_running_history(spark: SparkSession, root: str) -> DataFrame:
    return R.running_sum_history(_deltas(spark, root)).select(
        "seq", "area_key", "total", "history_len")


def area_running_map(spark: SparkSession, root: str) -> DataFrame:
    """Running total per map entry: key ``area_key``, entry ``task_index``."""
    df = _deltas(spark, root).filter(F.col("task_index").isNotNull())
    return R.running_sum(df, keys=["area_key", "task_index"]).select(
        "seq", "area_key", "task_index", "total")


def area_running_reduce(spark: SparkSession, root: str, op: str = "sum") -> DataFrame:
    return R.running_reduce(_deltas(spark, root), op=op).select("seq", "area_key", "value")


def area_running_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Accumulator (key, count): add keeps the row's key and adds its delta; result returns both."""
    out = R.running_aggregate(
        _deltas(spark, root), "area_key", "seq",
        accumulators={"_acc_key": ("last", F.col("area_key")),
                      "_acc_count": ("sum", F.col("delta").cast("long"))},
        result={"result_key": F.col("_acc_key"), "result_value": F.col("_acc_count")},
        required=["area_key", "delta"])
    return out.select("seq", "result_key", "result_value")


def area_running_risk_level(spark: SparkSession, root: str) -> DataFrame:
    return R.running_risk_level(_deltas(spark, root)).select("seq", "area_key", "total", "level")


def rule_table_latest(spark: SparkSession, root: str) -> DataFrame:
    return rule_table(_rules(spark, root))


def enrich_with_final_rules(spark: SparkSession, root: str) -> DataFrame:
    facts = _deltas(spark, root).filter(F.col("area_key").isNotNull()).dropDuplicates(["seq"])
    out = enrich_latest(facts, rule_table(_rules(spark, root)))
    return out.select("seq", "code", "delta", "ts_ms")


def enrich_with_rules_as_of(spark: SparkSession, root: str) -> DataFrame:
    facts = _deltas(spark, root).filter(F.col("area_key").isNotNull()).select(
        "seq", "area_key", "delta", "ts_ms")
    return enrich_as_of(facts, _rules(spark, root)).select("seq", "code", "delta", "ts_ms")


def delta_rule_connect(spark: SparkSession, root: str) -> DataFrame:
    """Two differently shaped streams mapped into one ``(seq, kind, area_key, value, ts_ms)`` stream."""
    deltas = _deltas(spark, root).select("seq", F.lit("delta").alias("kind"), "area_key",
                                         F.col("delta").alias("value"), "ts_ms")
    rules = _rules(spark, root).select("seq", F.lit("rule").alias("kind"), "area_key",
                                       F.col("code").alias("value"), "ts_ms")
    return deltas.unionByName(rules)


def buffered_release(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    out = release_full_groups(_deltas(spark, root), "task_index", "seq", n)
    return out.select("seq", "task_index", "area_key", "delta", "group_no")


def buffered_release_tagged(spark: SparkSession, root: str, n: int = 10,
                            shards: int = 2) -> DataFrame:
    df = _deltas(spark, root).withColumn("shard", F.pmod(F.col("task_index"), F.lit(shards)))
    out = release_full_groups(df, "shard", "seq", n)
    return out.select("seq", F.col("shard").cast("int").alias("shard"), "area_key", "delta",
                      "group_no")


def skyline_points(spark: SparkSession, root: str) -> DataFrame:
    return skyline(read_table(spark, root, "points")).select("point_id", "x", "y")


def sustained_value_alert(spark: SparkSession, root: str) -> DataFrame:
    from eventlens.operators.alerts import sustained_value_alerts
    return sustained_value_alerts(_deltas(spark, root))


def cumulative_delta_alert(spark: SparkSession, root: str) -> DataFrame:
    from eventlens.operators.alerts import cumulative_delta_alerts
    return cumulative_delta_alerts(_deltas(spark, root))
