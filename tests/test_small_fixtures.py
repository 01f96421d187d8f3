"""Hand-made inputs for log parsing, statistics, rules, buffering and skyline."""

import tempfile
from eventlens.operators.buffered import release_full_groups
from eventlens.operators.rules import enrich_as_of, enrich_latest, rule_table
from eventlens.operators.skyline import skyline

PREFIX = "2020-06-30 22:07:20.581 [thread] INFO  logger - "


def test_rules_final_and_as_of(spark):
    # order: fact SZ, rule (SZ,0), rule (BJ,1), fact SZ, fact BJ, rule (SZ,5), fact SZ
    facts = spark.createDataFrame([(1, "SZ", 1, 0), (4, "SZ", 1, 0), (5, "BJ", 1, 0), (7, "SZ", 1, 0)],
                                  "seq long, area_key string, delta int, ts_ms long")
    rules = spark.createDataFrame([(2, "SZ", 0, 0), (3, "BJ", 1, 0), (6, "SZ", 5, 0)],
                                  "seq long, area_key string, code int, ts_ms long")
    as_of = {r["seq"]: r["code"] for r in enrich_as_of(facts, rules).collect()}
    assert [as_of[s] for s in (1, 4, 5, 7)] == [None, 0, 8, 5]
    final = {r["seq"]: r["code"] for r in enrich_latest(facts, rule_table(rules)).collect()}
    assert [final[s] for s in (1, 4, 5, 7)] == [5, 5, 8, 5]


def test_buffered_release_keeps_the_remainder(spark):
    df = spark.createDataFrame([(i, "SZ", i, 0) for i in range(1, 26)],
                               "seq long, area_key string, delta int, task_index int")
    out = release_full_groups(df, "task_index", "seq", 10)
    assert sorted(r["seq"] for r in out.collect()) == list(range(1, 21))
    more = df.unionByName(spark.createDataFrame([(i, "SZ", i, 0) for i in range(26, 31)],
                                                df.schema))
    assert max(r["group_no"] for r in release_full_groups(more, "task_index", "seq", 10).collect()) == 3


def test_skyline_points(spark):
    pts = [(1, 5, 0), (2, 1, 2), (3, 5, 3), (4, 4, 6), (5, 7, 5), (6, 9, 0)]
    df = spark.createDataFrame(pts, "point_id long, x int, y int")
    assert sorted((r["x"], r["y"]) for r in skyline(df).collect()) == [(4, 6), (7, 5), (9, 0)]
    twice = df.unionByName(spark.createDataFrame([(7, 7, 5)], df.schema))
    assert sorted((r["x"], r["y"]) for r in skyline(twice).collect()) == [(4, 6), (9, 0)]
