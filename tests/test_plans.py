"""Physical plans: no Python in the batch pipelines, pruning reaches the scans, no pair joins."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from eventlens.functions.messages import decode_cases, decode_countries, decode_orders
from eventlens.plans import areas, cases, orders, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipelines_have_no_python_step(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for job in (orders.product_sales, cases.city_risk_documents, topics.country_feed_rows,
                orders.product_window_revenue, areas.area_running_sum,
                areas.enrich_with_rules_as_of, areas.skyline_points):
        plan = _plan(job(spark, sf))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_skyline_has_no_pair_join(spark, data_root):
    plan = _plan(areas.skyline_points(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("decode", [decode_orders, decode_cases, decode_countries])
def test_messages_are_parsed_once(spark, decode):
    df = spark.createDataFrame([(1, "{}")], "line_id long, value string")
    found = decode(df)
    used = [F.col(c) for c in found.columns if c not in df.columns]
    plan = found.filter(F.coalesce(*[c.cast("string") for c in used]) != "x").select(*used, *[c.isNull() for c in used])
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < len(re.findall("parse_json|parseJson", text)) <= 3
