"""Statements for databases, countries without a name, and sums that are too large."""

import tempfile
from decimal import Decimal

from eventlens.plans import orders
from eventlens.sinks import jdbc


def test_mysql_upsert_looks_at_the_stored_order_before_replacing_it():
    sql = jdbc.upsert_statement("jdbc:mysql://host/db", "sales", "staged", ["id", "at", "amount"], ["id"], "at")
    assert sql == ("INSERT INTO sales (id, at, amount) SELECT id, at, amount FROM staged ON DUPLICATE KEY UPDATE "
                   "sales.amount = IF(sales.at IS NULL OR VALUES(at) > sales.at, VALUES(amount), sales.amount), "
                   "sales.at = IF(sales.at IS NULL OR VALUES(at) > sales.at, VALUES(at), sales.at)")
    assert jdbc.upsert_statement("jdbc:h2:mem:x", "sales", "staged", ["id", "at"], ["id"], "at").startswith("MERGE")


def test_append_records_the_batch_beside_its_rows():
    assert jdbc.append_statements("t", "s", ["a", "b"], "it's", 3) == [
        "INSERT INTO applied_batches (job, batch_id) VALUES ('it''s', 3)",
        "INSERT INTO t (a, b) SELECT a, b FROM s"]


def test_a_window_sum_too_large_for_the_table_is_null(spark):
    rows = spark.createDataFrame(
        [(0, Decimal("9999999999999"), True, False)] * 2 + [(1, Decimal(5), True, False)],
        "goodsId int, amount decimal(23,10), valid boolean, late boolean").selectExpr("*", "timestamp'2024-01-01' window_start")
    assert {r["goodsId"]: r["amount"] for r in orders.on_time_windows(rows).collect()} == {0: None, 1: Decimal(5)}
