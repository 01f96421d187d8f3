"""Six hand-made orders on one day: windows, lateness and product names.

Arrivals (pay time, product, amount): a short fraction, the last instant of a
window, the first instant of the next, an out-of-order but on-time row, a row
that closes the first window, and a late row delivered after it.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal


from eventlens.plans.orders import on_time_windows, order_arrivals, revenue_by_window
from eventlens.sources.topics import TOPIC_SCHEMA
from eventlens.streaming.runner import run_available
from eventlens.streaming.windows import product_windows_stream

ORDERS = [
    ("2020-07-01 10:00:00.5", 0, "10.00"),
    ("2020-07-01 10:00:04.999", 0, "5.50"),
    ("2020-07-01 10:00:05.0", 0, "7.00"),
    ("2020-07-01 10:00:03.12", 2, "999.99"),
    ("2020-07-01 10:00:08.0", 1, "1.00"),
    ("2020-07-01 10:00:02.0", 0, "100.00"),
]


def _records(spark, orders=ORDERS, start=1):
    rows = []
    for i, (pay, goods, amount) in enumerate(orders, start=start):
        value = ('{"address":"深圳市","amount":%s,"goodsId":%d,"orderId":%d,"payTime":%s,"userId":99}'
                 % (amount, goods, 90 + i, json.dumps(pay)))
        rows.append((i, 0, i, dt.datetime(2020, 7, 1, 10, 0, 0), value))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _t(sec):
    return dt.datetime(2020, 7, 1, 10, 0, sec)


EXPECTED = {(0, "蛋糕", Decimal("15.5"), _t(0)), (2, "生鲜", Decimal("999.99"), _t(0)),
            (0, "蛋糕", Decimal("7"), _t(5)), (1, "鲜花", Decimal("1"), _t(5))}


def _norm(rows):
    return {(r[0], r[1], r[2].normalize(), r[3].replace(tzinfo=None)) for r in rows}


def test_on_time_windows_drop_the_late_row(spark):
    got = _norm(tuple(r) for r in on_time_windows(order_arrivals(_records(spark))).collect())
    assert got == EXPECTED


def test_plain_batch_sum_keeps_the_late_row(spark):
    got = {(r["goodsId"], r["window_start"].replace(tzinfo=None)): r["amount"]
           for r in revenue_by_window(_records(spark)).collect()}
    assert got[(0, _t(0))] == Decimal("115.5")


def test_native_stream_with_late_row_two_batches_later(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # one micro-batch per arrival; an empty batch before the late row, then a
    # sentinel far ahead so that every window closes
    batches = [[o] for o in ORDERS[:5]] + [[], [ORDERS[5]],
                                          [("2020-07-01 10:01:00.0", 1, "0.00")],
                                          [("2020-07-01 10:02:00.0", 1, "0.00")]]
    seq = 0
    for n, batch in enumerate(batches):
        recs = _records(spark, batch, start=seq + 1) if batch else spark.createDataFrame([], TOPIC_SCHEMA)
        seq += len(batch)
        recs.coalesce(1).write.parquet(f"{src}/b{n:03d}")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    run_available(product_windows_stream(stream).writeStream.format("parquet")
                  .option("path", f"{out}/w"), f"{out}/ck")
    got = _norm(tuple(r) for r in spark.read.parquet(f"{out}/w").collect()
                if r["rowtime"].replace(tzinfo=None) < _t(59))
    assert got == EXPECTED
