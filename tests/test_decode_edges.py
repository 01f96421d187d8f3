"""Order message decoding on hand-made odd messages (all invented for the test)."""

import datetime as dt
from decimal import Decimal

from eventlens.functions.messages import decode_countries, decode_orders
from eventlens.sources.topics import FEED_SCHEMA, TOPIC_SCHEMA

BASE = ('"address":"x","amount":1.5,"goodsId":%s,"orderId":%s,"payTime":%s,"userId":7')


def _orders(spark, values):
    rows = [(i, 0, i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    return {r["recv_seq"]: r for r in decode_orders(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}


def test_ids_times_and_rejects(spark):
    values = [
        "{" + BASE % ('"2"', '"123"', '"2026-03-02 10:00:04.9"') + "}",   # quoted integers
        "{" + BASE % ("1", "1.0", '"2026-03-02 10:00:04"') + "}",          # fractional id
        "{" + BASE % ("null", "5", '"2026-03-02 10:00:04"') + "}",         # null product
        "{" + BASE % ("1", "5", '"2026-03-02T10:00:04"') + "}",            # ISO time
        "{" + BASE % ("1", "5", '"n/a"') + "}",
        "{" + BASE % ("1", "5", '"2026-03-02 10:00:04.1234"') + "}",       # four digits
        "{" + BASE % ("1", "5", '"2026-03-02 10:00:04.12"') + "}",
        '[{"goodsId":1}]', '{"goodsId":1', None, '  {"goodsId":1,"payTime":"2026-03-02 10:00:04"} ',
        '{"goodsId":"x1","orderId":1,"payTime":"2026-03-02 10:00:04"}',
        '{"goodsId":99999999999,"payTime":"2026-03-02 10:00:04"}',
        '{"goodsId":1,"amount":12345678901.1234567891,"payTime":"2026-03-02 10:00:04"}',
    ]
    got = _orders(spark, values)
    assert (got[0]["goodsId"], got[0]["orderId"], got[0]["reject"]) == (2, 123, None)
    assert got[0]["rt"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 0, 4, 900000)
    assert got[1]["reject"] == "bad_id"
    assert got[2]["reject"] == "no_goods"
    assert [got[i]["reject"] for i in (3, 4, 5)] == ["bad_time"] * 3
    assert got[6]["rt"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 0, 4, 120000)
    assert [got[i]["reject"] for i in (7, 8, 9)] == ["not_json"] * 3
    assert got[10]["reject"] is None and got[10]["goodsId"] == 1
    assert got[11]["reject"] == "bad_id" and got[12]["reject"] == "bad_id"
    assert got[13]["amount"] == Decimal("12345678901.1234567891")


def test_country_ids(spark):
    values = ['{"country_id":"17","country_msg":"a"}', '{"country_id":17}', '{"country_id":"c17"}',
              '{"country_msg":"no id"}', '{"country_id":null,"country_msg":"x"}', "oops"]
    rows = [(i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    got = {r["recv_seq"]: (r["country_id"], r["country_msg"], r["reject"])
           for r in decode_countries(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert got[0] == (17, "a", None) and got[1] == (17, None, None)
    assert [got[i][2] for i in (2, 3, 4, 5)] == ["bad_id", "bad_id", "bad_id", "not_json"]
