"""Hand-made case reports: lenient decoding, levels and sliding windows."""

import datetime as dt
from eventlens.functions.messages import decode_cases
from eventlens.plans.cases import apply_city_levels, case_memberships, city_windows
from eventlens.sources.topics import TOPIC_SCHEMA


def _rec(seq, second, value):
    return (seq, 0, seq, dt.datetime(1970, 1, 1, 0, 0, 0) + dt.timedelta(seconds=second), value)


def test_lenient_counts_and_rejects(spark):
    values = ['{"city_code":"SZ","count":"6","timestamp":1}', '{"city_code":"SZ","count":6.9,"timestamp":1}',
              '{"city_code":"SZ","count":true,"timestamp":1}', '{"city_code":"SZ","count":"x","timestamp":1}',
              '{"city_code":"SZ","count":null,"timestamp":1}', '{"city_code":null,"count":1,"timestamp":"7.5"}',
              '{"city_code":"SZ","count":"6"}', '{"city_code":"SZ","count":1,"timestamp":1', None]
    df = spark.createDataFrame([_rec(i, 100, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    got = {r["recv_seq"]: (r["city_code"], r["count"], r["timestamp"], r["reject"])
           for r in decode_cases(df).collect()}
    assert [got[i][1] for i in range(5)] == [6, 6, 1, 0, 0]
    assert got[5] == ("null", 1, 7, None)
    assert got[6][3] == "missing_field" and got[7][3] == "not_json" and got[8][3] == "not_json"


def test_sliding_windows_and_final_document(spark):
    rows = [_rec(1, 101, '{"city_code":"SZ","count":6,"timestamp":9000}'),
            _rec(2, 106, '{"city_code":"SZ","count":5,"timestamp":8000}')]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    windows = city_windows(case_memberships(df))
    got = {(r["window_start"].replace(tzinfo=None).second + 60 * r["window_start"].minute,
            r["total"], r["level"], r["timestamp"]) for r in windows.collect()}
    assert got == {(95, 6, 0, 9000), (100, 11, 1, 8000), (105, 5, 0, 8000)}
    docs = spark.createDataFrame([("SZ", 2, 1, "Shenzhen", "loader"), ("BJ", 1, 2, None, "x")],
                                 "city_code string, level int, timestamp long, city_name string, "
                                 "updated_by string")
    out = {r["city_code"]: tuple(r) for r in apply_city_levels(docs, windows).collect()}
    assert out == {"SZ": ("SZ", 0, 8000, "Shenzhen", "loader"), "BJ": ("BJ", 1, 2, None, "x")}
