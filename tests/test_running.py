"""Running aggregates against a sequential model, on small hand-built rows."""

import random

from pyspark.sql import functions as F

from eventlens.operators import running as R
from eventlens.operators.scan import Scan, keyed_scan

SCHEMA = "seq long, area_key string, delta int, ts_ms long, task_index int"


def _rows(n=300, keys=("SZ", "BJ", "KT", "sz", "SZ "), seed=7):
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([500, 1000, 1000, 61_000, 120_000])
        key = rnd.choice(keys + (None,) if i % 37 == 0 else keys)
        delta = None if i % 53 == 0 else rnd.randint(-20, 60)
        rows.append((i * 10 + rnd.randint(0, 5), key, delta, t - rnd.choice([0, 0, 0, 5000]), i % 4))
    # exact copies of some rows (repeated deliveries)
    rows += [rows[5], rows[17], rows[17]]
    rnd.shuffle(rows)
    return rows


def _model(rows, step):
    seen, state, out = set(), {}, {}
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen or r[1] is None or r[2] is None:
            continue
        seen.add(r[0])
        state[r[1]], out[r[0]] = step(state.get(r[1]), r)
    return out


def _check(df, col, expected):
    got = {r["seq"]: r[col] for r in df.select("seq", col).collect()}
    assert got == expected


def test_fixture_running_sum(spark):
    rows = [(1, "SZ", 1, 0, 0), (2, "BJ", 10, 1000, 0), (3, "BJ", 10, 2000, 0),
            (4, "SZ", 1, 3000, 0), (5, "SZ", 1, 63000, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    _check(R.running_sum(df), "total", {1: 1, 2: 10, 3: 20, 4: 2, 5: 3})
    _check(R.running_sum_ttl(df), "total", {1: 1, 2: 10, 3: 20, 4: 2, 5: 1})
    _check(R.running_risk_level(df), "level", {1: 0, 2: 0, 3: 1, 4: 0, 5: 0})


def test_floored_example(spark):
    rows = [(i, "SZ", d, i, 0) for i, d in enumerate([-2, 10, -2, -20, 10])]
    df = spark.createDataFrame(rows, SCHEMA)
    _check(R.running_sum_floored(df), "total", {0: 0, 1: 10, 2: 8, 3: 0, 4: 10})


def test_scans_match_sequential_model_across_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for chunk in (7, 50, 10_000):
        _check(R.running_sum(df, rows_per_chunk=chunk), "total",
               _model(rows, lambda s, r: ((s or 0) + r[2],) * 2))
        _check(R.running_sum_floored(df, rows_per_chunk=chunk), "total",
               _model(rows, lambda s, r: (max((s or 0) + r[2], 0),) * 2))

        def ttl(s, r):
            total = r[2] if s is None or r[3] - s[1] >= 60_000 else s[0] + r[2]
            return (total, r[3]), total
        _check(R.running_sum_ttl(df, rows_per_chunk=chunk), "total", _model(rows, ttl))

        def extremes(s, r):
            if s is None:
                s = ((r[2], r[0]), (r[2], r[0]))
            lo = s[0] if s[0][0] <= r[2] else (r[2], r[0])
            hi = s[1] if s[1][0] >= r[2] else (r[2], r[0])
            return (lo, hi), (lo[0], hi[0], lo[1], hi[1])
        got = R.running_extremes(df, rows_per_chunk=chunk).select(
            "seq", F.struct("min_delta", "max_delta", "min_seq", "max_seq").alias("e"))
        _check(got, "e", {k: tuple(v) for k, v in _model(rows, extremes).items()})
        _check(R.running_sum_history(df, rows_per_chunk=chunk), "history_len",
               _model(rows, lambda s, r: ((s or 0) + 1,) * 2))


def test_global_scan_last_and_prev(spark):
    rows = [(i, None if i % 3 else i * 2) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, v long")
    out = keyed_scan(df, [], "seq", [Scan("last", "last", F.col("v")),
                                     Scan("prev", "prev", F.col("seq")),
                                     Scan("mx", "max", F.col("v"), inclusive=False)],
                     rows_per_chunk=6)
    got = {r["seq"]: (r["last"], r["prev"], r["mx"]) for r in out.collect()}
    for i in range(40):
        last = max((j * 2 for j in range(i + 1) if j % 3 == 0), default=None)
        mx = max((j * 2 for j in range(i) if j % 3 == 0), default=None)
        assert got[i] == (last, i - 1 if i else None, mx)


def test_number_rows_matches_a_global_sort(spark):
    from eventlens.operators.numbering import number_rows
    # made-up country/area names, including empty, one-letter, CJK and spaced values
    rows = [("china", "shenzhen"), ("china", "beijing"), ("brazil", "rio"), ("china", ""),
            ("china", "s"), ("china", "sz"), ("brazil", "Rio "), ("日本", "東京"), ("china", "深圳"),
            ("a", "b")]
    df = spark.createDataFrame(rows, "country string, area string")
    got = {(r["country"], r["area"]): r["id"] for r in number_rows(df, ["country", "area"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))
    assert got == {r: i + 1 for i, r in enumerate(ordered)}


def test_areas_with_one_prefix_are_numbered_in_many_tasks(spark):
    from eventlens.operators.numbering import number_rows
    areas = (spark.range(200_000).select(F.lit("china").alias("country"),
                                         F.format_string("district %06d", F.col("id")).alias("area"), "id"))
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1k")  # else so few bytes are sorted in one task
    try:
        numbered = number_rows(areas.repartition(4), ["country", "area"], out="place")
    finally:
        spark.conf.unset(smallest)
    assert numbered.where("place <> id + 1").count() == 0 and numbered.count() == 200_000
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 2 and max(sizes) < 100_000


def test_python_fold_matches_builtin_reduce(spark):
    rows = _rows(n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: r["value"] for r in R.running_fold(df, lambda a, b: a + b).collect()}
    want = {r["seq"]: r["value"] for r in R.running_reduce(df, op="sum").collect()}
    assert got == want
    got = {r["seq"]: r["value"] for r in R.running_fold(df, max).collect()}
    assert got == {r["seq"]: r["value"] for r in R.running_reduce(df, op="max").collect()}
