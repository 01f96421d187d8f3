"""Property tests of the scan-based operators against direct sequential models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators import running as R
from eventlens.operators.skyline import skyline

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["SZ", "BJ", "KT"]), st.integers(-30, 60),
              st.integers(0, 200_000)), min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(i * 3 + 1, k, d, t, 0) for i, (k, d, t) in enumerate(rows)]
    return data, spark.createDataFrame(
        data, "seq long, area_key string, delta int, ts_ms long, task_index int")


@SETTINGS
@given(rows=rows_strategy, chunk=st.sampled_from([2, 5, 1000]))
def test_floored_and_ttl_sums(spark, rows, chunk):
    data, df = _frame(spark, rows)
    floored, ttl, state = {}, {}, {}
    for seq, k, d, t, _ in data:
        f, tot, last = state.get(k, (0, 0, None))
        f = max(f + d, 0)
        tot = d if last is None or t - last >= 60_000 else tot + d
        state[k] = (f, tot, t)
        floored[seq], ttl[seq] = f, tot
    got = {r["seq"]: r["total"] for r in R.running_sum_floored(df, rows_per_chunk=chunk).collect()}
    assert got == floored
    got = {r["seq"]: r["total"] for r in R.running_sum_ttl(df, rows_per_chunk=chunk).collect()}
    assert got == ttl


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=30),
       chunk=st.sampled_from([3, 1000]))
def test_skyline_matches_pairwise_definition(spark, points, chunk):
    data = [(i, x, y) for i, (x, y) in enumerate(points)] + [(999, None, 4)]
    df = spark.createDataFrame(data, "point_id long, x int, y int")
    got = {r["point_id"] for r in skyline(df, rows_per_chunk=chunk).collect()}
    valid = [p for p in data if p[1] is not None]
    want = {p[0] for p in valid
            if not any(q[0] != p[0] and q[1] >= p[1] and q[2] >= p[2] for q in valid)}
    assert got == want


events_strategy = st.lists(
    st.tuples(st.booleans(), st.sampled_from(["SZ", "BJ", "sz"]), st.integers(0, 99)),
    min_size=1, max_size=30)


@SETTINGS
@given(events=events_strategy, chunk=st.sampled_from([2, 7, 1000]))
def test_as_of_enrichment_matches_replay(spark, events, chunk):
    from eventlens.operators.rules import enrich_as_of
    facts, rules = [], []
    for seq, (is_rule, key, v) in enumerate(events, start=1):
        (rules if is_rule else facts).append((seq, key, v, 0))
    if not facts:
        return
    fdf = spark.createDataFrame(facts, "seq long, area_key string, delta int, ts_ms long")
    rdf = spark.createDataFrame(rules, "seq long, area_key string, code int, ts_ms long")
    got = {r["seq"]: r["code"] for r in enrich_as_of(fdf, rdf, rows_per_chunk=chunk).collect()}
    table, want = {}, {}
    for seq, (is_rule, key, v) in enumerate(events, start=1):
        if is_rule:
            table[key] = 8 if key == "BJ" else v
        else:
            want[seq] = table.get(key)
    assert got == want
