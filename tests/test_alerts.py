"""Alert traces: ``time:value`` for one key, default thresholds, times in seconds."""

import pytest

from eventlens.operators.alerts import cumulative_delta_alerts, sustained_value_alerts

SUSTAINED = [
    ("0:10", [10]),
    ("0:10,5:1", []),
    ("0:2,5:2", []),
    ("0:3,4:10,11:10", [10, 21]),
    ("0:10,5:1,6:10", [16]),
    ("0:10,10:1", [10]),
]
CUMULATIVE = [
    ("0:150", []),
    ("0:60,1:40", []),
    ("0:60,1:41", [11]),
    ("0:60,1:41,2:-2", []),
    ("0:60,1:41,2:10,3:-20,9:20", [11]),
    ("0:-5,1:101", [11]),
    ("0:60,1:41,12:150", [11]),
]


def _frame(spark, trace, key="SZ"):
    rows = []
    for i, item in enumerate(trace.split(",")):
        t, v = item.split(":")
        rows.append((i + 1, key, int(v), int(t) * 1000, 0))
    return rows


def _run(spark, op, traces):
    rows = []
    for n, (trace, _) in enumerate(traces):
        rows += [(s + 100 * n, f"K{n}", v, t, x) for s, _, v, t, x in _frame(spark, trace)]
    rows.append(rows[0])  # a repeated delivery counts once
    rows.append((999, None, 50, 0, 0))  # NULL keys are skipped
    df = spark.createDataFrame(rows, "seq long, area_key string, delta int, ts_ms long, task_index int")
    got = {}
    for r in op(df).collect():
        got.setdefault(r["area_key"], []).append(r["alert_ms"] // 1000)
    return {k: sorted(v) for k, v in got.items()}


@pytest.mark.parametrize("op,traces", [(sustained_value_alerts, SUSTAINED),
                                       (cumulative_delta_alerts, CUMULATIVE)])
def test_traces(spark, op, traces):
    got = _run(spark, op, traces)
    for n, (_, expected) in enumerate(traces):
        assert got.get(f"K{n}", []) == expected, traces[n]


def _model_alerts(pdf, machine_cls, threshold):
    """Direct sequential run of a machine over each key's rows in (ts, seq) order."""
    pdf = pdf.dropna(subset=["area_key", "delta"]).drop_duplicates("seq")
    out = set()
    for key, rows in pdf.sort_values(["ts_ms", "seq"]).groupby("area_key", sort=False):
        machine = machine_cls(threshold, 10_000)
        for t, v in zip(rows["ts_ms"].tolist(), rows["delta"].tolist()):
            out.update((key, a) for a in machine.step(int(t), int(v)))
        out.update((key, a) for a in machine.fire_until(None))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_sequential_model_on_tables(spark, data_root, folder):
    import os

    import pandas as pd

    from eventlens.operators.alerts import CumulativeDeltaMachine, SustainedValueMachine
    path = os.path.join(data_root, folder, "area_deltas.parquet")
    pdf = pd.read_parquet(path)
    df = spark.read.parquet(path)
    got = {(r["area_key"], r["alert_ms"]) for r in sustained_value_alerts(df).collect()}
    assert got == _model_alerts(pdf, SustainedValueMachine, 3)
    got = {(r["area_key"], r["alert_ms"]) for r in cumulative_delta_alerts(df).collect()}
    assert got == _model_alerts(pdf, CumulativeDeltaMachine, 100)


def test_one_key_with_all_rows_runs_in_blocks(spark, data_root):
    import pandas as pd

    from eventlens.operators.alerts import CumulativeDeltaMachine, silence_blocks
    pdf = pd.read_parquet(f"{data_root}/sf0.001/area_deltas.parquet").dropna().drop_duplicates("seq")
    # made up: every area is one, and its bursts follow each other with short silences
    pdf = pdf.assign(area_key="KT").sort_values(["ts_ms", "seq"])
    pdf["ts_ms"] = (pdf["ts_ms"].diff().fillna(0).clip(upper=12_000)).cumsum().astype("int64")
    df = spark.createDataFrame(pdf)
    blocks = silence_blocks(df, "area_key", "ts_ms", "seq", 10_000, 60_000).toPandas().sort_values(["ts_ms", "seq"])
    opens = blocks["_block"].diff().fillna(0) != 0
    assert opens.sum() > 10 and blocks["_block"].is_monotonic_increasing
    assert (blocks["ts_ms"].diff()[opens] >= 10_000).all()
    for threshold in (100, 5_000):  # the second total lasts through many blocks
        got = cumulative_delta_alerts(df, threshold=threshold, block_ms=60_000).collect()
        assert {tuple(r) for r in got} == _model_alerts(pdf, CumulativeDeltaMachine, threshold)
        assert len(got) == len(set(got)) > 0
