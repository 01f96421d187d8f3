"""Alerts of a stream that is stopped and started again equal those of the batch form."""

import pytest

from eventlens.operators.alerts import cumulative_delta_alerts, sustained_value_alerts
from eventlens.streaming.timed import TimedAlerts
from tests.streams_util import split_by_arrival


@pytest.mark.parametrize("cumulative,batch_form,threshold", [(True, cumulative_delta_alerts, 100), (False, sustained_value_alerts, 3)])
def test_restarted_stream_equals_batch(spark, data_root, tmp_path, cumulative, batch_form, threshold):
    path = f"{data_root}/sf0.001/area_deltas.parquet"
    src = split_by_arrival(spark, path, "area_deltas", 3, order="seq")
    changes = spark.read.parquet(path)
    make = lambda: TimedAlerts(spark, str(tmp_path), cumulative, threshold, wait_ms=600_000, block_ms=60_000)
    for part in range(3):  # each delivery is read after a restart
        stream = spark.readStream.schema(changes.schema).option("pathGlobFilter", f"*_00[0-{part}].parquet").parquet(src)
        got = make().run(stream)
    assert make().state.table("settled").read().count() > 0
    got = sorted(tuple(r) for r in got.collect())
    assert got == sorted(tuple(r) for r in batch_form(changes).collect()) and got
    make().process(changes, 3)  # everything is delivered again
    assert sorted(tuple(r) for r in make().alerts().collect()) == got
