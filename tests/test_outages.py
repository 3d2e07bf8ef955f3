"""Outages of made-up polls, streamed in several batches with restarts, late payloads and replays."""

import datetime as dt
import json

import numpy as np

from panelkit.streaming.outages import join_runs, outage_stream, read_outages
from panelkit.tables import SCHEMAS

START = dt.datetime(2024, 5, 1)
GOOD = json.dumps({"hourly": {"time": ["2024-05-01T12:00"], "temperature_2m": [1.0]}})


def _outages(served):
    """Plain version: station -> slots."""
    out = set()
    for station, slots in served.items():
        slots = sorted(slots)
        out |= {(station, START + dt.timedelta(minutes=5 * (a + 1)), START + dt.timedelta(minutes=5 * b), b - a - 1)
                for a, b in zip(slots, slots[1:]) if b > a + 1}
    return out


def test_runs_join(spark):
    runs = np.array([[1, 3], [7, 7], [9, 12]])
    assert join_runs(runs, np.array([8, 8, 20, 4, 10])).tolist() == [[1, 4], [7, 12], [20, 20]]
    assert join_runs(np.empty((0, 2), np.int64), np.array([5, 3, 4])).tolist() == [[3, 5]]


def test_late_payloads_correct_stored_outages(spark, tmp_path):
    rng, served = np.random.default_rng(3), {1: set(), 2: set(), 3: set()}
    landing, sink, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "sink", "checkpoint"))
    for batch in range(4):
        rows = []
        for i in range(40):
            station, slot, good = int(rng.integers(1, 4)), int(rng.integers(0, 120)), rng.random() < 0.8
            at = START + dt.timedelta(minutes=5 * slot, seconds=int(rng.integers(0, 300)))
            rows += [(batch * 100 + i, station, at, at, GOOD if good else '{"error": true}')] * int(rng.integers(1, 3))
            if good:
                served[station].add(slot)
        spark.createDataFrame(rows, SCHEMAS["forecast_payloads"]).write.mode("append").parquet(landing)
        outage_stream(spark, landing, sink, checkpoint, {"availableNow": True}).awaitTermination()
        got = [tuple(r) for r in read_outages(spark, sink).collect()]
        assert len(got) == len(set(got)) and set(got) == _outages(served)
