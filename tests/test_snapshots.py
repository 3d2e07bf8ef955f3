import datetime as dt
import json


from panelkit.streaming.snapshots import forecast_snapshot, merge_snapshots, read_snapshots, snapshot_stream
from panelkit.tables import SCHEMAS


def _body(n, start=0.0):
    # Made-up forecast payload for the test.
    return json.dumps({"hourly": {"time": [f"h{i}" for i in range(n)], "temperature_2m": [start + i for i in range(n)]}})


def _payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["forecast_payloads"])


def test_stream_with_restarts_equals_batch(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1, 12, 0, 10)
    same_minute = t0 + dt.timedelta(seconds=20)
    rows = [
        (1, 5, t0, t0, _body(3)),
        (2, 5, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=5), _body(2, 10)),
        (3, 5, same_minute, t0 + dt.timedelta(hours=5), '{"error": true}'),   # late, newer in its minute
        (4, 5, t0 - dt.timedelta(seconds=65), t0 + dt.timedelta(hours=6), _body(4, 20)),  # late, own minute
        (2, 5, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=5), _body(2, 10)),  # listed twice
    ]
    batch = forecast_snapshot(spark, _payloads(spark, rows), str(tmp_path / "batch"))
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    for part in ([rows[0], rows[1]], [rows[2]], [rows[3], rows[4]], [rows[1]]):
        _payloads(spark, part).write.mode("append").parquet(landing)
        snapshot_stream(spark, landing, sink, ckpt, trigger={"availableNow": True}).awaitTermination()
    streamed = read_snapshots(spark, sink)
    key = lambda r: (r["station_id"], r["stamp"], r["time"])
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, streamed.collect()), key=str)
    got = {key(r): r["payload_id"] for r in batch.collect()}
    assert set(got.values()) == {2, 4}                 # poll 3 (no rows) displaced poll 1
    assert sum(1 for k in got if k[1] == "2026-02-01 05:05") == 2


def test_merge_never_replaces_newer(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1, 12, 0, 40)
    sink = str(tmp_path / "store")
    merge_snapshots(_payloads(spark, [(9, 1, t0, t0, _body(2))]), sink)
    merge_snapshots(_payloads(spark, [(8, 1, t0 - dt.timedelta(seconds=30), t0, _body(5))]), sink)
    assert {r["payload_id"] for r in read_snapshots(spark, sink).collect()} == {9}


def test_files_do_not_follow_stations_and_minutes(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1, 12)
    rows = [(i, i % 20, t0 + dt.timedelta(minutes=i // 20), t0, _body(2)) for i in range(200)]
    forecast_snapshot(spark, _payloads(spark, rows), str(tmp_path / "batch"))
    merge_snapshots(_payloads(spark, rows), str(tmp_path / "store"))
    for sink in ("batch", "store"):
        assert len(list((tmp_path / sink).rglob("*.parquet"))) <= 8
        assert read_snapshots(spark, str(tmp_path / sink)).count() == 400


def test_files_do_not_follow_tasks_times_days(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1, 12)
    rows = [(i, i % 40, t0 + dt.timedelta(days=i // 40), t0, _body(2)) for i in range(320)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # every task writes, as with large tables
    try:
        got = forecast_snapshot(spark, _payloads(spark, rows), str(tmp_path / "batch"))
        merge_snapshots(_payloads(spark, rows), str(tmp_path / "store"))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert got.count() == 640
        for sink in ("batch", "store"):
            assert len(list((tmp_path / sink).rglob("*.parquet"))) < 8 + tasks
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
