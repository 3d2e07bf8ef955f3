import datetime as dt
import json

import pytest

from panelkit.plans.panel import arrivals_leaders, entity_coverage
from panelkit.sources.forecast import json_series
from panelkit.streaming.forecasts import forecast_drift, latest_forecast_stream, read_latest_forecasts
from panelkit.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1, 12, 0)


def _payload(payload_id, hours_later, temps, first_hour=0):
    # Made-up forecast payload for the test.
    times = [f"2026-02-02T{first_hour + i:02d}:00" for i in range(len(temps))]
    at = T0 + dt.timedelta(hours=hours_later)
    return payload_id, 7, at, at, json.dumps({"hourly": {"time": times, "temperature_2m": temps}})


def test_stream_keeps_the_newest_forecast(spark, tmp_path):
    rows = [_payload(1, 0, [1.0, 2.0, 3.0]), _payload(3, 2, [5.0, None], 1), _payload(2, 1, [9.0, 9.0]), (4, 7, T0, T0, "{cut")]
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "checkpoint"))
    for part in (rows[:2], rows[2:], rows[:1]):
        spark.createDataFrame(part, SCHEMAS["forecast_payloads"]).write.mode("append").parquet(landing)
        latest_forecast_stream(spark, landing, sink, checkpoint, {"availableNow": True}).awaitTermination()
    found = {r.time[11:13]: (r.temp, r.payload_id) for r in read_latest_forecasts(spark, sink).collect()}
    assert found == {"00": (9.0, 2), "01": (5.0, 3), "02": (None, 3)}


def test_drift_by_days_ahead(spark):
    rows = [_payload(1, 0, [1.0, 4.0]), _payload(2, 12.5, [3.0, 3.0]), _payload(3, 13, [2.0]), _payload(3, 13, [2.0])]
    found = forecast_drift(json_series(spark.createDataFrame(rows, SCHEMAS["forecast_payloads"]))).collect()
    assert {r.lead_day: (r.n, r.bias, r.mae, r.max_error) for r in found} == {0: (2, 0.0, 1.0, 1.0), -1: (1, 1.0, 1.0, 1.0)}


def test_leaders_with_last_years_rank(spark):
    rows = [("a", 2000, 5.0), ("b", 2000, 5.0), ("c", 2000, 1.0), ("c", 2001, 9.0), ("c", 2001, 9.0), ("a", 2001, None), ("d", 2001, 2.0)]
    features = spark.createDataFrame(rows, "name string, year int, in_tour_arrivals_ovn_vis_tourists double")
    assert [tuple(r) for r in arrivals_leaders(features, 2).collect()] == [
        (2000, 1, "a", 5.0, None), (2000, 2, "b", 5.0, None), (2001, 1, "c", 9.0, 3), (2001, 2, "d", 2.0, None)]


@pytest.mark.parametrize("name, expected", [
    ("kept", (2, 1, 1, True, 1, None)), ("apart", (1, 1, 0, True, 0, "health_econ_year")),
    ("no tourism", (1, 1, 0, False, 0, "tourism_year")), ("no culture", (1, 1, 1, False, 0, "cultural")),
    ("only culture", (0, 0, 0, True, 0, "climate_year"))])
def test_coverage_names_the_losing_merge(spark, name, expected):
    years = lambda rows: spark.createDataFrame(rows, "name string, year int")
    climate = years([("kept", 1), ("kept", 1), ("kept", 2), ("apart", 1), ("no tourism", 1), ("no culture", 1), (None, 1)])
    health = years([("kept", 1), ("apart", 2), ("no tourism", 1), ("no culture", 1)])
    tourism = years([("kept", 1), ("no culture", 1)])
    cultural = spark.createDataFrame([("kept",), ("apart",), ("only culture",), (None,)], "name string")
    found = {r.name: tuple(r)[1:] for r in entity_coverage(climate, health, tourism, cultural).collect()}
    assert found[name] == expected and len(found) == 5
