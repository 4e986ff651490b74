"""Sources, sinks and streams round-trip rows built by the tests."""

import datetime as dt
import os
import pathlib
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from isobar.plans.refresh import refresh_climate_report
from isobar.streaming import feed


def _body(station_id, name, dt_, temp, rain=None, conditions=True):
    import json

    b = {"coord": {"lon": 1.0, "lat": 2.0}, "main": {"temp": temp, "temp_min": temp, "temp_max": temp, "humidity": 50,
         "pressure": 1000}, "wind": {"speed": 1.5}, "clouds": {"all": 10}, "dt": dt_,
         "sys": {"country": "FR", "sunrise": 1, "sunset": 2}, "id": station_id, "name": name, "cod": 200,
         "weather": [{"main": "Clear", "description": "clear sky", "icon": "01d"}] if conditions else []}
    if rain is not None:
        b["rain"] = {"1h": rain}
    return json.dumps(b)


def test_refreshing_a_report_again_changes_no_figure(spark, small_root, tmp_path):
    out = tmp_path / "report"
    report = lambda: sorted(map(tuple, refresh_climate_report(spark, small_root, str(out)).collect()))
    first = report()
    files = {f: f.stat().st_mtime_ns for f in out.rglob("*.parquet")}
    assert report() == first and {r[-1] for r in first} == {True, False}
    kept = {f.parent for f, m in files.items() if f.exists() and f.stat().st_mtime_ns == m}
    # Months without new readings keep their files.
    still = {r[1:3] for r in first} - {r[1:3] for r in first if r[-1]}
    assert {(int(p.parent.name[5:]), int(p.name[6:])) for p in kept} == still


def test_a_day_takes_few_state_calls_whatever_its_readings():
    calls = []

    class State:
        def __init__(self):
            self.rows = []

        def __getattr__(self, name):
            calls.append(name)
            return {"exists": lambda: bool(self.rows), "get": lambda: self.rows[0], "update": lambda v: self.rows.__setitem__(slice(None), [v]), "appendValue": self.rows.append}[name]

    day = feed.DaySummary()
    day.totals, day.seen, day.handle = State(), State(), type("Handle", (), {"registerTimer": lambda self, at: None})()
    day.seen.__dict__["get"] = lambda: iter(day.seen.rows)
    clock = type("Clock", (), {"getCurrentWatermarkInMs": lambda self: 0})()
    t = dt.datetime(2021, 1, 1)
    # Made-up readings, one each half hour; the second batch repeats the first.
    rows = pd.DataFrame([(1800 * i, 1.0, 0.5, t, 86_400) for i in range(48)], columns=["epoch", "temp", "rain_1h_mm", "received_at", "day_end"])
    for _ in range(2):
        assert list(day.handleInputRows((1, t), iter([rows]), clock)) == []
    assert day.totals.rows == [(48, 48.0, 1.0, 1.0, 24.0)] and len(calls) <= 6
