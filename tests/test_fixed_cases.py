"""Cases that once gave wrong results: cut-off bodies, junk numbers, partitioning, stale output, short series."""

import datetime as dt
import json

import numpy as np

from isobar.operators.bootstrap import daily_mean_interval
from isobar.operators.decompose import decompose
from isobar.sources.history import parse_daily_lines

# A made-up feed body.
BODY = json.dumps({"coord": {"lon": 1.5, "lat": 2.5}, "main": {"temp": 5.0}, "dt": 100, "id": 7, "name": "A", "cod": 200})


def test_only_plain_numbers_are_temperatures(spark):
    values = ["50", "-4.5", "+.5", "5.", "5d", "5f", "Infinity", "NaN", "1e3", "0x1F"]
    lines = spark.createDataFrame([(f"1 {i + 1} 2015 {v}",) for i, v in enumerate(values)], "line string")
    assert sorted(r.temp_f for r in parse_daily_lines(lines).collect()) == [-4.5, 0.5, 5.0, 50.0]


def _likelihood(x, lam):
    """Log-likelihood of the transform, in extended precision; all values are positive."""
    x = np.asarray(x, np.longdouble)
    psi = np.exp(lam * np.log1p(x)) / np.longdouble(lam)  # without its constant, which would drown the differences
    return -len(x) / 2 * np.log(psi.var()) + (lam - 1) * np.log1p(x).sum()


def test_daily_band_does_not_depend_on_order(spark):
    values = np.random.default_rng(1).normal(60, 9, 48).round(1).tolist()
    day = dt.date(2020, 5, 1)
    bands = []
    for order in (values, values[::-1]):
        rows = spark.createDataFrame([(1, day, v) for v in order], "station_id long, date date, humidity_pct double")
        r = daily_mean_interval(rows.coalesce(1)).first()
        bands.append((r["lower"], r["upper"]))
    assert bands[0] == bands[1]
    error = np.std(values) / 48**0.5
    assert np.abs(np.array(bands[0]) - np.mean(values) - np.array([-1.96, 1.96]) * error).max() < 0.25 * error


def test_a_short_series_is_decomposed_without_the_long_period(spark):
    rows = spark.createDataFrame([(1, 1800 * i, float(i % 4)) for i in range(40)], "station_id long, epoch long, temp double")
    out = decompose(rows, periods=(4, 100)).collect()
    assert len(out) == 40 and all(r["seasonal_100"] is None and r["seasonal_4"] is not None for r in out)
