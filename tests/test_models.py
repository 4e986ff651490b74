"""Model fits against brute force on simulated series built by the tests."""

import numpy as np
import pytest
from isobar.operators import series as sr


def _simulate(n=6_000, phi=(0.5, -0.2, 0.1, 0.05), Phi=0.4, s=48, seed=1):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(s + 10, n):
        z[t] = e[t] + Phi * z[t - s] + sum(phi[i] * (z[t - 1 - i] - Phi * z[t - s - 1 - i]) for i in range(4))
    # Undo the two differences to get levels.
    y = np.zeros(n)
    for t in range(s + 1, n):
        y[t] = z[t] + y[t - 1] + y[t - s] - y[t - s - 1]
    return y


def _series(spark, y, station=1):
    rows = [(station, int(i) * 1800, float(v)) for i, v in enumerate(y)]
    return sr.with_positions(spark.createDataFrame(rows, "station_id long, epoch long, temp double"))


def test_mackinnon_p_value_point():
    from isobar.operators.adf import mackinnon_p

    assert abs(mackinnon_p(-3.514) - 0.0076) < 5e-4


def _adf(y, cap=10**9):
    """Chosen lag, statistic and rows used, with one least-squares fit for each lag order."""
    m, dy = len(y), np.diff(y)
    most = int(min(np.ceil(12 * (m / 100) ** 0.25), m // 2 - 2, cap))

    def fit(p, first):
        X = np.array([[1.0, y[t - 1], *(dy[t - 1 - k] for k in range(1, p + 1))] for t in range(first, m)])
        Y = dy[first - 1 :]
        beta, *_ = np.linalg.lstsq(X, Y, rcond=None)
        ssr, rows = float(((Y - X @ beta) ** 2).sum()), len(Y)
        ratio = beta[1] / np.sqrt(ssr / (rows - X.shape[1]) * np.linalg.inv(X.T @ X)[1, 1])
        return rows * (np.log(2 * np.pi) + np.log(ssr / rows) + 1) + 2 * X.shape[1], p, ratio, rows

    lag = min(fit(p, most + 1) for p in range(most + 1))[1]
    return lag, *fit(lag, lag + 1)[2:]


def test_adf_matches_brute_force(spark, monkeypatch):
    from isobar.operators import adf

    rng = np.random.default_rng(11)
    y = np.zeros(2_500)
    for t in range(1, len(y)):
        y[t] = 0.9 * y[t - 1] + 0.3 * (y[t - 1] - y[t - 2]) + rng.normal()
    series = _series(spark, y)
    epochs = np.array([r.epoch for r in series.orderBy("position").collect()])
    for block, cap in ((8_192, None), (70, None), (1_000, 12)):
        monkeypatch.setattr(adf, "BLOCK_ROWS", block)
        found = adf.adf_test(series, max_lag=cap).collect()
        assert {r.slice for r in found} == {"all", "year", "month", "13day", "day"}
        for r in found:
            start = int(np.searchsorted(epochs, r.slice_start))
            lag, ratio, rows = _adf(y[start : start + r.n], cap or 10**9)
            assert (r.lag, r.n_used) == (lag, rows) and abs(r.adf_stat - ratio) < 1e-6 * max(1, abs(ratio)), r
