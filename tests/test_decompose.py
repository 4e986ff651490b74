"""Seasonal decomposition against one that fits every point on its own."""

import numpy as np

from isobar.operators.decompose import decompose, reach, regular_series

STEP = 1_800


def _at(y, x, window, degree):
    """Local regression of the values y_0, y_1, ... at place x, straight from its definition."""
    n = len(y)
    size = min(window, n)
    start = int(min(max(x - (window - 1) // 2, 0), n - size))
    i = np.arange(start, start + size)
    far = max(x - start, start + size - 1 - x) + (window - size) // 2
    w = np.clip(1 - (np.abs(i - x) / far) ** 3, 0, None) ** 3 * (np.abs(i - x) <= 0.999 * far)
    root = np.sqrt(w)
    terms = np.vander(i - x, degree + 1, increasing=True)
    return np.linalg.lstsq(terms * root[:, None], y[i] * root, rcond=None)[0][0]


def _smooth(y, window):
    return np.array([_at(y, x, window, 1) for x in range(len(y))])


def _one_season(y, p, cycles):
    trend = np.zeros(len(y))
    for _ in range(5):
        phases = np.empty(len(y) + 2 * p)
        for k in range(p):
            one = (y - trend)[k::p]
            phases[k::p] = [_at(one, x, cycles, 0) for x in range(-1, len(one) + 1)]
        slow = phases
        for width in (p, p, 3):
            slow = np.convolve(slow, np.ones(width) / width, "valid")
        season = phases[p:-p] - _smooth(slow, p + 1 if p % 2 == 0 else p + 2)
        rows = int(np.ceil(1.5 * p / (1 - 1.5 / cycles)))
        trend = _smooth(y - season, rows + (rows % 2 == 0))
    return season, trend


def _brute(y, periods):
    seasonal = {p: np.zeros(len(y)) for p in periods}
    for _ in range(2):
        for p, cycles in zip(sorted(periods), (11, 15)):
            others = sum(s for q, s in seasonal.items() if q != p)
            seasonal[p], trend = _one_season(y - others, p, cycles)
    return trend, seasonal, y - trend - sum(seasonal.values())


def _readings(spark):
    rng = np.random.default_rng(3)
    rows = []
    t0 = 1_600_000_000
    for k in range(90):
        if 40 <= k < 44:
            continue  # a short outage, filled on the grid by time interpolation
        rows.append((1, t0 + k * STEP, float(10 + 3 * np.sin(k / 4) + rng.normal())))
        if k % 7 == 3:
            rows.append((1, t0 + k * STEP + 600, float(rng.normal())))  # off-grid reading
    # A series too short for the largest period goes without it.
    rows += [(2, t0 + k * STEP, float(k)) for k in range(10)]
    return spark.createDataFrame(rows, "station_id long, epoch long, temp double")


def test_regular_series_interpolates_onto_grid(spark):
    r = _readings(spark)
    got = regular_series(r, "temp", STEP).where("station_id = 1").orderBy("epoch").toPandas()
    pts = r.where("station_id = 1").orderBy("epoch").toPandas()
    grid = np.arange(pts.epoch.min(), pts.epoch.max() + 1, STEP)
    assert got.epoch.tolist() == grid.tolist()
    assert np.allclose(got.temp, np.interp(grid, pts.epoch, pts.temp), atol=1e-12)


def test_decompose_matches_direct_computation(spark):
    _check(spark, (4, 12))


def test_odd_period_matches_direct_computation(spark):
    _check(spark, (5, 12))


def test_constant_season_leaves_no_trace_in_trend(spark):
    rows = [(1, k * STEP, float(k % 4)) for k in range(80)]
    reg = spark.createDataFrame(rows, "station_id long, epoch long, temp double")
    got = decompose(reg, (4,)).toPandas()
    assert np.allclose(got.trend, 1.5, atol=1e-6) and np.allclose(got.resid, 0, atol=1e-6)


def test_blocks_give_the_result_of_the_whole_series(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(size=6_000).cumsum() + 4 * np.sin(np.arange(6_000) * np.pi / 2)
    reg = spark.createDataFrame([(1, k * STEP, float(v)) for k, v in enumerate(y)], "station_id long, epoch long, temp double")
    assert reach((4, 6)) < 3_000
    whole, blocks = (decompose(reg, (4, 6), block_rows=rows).orderBy("position").toPandas() for rows in (10_000, 500))
    assert len(blocks) == 6_000 and np.allclose(whole, blocks, atol=1e-9)


def test_empty_and_single_rows(spark):
    reg = spark.createDataFrame([(1, 0, 3.5), (2, 0, None)], "station_id long, epoch long, temp double")
    row = decompose(reg, (4, 12)).collect()
    assert [(r.station_id, r.trend, r.seasonal_4, r.resid) for r in row] == [(1, 3.5, None, 0.0)]
    assert decompose(reg.limit(0)).count() == 0


def _check(spark, periods):
    reg = regular_series(_readings(spark), "temp", STEP)
    got = decompose(reg, periods).orderBy("station_id", "position").toPandas()
    short, got = got[got.station_id == 2], got[got.station_id == 1].reset_index(drop=True)
    assert len(short) == 10 and short.seasonal_12.isna().all() and short[f"seasonal_{periods[0]}"].notna().all() == (len(short) > 2 * periods[0])
    y = reg.where("station_id = 1").orderBy("epoch").toPandas().temp.to_numpy()
    trend, seasonal, resid = _brute(y, periods)
    assert np.allclose(got.value, y)
    assert np.allclose(got.trend, trend, atol=1e-9)
    for p in periods:
        assert np.allclose(got[f"seasonal_{p}"], seasonal[p], atol=1e-9)
    assert np.allclose(got.resid, resid, atol=1e-9)
    assert np.allclose(got.trend + got[f"seasonal_{periods[0]}"] + got.seasonal_12 + got.resid, got.value)
