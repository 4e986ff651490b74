"""Bootstrap confidence bands for daily means.

Each station-day's values travel as one array (at most one value per
second of the day after deduplication), and the resampling runs vectorised
in NumPy inside the tasks. The generator of a day is seeded from
(seed, station, date) and draws from the sorted values, so results do not
depend on partitioning and equal seeds give equal results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("station_id",)


def _band(values: np.ndarray, rng: np.random.Generator, level: float, draws: int) -> tuple[float, float]:
    n = len(values)
    if n == 1 or np.all(values == values[0]):
        m = float(values.mean())
        return m, m
    # A chunk of draws holds about a million values, however many the day has.
    chunk = max(1, 1_000_000 // n)
    sizes = [min(chunk, draws - k) for k in range(0, draws, chunk)]
    means = np.concatenate([values[rng.integers(0, n, size=(size, n))].mean(axis=1) for size in sizes])
    lo, hi = np.quantile(means, [(1 - level) / 2, (1 + level) / 2])
    return float(lo), float(hi)


def daily_mean_interval(
    df: DataFrame, value: str = "humidity_pct", level: float = 0.95, draws: int = 5000, seed: int = 0, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Per (keys, date): n, exact mean, and the bootstrap quantiles of the mean."""
    keys = list(keys)
    days = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, "date")
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.sort_array(F.collect_list(value)).alias("_v"))
    )
    schema = ", ".join([f"{k} long" for k in keys] + ["date date", "n long", "mean double", "lower double", "upper double"])

    def run(batches):
        for pdf in batches:
            lows, highs = [], []
            for i in range(len(pdf)):
                vals = np.asarray(pdf["_v"].iloc[i], dtype=float)
                key = [seed, *[int(pdf[k].iloc[i]) for k in keys], int(pd.Timestamp(pdf["date"].iloc[i]).toordinal())]
                lo, hi = _band(vals, np.random.default_rng(key), level, draws)
                lows.append(lo)
                highs.append(hi)
            out = pdf[keys + ["date", "n", "mean"]].copy()
            out["lower"] = lows
            out["upper"] = highs
            yield out

    return days.mapInPandas(run, schema)
