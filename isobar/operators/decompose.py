"""Additive decomposition of regular station series with several seasons, by local regression.

The series is first made regular: a grid anchored at each station's first reading, valued by
linear interpolation in time between the bracketing readings.

The seasons are then taken out in ascending order of their period, twice over (MSTL, Bandara
and others 2021). Each season comes from an STL run (Cleveland and others 1990): the values of
each phase are smoothed over the cycles, the part of them that varies slowly is removed, and
what is left without the season is smoothed to the trend. All smoothing is local regression
with tricube weights. The final trend is the one found with the longest period, and the
residual is what remains, so the components add up to the series.

No component depends on values beyond a distance that follows from the smoothing windows. So a
long series is cut into position blocks, each with that many rows borrowed on both sides. The
blocks are worked on independently, give the same result as the whole series, and keep a task's
size constant however long a record is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from isobar.operators import series as sr
from isobar.operators.joins import bounded_broadcast
from isobar.session import materialize

KEYS = ("station_id",)
# Rounds over all seasons, and steps inside one STL run.
PASSES, STEPS = 2, 5
# Rows of a block without the borrowed ones: about 60 years of half hours.
BLOCK_ROWS = 1 << 20


def regular_series(readings: DataFrame, value: str = "temp", step: int = 1_800, keys: Sequence[str] = KEYS) -> DataFrame:
    """Grid points a + k*step valued by time interpolation of the readings."""
    keys = list(keys)
    grid = sr.time_grid(readings.select(*keys, "epoch"), step, keys, tasks=sr.tasks_for(readings))
    extra = grid.where(~F.col("observed")).select(*keys, "epoch", F.lit(None).cast("double").alias(value), F.lit(True).alias("_on"))
    starts = bounded_broadcast(sr.series_starts(readings, keys).select(*keys, "first_epoch"))
    obs = readings.join(starts, keys).select(
        *keys, "epoch", value, (((F.col("epoch") - F.col("first_epoch")) % step) == 0).alias("_on")
    )
    rows = materialize(obs.unionByName(extra))
    filled = sr.fill_linear(rows, [value], keys, axis="epoch", tasks=sr.tasks_for(rows))
    return filled.where("_on").select(*keys, "epoch", value)


def season_window(rank: int) -> int:
    """Cycles that a phase is smoothed over: 11 for the shortest period, 4 more for each longer one."""
    return 11 + 4 * rank


def trend_window(period: int, cycles: int) -> int:
    """The least odd number of rows that keeps the season out of the trend."""
    return math.ceil(1.5 * period / (1 - 1.5 / cycles)) | 1


def reach(periods: Sequence[int]) -> int:
    """How many rows away a value can still have an influence."""
    rows = 0
    for rank, p in enumerate(sorted(periods)):
        cycles = season_window(rank)
        # The smoothing of phases and one more cycle, three moving averages, and two local regressions.
        rows += cycles * p + (p + 1) + (p + 1) + trend_window(p, cycles)
    return PASSES * STEPS * rows


def local_weights(window: int, size: int, at: float, degree: int, length: int) -> np.ndarray:
    """How much each of ``size`` equally spaced values adds to the regression at place ``at``.

    Series shorter than the window have fewer values; their weights then fall off as slowly as
    the full window's would. Where the weights spread over less than a thousandth of the whole
    series' ``length``, the fit stays level.
    """
    x = np.arange(size)
    far = max(at, size - 1 - at) + (window - size) // 2
    distance = np.abs(x - at)
    weight = np.where(distance <= 0.001 * far, 1.0, (1 - (distance / max(far, 1)) ** 3) ** 3)
    weight[distance > 0.999 * far] = 0
    if not weight.any():
        weight[np.argmin(distance)] = 1
    weight /= weight.sum()
    if degree:
        centre = weight @ x
        spread = weight @ (x - centre) ** 2
        if math.sqrt(spread) > 0.001 * (length - 1):
            weight *= 1 + (at - centre) * (x - centre) / spread
    return weight


@lru_cache(maxsize=32)
def regression_weights(window: int, n: int, degree: int, length: int, more: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights for places near the start of ``n`` values, inside them, and near their end.

    Inside, all windows have the same weights, so only the ends need their own.
    """
    size, half = min(window, n), (window - 1) // 2
    first = range(-more, min(half, n))
    last = range(max(n - half, min(half, n)), n + more)
    left, right = ([local_weights(window, size, i - start, degree, length) for i in at] for at, start in ((first, 0), (last, n - size)))
    inside = local_weights(window, size, half, degree, length)[::-1] if n > 2 * half else np.zeros(0)
    return np.array(left).reshape(-1, size).T, inside, np.array(right).reshape(-1, size).T


def local_regression(y: np.ndarray, window: int, degree: int, length: int, more: int = 0) -> np.ndarray:
    """Smooth the rows of ``y``, each a series, over ``window`` values; ``more`` values are added at both ends.

    ``y`` may be a part of series of ``length`` values.
    """
    left, inside, right = regression_weights(window, y.shape[1], degree, length, more)
    middle = [np.array([np.convolve(row, inside, "valid") for row in y])] if len(inside) else []
    return np.hstack([y[:, : len(left)] @ left, *middle, y[:, -len(right) :] @ right])


def _moving_average(y: np.ndarray, width: int) -> np.ndarray:
    total = np.cumsum(np.concatenate([[0.0], y]))
    return (total[width:] - total[:-width]) / width


def smooth_phases(y: np.ndarray, period: int, cycles: int) -> np.ndarray:
    """Each phase of the period smoothed over the cycles, and continued by one cycle at both ends."""
    n = len(y)
    out = np.empty(n + 2 * period)
    whole, rest = divmod(n, period)
    # The first phases may have one value more than the others.
    for phases, count in ((range(rest), whole + 1), (range(rest, period), whole)):
        if len(phases):
            at = np.arange(count)[None] * period + np.array(phases)[:, None]
            later = np.arange(count + 2)[None] * period + np.array(phases)[:, None]
            out[later] = local_regression(y[at], cycles, 0, count, more=1)
    return out


def take_season(y: np.ndarray, period: int, cycles: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The season of one period, and the trend of ``y`` without it."""
    trend = np.zeros(len(y))
    for _ in range(STEPS):
        phases = smooth_phases(y - trend, period, cycles)
        slow = _moving_average(_moving_average(_moving_average(phases, period), period), 3)
        season = phases[period:-period] - local_regression(slow[None], (period + 1) | 1, 1, length)[0]
        trend = local_regression((y - season)[None], trend_window(period, cycles), 1, length)[0]
    return season, trend


def split_components(y: np.ndarray, periods: Sequence[int], length: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Trend and seasons of a part of a series of ``length`` values."""
    seasons = {p: np.zeros(len(y)) for p in periods}
    left, trend = y.copy(), None
    for _ in range(PASSES):
        for rank, p in enumerate(periods):
            left += seasons[p]
            seasons[p], trend = take_season(left, p, season_window(rank), length)
            left -= seasons[p]
    return trend, seasons


def decompose(regular: DataFrame, periods: Sequence[int] = (48, 672), value: str = "temp", keys: Sequence[str] = KEYS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trend, one seasonal column per period, and residual for each regular series.

    Periods count rows; on a half-hour grid the defaults are a day and two weeks. A period that
    a series doesn't cover more than twice has no seasonal component there: it is null and counts
    as 0. Without any season, the trend is smoothed as for the shortest period.
    """
    keys, periods = list(keys), sorted(periods)
    borrowed = reach(periods)
    known = materialize(regular.where(F.col(value).isNotNull()))
    rows = sr.with_positions(known, keys, tasks=sr.tasks_for(known)).select(*keys, "epoch", "position", "n", F.col(value).cast("double").alias("value"))
    spot = F.col("position") - 1
    nearest = [F.floor(x / block_rows) for x in (F.greatest(spot - borrowed, F.lit(0)), F.least(spot + borrowed, F.col("n") - 1))]
    rows = rows.withColumn("_block", F.explode(F.sequence(*nearest)))
    seasonal = [f"seasonal_{p}" for p in periods]
    out = StructType([*(rows.schema[c] for c in (*keys, "epoch", "position", "value")), *(StructField(c, DoubleType()) for c in ("trend", *seasonal, "resid"))])

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        y, n = block["value"].to_numpy(), int(block["n"].iloc[0])
        covered = [p for p in periods if n > 2 * p]
        if covered:
            trend, seasons = split_components(y, covered, n)
        else:
            trend, seasons = local_regression(y[None], trend_window(periods[0], season_window(0)), 1, n)[0], {}
        block["trend"], block["resid"] = trend, y - trend - sum(seasons.values())
        for p, name in zip(periods, seasonal, strict=True):
            block[name] = seasons.get(p, np.nan)
        return block.loc[(block["position"] - 1) // block_rows == block["_block"], out.names]

    found = rows.groupBy(*keys, "_block").applyInPandas(solve, out)
    # A missing season arrives as NaN.
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in seasonal})
