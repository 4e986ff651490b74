"""Augmented Dickey-Fuller test with a constant, per station and per time slice.

For a slice with m readings, Delta y_t is regressed on a constant, y_(t-1)
and p lagged differences. The lag order p is chosen by AIC up to
min(ceil(12 (m/100)^(1/4)), m//2 - 2, max_lag), on the rows that all these
orders can use. The statistic is the t-ratio of y_(t-1) in a second fit with
the chosen order, on all rows that it can use. p-values follow MacKinnon
(1994) and critical values MacKinnon (2010).

Every regression needs only the cross products of (Delta y_t, 1, y_(t-1),
Delta y_(t-1..L)) over its rows. Rows are sent to NumPy once, in blocks of
positions with a few rows borrowed from before. A block adds up the products
for each slice that it touches, and Spark adds the blocks, so the
whole-series slice of a busy station never sits in one task. The first
values of a slice travel along; the second fit takes its further rows from
them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from isobar.functions.timecols import utc_wallclock
from isobar.operators.joins import bounded_broadcast, small_table
from isobar.operators.partials import sum_arrays
from isobar.operators.series import halo_blocks

KEYS = ("station_id",)

# MacKinnon (1994) p-value surface for the constant-only case, one
# regressor: bounds, switch point, and polynomial coefficients in tau.
TAU_MAX, TAU_MIN, TAU_STAR = 2.74, -18.83, -1.61
SMALL_P = [2.1659, 1.4412, 0.038269]
LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical values (1%, 5%, 10%) in 1/nobs, constant case.
CRIT = {
    "crit_1": [-3.43035, -6.5393, -16.786, -79.433],
    "crit_5": [-2.86154, -2.8903, -4.234, -40.040],
    "crit_10": [-2.56677, -1.5384, -2.809, 0.0],
}

# Rows that a task multiplies out at a time.
BLOCK_ROWS = 8_192


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    if not np.isfinite(tau):
        return float("nan")
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coefs = SMALL_P if tau <= TAU_STAR else LARGE_P
    return _normal_cdf(sum(c * tau**i for i, c in enumerate(coefs)))


def critical_values(nobs: int) -> dict[str, float]:
    return {k: sum(c / nobs**i for i, c in enumerate(v)) for k, v in CRIT.items()}


def slice_ids(epoch: str = "epoch") -> dict[str, Column]:
    """UTC slices: whole series, year, month and days."""
    ts = utc_wallclock(epoch)
    return {
        "all": F.lit(0).cast("long"),
        "year": F.year(ts).cast("long"),
        "month": (F.year(ts) * 100 + F.month(ts)).cast("long"),
        "day": F.floor(F.col(epoch) / F.lit(86_400)).cast("long"),
    }


def _max_lag(m: Column, cap: int) -> Column:
    rule = F.ceil(12.0 * F.pow(m / 100.0, 0.25))
    return F.least(rule, F.floor(m / 2) - 2, F.lit(cap)).cast("int")


def time_slices(series_pos: DataFrame, cap: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every slice of every series: kind, sid, first position, rows ``m``, ``slice_start`` and largest ``lag``.

    Rows are counted once, per day and 13-day window; the longer slices add these counts up.
    """
    keys = list(keys)
    starts = bounded_broadcast(series_pos.groupBy(*keys).agg(F.min("epoch").alias("_a")))
    span = F.floor((F.col("epoch") - F.col("_a")) / F.lit(13 * 86_400))
    days = series_pos.join(starts, keys).groupBy(*keys, F.floor(F.col("epoch") / 86_400).alias("_day"), span.alias("_span")).agg(
        F.min("position").alias("first"), F.count("*").alias("m"), F.min("epoch").alias("epoch")
    )
    ids = slice_ids() | {"13day": F.col("_span")}
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("sid")) for k, v in ids.items()])
    found = days.withColumn("_s", F.explode(kinds)).groupBy(*keys, "_s.kind", "_s.sid").agg(
        F.min("first").alias("first"), F.sum("m").alias("m"), F.min("epoch").alias("slice_start")
    )
    return found.withColumn("lag", _max_lag(F.col("m"), cap)).where("lag >= 0")


def cross_products(y: np.ndarray, at: int, slices: pd.DataFrame, most: int) -> list[np.ndarray]:
    """For each slice, the products over its rows in this block, followed by its first ``lag`` + 1 values.

    ``y`` holds ``most`` + 1 values before position ``at``, where the block starts. The first
    values are zero unless the last of them is in the block, so that blocks can be added up.
    """
    steps = np.lib.stride_tricks.sliding_window_view(np.diff(y), most + 1)[:, ::-1]
    terms = np.column_stack([steps[:, 0], np.ones(len(steps)), y[most:-1], steps[:, 1:]])
    out = []
    for first, m, lag in slices[["first", "m", "lag"]].itertuples(index=False):
        rows = terms[max(first + lag + 1 - at, 0) : max(first + m - at, 0), : lag + 3]
        start = first - at + most + 1
        inside = 0 <= first + lag - at < len(terms)
        out.append(np.concatenate([(rows.T @ rows).ravel(), y[start : start + lag + 1] if inside else np.zeros(lag + 1)]))
    return out


def _regress(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residual sum of squares and t-ratio of the second regressor, for a stack of cross products."""
    x, xy, rows = products[:, 1:, 1:], products[:, 1:, 0], products[:, 1, 1]
    ssr, ratio = np.full(len(x), np.nan), np.full(len(x), np.nan)
    ok = (np.abs(np.linalg.det(x)) > 0) & (rows > x.shape[1])
    if ok.any():
        inverse = np.linalg.inv(x[ok])
        beta = np.linalg.solve(x[ok], xy[ok][..., None])[..., 0]
        ssr[ok] = products[ok, 0, 0] - 2 * np.einsum("bi,bi->b", beta, xy[ok]) + np.einsum("bi,bij,bj->b", beta, x[ok], beta)
        with np.errstate(invalid="ignore", divide="ignore"):
            ratio[ok] = beta[:, 1] / np.sqrt(ssr[ok] / (rows[ok] - x.shape[1]) * inverse[:, 1, 1])
    return ssr, ratio


def _with_first_rows(products: np.ndarray, values: np.ndarray, lag: int) -> np.ndarray:
    """Cross products for ``lag`` lags, with the rows that larger lags had to leave out."""
    total = products[:, : lag + 3, : lag + 3].copy()
    steps = np.diff(values, axis=1)
    for t in range(lag + 1, values.shape[1]):
        row = np.column_stack([steps[:, t - 1], np.ones(len(values)), values[:, t - 1], steps[:, t - 1 - lag : t - 1][:, ::-1]])
        total += row[:, :, None] * row[:, None]
    return total


def choose_and_test(products: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """Lag order of least AIC, and the statistic of the fit with it, for slices with the same largest lag."""
    most, rows = values.shape[1] - 1, products[:, 1, 1]
    aic = np.full((len(products), most + 1), np.inf)
    for lag in range(most + 1):
        ssr, _ = _regress(products[:, : lag + 3, : lag + 3])
        good = ssr > 0
        aic[good, lag] = rows[good] * (math.log(2 * math.pi) + np.log(ssr[good] / rows[good]) + 1) + 2 * (lag + 2)
    out = pd.DataFrame({"lag": aic.argmin(axis=1), "aic": aic.min(axis=1), "adf_stat": np.nan, "n_used": 0})
    for lag in out["lag"].unique():
        at = np.flatnonzero(out["lag"] == lag)
        full = _with_first_rows(products[at], values[at], int(lag))
        out.loc[at, "adf_stat"], out.loc[at, "n_used"] = _regress(full)[1], full[:, 1, 1].round().astype(int)
    return out


def adf_test(series_pos: DataFrame, value: str = "temp", max_lag: int | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """ADF statistic, p-value, chosen lag and critical values per (station, slice).

    Lags up to 12 (m / 100)^(1/4) are tried for a slice of m rows, or up to ``max_lag``. Slices
    that no lag order can be fitted on are left out.
    """
    keys = list(keys)
    longest = series_pos.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    most = max(1, min(math.ceil(12 * (longest / 100) ** 0.25), max_lag or longest))
    slices = small_table(time_slices(series_pos, most, keys))
    blocks = F.sequence(*(F.floor((p - 1) / BLOCK_ROWS) for p in (F.col("first"), F.col("first") + F.col("m") - 1)))
    touched = slices.withColumn("_pb", F.explode(blocks))
    rows = halo_blocks(series_pos.select(*keys, "position", F.col(value).alias("_y")), before=most + 1, block=BLOCK_ROWS)
    group = [*keys, "kind", "sid", "m", "slice_start", "lag"]
    part = StructType([*(slices.schema[c] for c in group), StructField("g", ArrayType(DoubleType()))])

    def multiply(rows: pd.DataFrame, slices: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        own = rows["_own"].to_numpy()
        if slices.empty:  # a block of borrowed rows behind the end of a series
            return slices[group].assign(g=None)
        # At the start of a series nothing can be borrowed; no slice uses what stands there.
        y = np.concatenate([np.zeros(most + 1 - (~own).sum()), rows["_y"].to_numpy(float)])
        return slices[group].assign(g=cross_products(y, int(rows["position"].to_numpy()[own][0]), slices, most))

    cut = rows.groupBy(*keys, "_pb").cogroup(touched.groupBy(*keys, "_pb")).applyInPandas(multiply, part)
    added = sum_arrays(cut, group, ["g"])
    out = StructType([*(slices.schema[c] for c in keys), *StructType.fromDDL(
        "slice string, slice_id long, slice_start long, n long, n_used long, lag int, adf_stat double, "
        "p_value double, crit_1 double, crit_5 double, crit_10 double, aic double"
    )])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lag, same in batch.groupby("lag"):
                same, g, size = same.reset_index(drop=True), np.stack(same["g"]), (lag + 3) ** 2
                tested = choose_and_test(g[:, :size].reshape(-1, lag + 3, lag + 3), g[:, size:])
                same = same.drop(columns="lag").rename(columns={"kind": "slice", "sid": "slice_id", "m": "n"}).join(tested)
                same = same[np.isfinite(same["aic"])]
                same["p_value"] = [mackinnon_p(t) for t in same["adf_stat"]]
                for name in CRIT:
                    same[name] = [critical_values(n)[name] for n in same["n_used"]]
                yield same[out.names]

    return added.mapInPandas(solve, out)
