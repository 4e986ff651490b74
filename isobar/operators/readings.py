"""Cleaning operators: keep-first deduplication, completeness, relabelling.

Keep-first needs an order. Archive rows are ordered by their locators
(``source_file``, ``line_no``), which identify a stored line. Deduplication
is an aggregate (minimum of a struct led by the order columns), not a
window: the partial aggregate collapses copies inside each map task before
the shuffle, so a hot group of copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.units import nan_to_null

ARRIVAL_ORDER = ("source_file", "line_no")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``keys``: the row that is smallest in ``order``.

    Grouping treats nulls as equal and NaN as equal. Columns keep their
    names, types and positions.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return out.select(*[F.col(k) if k in keys else F.col(f"_row.{k}") for k in df.columns])


def dedup_station_time(obs: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """First row per (station_id, epoch); later revisions and copies go."""
    return keep_first(obs, ["station_id", "epoch"], order)


def dedup_readings(obs: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """First row per (station_id, epoch, temp, wind_speed_ms).

    A revised reading at the same instant (other temperature or wind)
    survives beside the original; exact repeats go.
    """
    return keep_first(obs, ["station_id", "epoch", "temp", "wind_speed_ms"], order)


def complete_row(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when no listed column is null and no double column is NaN."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    conds = []
    for c in cols:
        conds.append(F.col(c).isNotNull())
        if types[c] in ("double", "float"):
            conds.append(~F.isnan(F.col(c)))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN) in the listed columns; repeats kept."""
    return df.where(complete_row(df, cols))


def missing_as_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN measures become null so that they count as missing."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def readings(obs: DataFrame, measures: Sequence[str] = ("temp",)) -> DataFrame:
    """Station readings: first row per (station_id, epoch), NaN measures as null."""
    return missing_as_null(dedup_station_time(obs), measures)


def series(obs: DataFrame, value: str = "temp") -> DataFrame:
    """Readings with a value, the input of every series operator."""
    return readings(obs, (value,)).where(F.col(value).isNotNull())
