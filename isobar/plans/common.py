"""Steps shared by the jobs: readings, labels, zones and local calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isobar.functions.timecols import with_local_calendar
from isobar.operators import readings as rd
from isobar.operators.series import dealt, tasks_for
from isobar.operators.zones import attach_zone, station_lookup
from isobar.sources import tables

READING_KEYS = ["source_file", "line_no", "station_id", "epoch"]


def observations(spark: SparkSession, root: str, cols: Sequence[str] | None = None) -> DataFrame:
    obs = tables.observations(spark, root)
    return obs.select(*cols) if cols else obs


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return station_lookup(tables.station_aliases(spark, root), tables.station_zones(spark, root))


def readings(spark: SparkSession, root: str, measures: Sequence[str] = ("temp",), extra: Sequence[str] = ()) -> DataFrame:
    """First row per (station_id, epoch) by arrival; NaN measures as null.

    Only the needed columns are read, so the scan prunes the rest. Large tables are dealt by
    the key over tasks of bounded size before copies go.
    """
    cols = list(dict.fromkeys([*READING_KEYS, *measures, *extra]))
    obs = observations(spark, root, cols)
    return rd.readings(dealt(obs, tasks_for(obs), "station_id", "epoch"), measures)


def localize(spark: SparkSession, root: str, df: DataFrame, fields=None) -> DataFrame:
    """Attach label, zone and local calendar fields to rows carrying ``station``."""
    return with_local_calendar(attach_zone(df, lookup(spark, root)), fields=fields)


def local_readings(
    spark: SparkSession, root: str, measures: Sequence[str] = ("temp",), extra: Sequence[str] = (), fields=None
) -> DataFrame:
    """Readings with their station's local calendar."""
    return localize(spark, root, readings(spark, root, measures, ["station", *extra]), fields)


def series(spark: SparkSession, root: str, value: str = "temp") -> DataFrame:
    """Readings with a value: (station_id, epoch, value)."""
    r = readings(spark, root, (value,))
    return r.where(r[value].isNotNull()).select("station_id", "epoch", value)


# DuckDB building blocks for the expected-result SQL of the jobs. ``readings`` is
# the first row per (station_id, epoch) with NaN measures as null;
# ``local_readings`` adds label, zone and the local calendar.
def readings_cte(nan_cols=("temp", "humidity_pct")) -> str:
    """DuckDB CTE ``readings``: first row per (station_id, epoch), NaN as null in ``nan_cols``."""
    repl = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in nan_cols)
    return f"""
readings AS (
  SELECT * REPLACE ({repl})
  FROM observations
  QUALIFY row_number() OVER (PARTITION BY station_id, epoch ORDER BY source_file, line_no) = 1
)"""


READINGS_CTE = readings_cte()

STATION_LOOKUP_CTE = """
zone_of AS (SELECT DISTINCT station AS label, zone FROM station_zones),
station_lookup AS (
  SELECT alias AS text, station AS label FROM station_aliases
  UNION ALL
  SELECT label AS text, label FROM zone_of WHERE label NOT IN (SELECT alias FROM station_aliases)
)"""


def localized_cte(source: str, name: str) -> str:
    """DuckDB CTE adding label, zone and local calendar to ``source`` rows."""
    return f"""
{name}_z AS (
  SELECT s.*, coalesce(l.label, s.station) AS label,
         CASE WHEN z.zone IS NULL THEN error('no zone') ELSE z.zone END AS zone
  FROM {source} s
  LEFT JOIN station_lookup l ON s.station = l.text
  LEFT JOIN zone_of z ON z.label = coalesce(l.label, s.station)
),
{name} AS (
  SELECT *, CAST(local_time AS DATE) AS date, year(local_time)::INT AS year,
         month(local_time)::INT AS month, day(local_time)::INT AS day,
         hour(local_time)::INT AS hour, minute(local_time)::INT AS minute,
         hour(local_time) + minute(local_time) / 60.0 AS frac_hour
  FROM (SELECT *, timezone(zone, to_timestamp(epoch)) AS local_time FROM {name}_z)
)"""


def local_readings_prefix(nan_cols=("temp", "humidity_pct")) -> str:
    return (
        "WITH " + readings_cte(nan_cols).strip() + ",\n" + STATION_LOOKUP_CTE.strip() + ",\n"
        + localized_cte("readings", "lr").strip()
    )


LOCAL_READINGS_PREFIX = local_readings_prefix()
LOCAL_OBSERVATIONS_PREFIX = (
    "WITH " + STATION_LOOKUP_CTE.strip() + ",\n" + localized_cte("observations", "lo").strip()
)
READINGS_PREFIX = "WITH " + READINGS_CTE.strip()
