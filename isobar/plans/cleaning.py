"""Cleaning, relabelling and lookup jobs over the archive and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.timecols import with_local_calendar
from isobar.operators import files
from isobar.operators import readings as rd
from isobar.operators import zones as zn
from isobar.schema import DOUBLE_FIELDS, OBSERVATION_COLUMNS
from isobar.plans.common import STATION_LOOKUP_CTE, localized_cte, lookup, observations
from isobar.sources import co2, history, payloads, tables


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """First row per station, instant, temperature and wind speed; revisions survive."""
    return rd.dedup_readings(observations(spark, root))


DEDUP_READINGS_SQL = """
SELECT * FROM observations
QUALIFY row_number() OVER (PARTITION BY station_id, epoch, temp, wind_speed_ms ORDER BY source_file, line_no) = 1"""


def dedup_station_time(spark: SparkSession, root: str) -> DataFrame:
    """First row per station and instant in arrival order."""
    return rd.dedup_station_time(observations(spark, root))


DEDUP_STATION_TIME_SQL = """
SELECT * FROM observations
QUALIFY row_number() OVER (PARTITION BY station_id, epoch ORDER BY source_file, line_no) = 1"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with no missing field; zeros standing for missing are kept."""
    return rd.drop_incomplete(observations(spark, root))


DROP_INCOMPLETE_SQL = "SELECT * FROM observations WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in OBSERVATION_COLUMNS] + [f"NOT isnan({c})" for c in DOUBLE_FIELDS]
)


def canonical_station(spark: SparkSession, root: str) -> DataFrame:
    """Every row's station text with its canonical label."""
    obs = observations(spark, root, ["source_file", "line_no", "station_id", "station"])
    return zn.canonical_station(obs, tables.station_aliases(spark, root))


CANONICAL_STATION_SQL = """
SELECT o.source_file, o.line_no, o.station_id, o.station, coalesce(a.station, o.station) AS label
FROM observations o LEFT JOIN station_aliases a ON a.alias = o.station"""


def local_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each row's zone, local wall-clock time and calendar fields; UTC axis kept."""
    obs = observations(spark, root, ["source_file", "line_no", "station_id", "station", "epoch"])
    local = with_local_calendar(
        zn.attach_zone(obs, lookup(spark, root)),
        fields=["local_time", "year", "month", "day", "hour", "minute", "frac_hour"],
    )
    return local.select(
        "source_file", "line_no", "station_id", "epoch", "zone", "local_time",
        "year", "month", "day", "hour", "minute", "frac_hour",
    )


LOCAL_CALENDAR_SQL = "WITH " + STATION_LOOKUP_CTE.strip() + ",\n" + localized_cte("observations", "lo").strip() + """
SELECT source_file, line_no, station_id, epoch, zone, local_time, year, month, day, hour::INT AS hour,
       minute::INT AS minute, frac_hour FROM lo"""


def lookup_station_ids(spark: SparkSession, root: str, names=None) -> DataFrame:
    """Catalog ids, countries and coordinates of station names (default: the zoned stations)."""
    if names is None:
        wanted = tables.station_zones(spark, root).select(F.col("station").alias("name"))
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "name string")
    return zn.lookup_station_ids(tables.table(spark, root, "stations"), wanted)


LOOKUP_STATION_IDS_SQL = """
SELECT s.name, s.id, s.country, s.coord.lon AS lon, s.coord.lat AS lat
FROM stations s WHERE s.name IN (SELECT station FROM station_zones)"""


def history_to_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Legacy daily °F lines parsed to dated Celsius values."""
    return history.parse_daily_lines(tables.table(spark, root, "daily_history_lines"))


HISTORY_TO_CELSIUS_SQL = """
WITH p AS (
  SELECT source_file, line_no, string_split(trim(regexp_replace(line, '[\t ]+', ' ', 'g')), ' ') AS f
  FROM daily_history_lines),
q AS (
  SELECT source_file, line_no,
         try_cast(printf('%04d-%02d-%02d', try_cast(f[3] AS INT), try_cast(f[1] AS INT), try_cast(f[2] AS INT)) AS DATE) AS date,
         try_cast(f[4] AS DOUBLE) AS temp_f
  FROM p WHERE len(f) = 4)
SELECT source_file, line_no, date, temp_f, (temp_f - 32.0) * 5.0 / 9.0 AS temp_c
FROM q WHERE date IS NOT NULL AND temp_f IS NOT NULL AND NOT isnan(temp_f) AND temp_f <> -99"""


def clean_co2_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly CO2 with missing markers as nulls and a month-start date."""
    return co2.clean_co2(tables.table(spark, root, "co2_monthly"))


CLEAN_CO2_SERIES_SQL = """
SELECT make_date(year, month, 1) AS month_start, year, month, decimal_year,
       CASE WHEN average = -99.99 THEN NULL ELSE average END AS average, interpolated, trend,
       CASE WHEN n_days < 0 THEN NULL ELSE n_days END AS n_days
FROM co2_monthly"""


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every landed feed body as flat reading fields, nulls where members are absent."""
    return payloads.flatten_payloads(tables.table(spark, root, "payloads"))


def select_files_by_stem(spark: SparkSession, root: str, include=None, exclude=()) -> DataFrame:
    """Archive rows whose file stem is included and not excluded, with the stem."""
    return files.select_files_by_stem(observations(spark, root), include, exclude)


SELECT_FILES_BY_STEM_SQL = """
SELECT split_part(split_part(source_file, '/', -1), '.', 1) AS source_stem, * FROM observations"""


def scan_station_files(spark: SparkSession, root: str, names=None) -> DataFrame:
    """All archive rows of named stations from both layouts, under every spelling."""
    zones = tables.station_zones(spark, root)
    if names is None:
        wanted = zones.select(F.col("station").alias("label")).distinct()
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "label string")
    aliases = tables.station_aliases(spark, root)
    spellings = wanted.select(F.col("label").alias("text"), "label").unionByName(
        aliases.join(wanted, aliases["station"] == wanted["label"]).select(F.col("alias").alias("text"), "label")
    )
    return files.scan_station_files(observations(spark, root), spellings)


SCAN_STATION_FILES_SQL = """
WITH names AS (SELECT DISTINCT station AS label FROM station_zones),
sp AS (SELECT label AS text, label FROM names
       UNION SELECT a.alias, n.label FROM station_aliases a JOIN names n ON a.station = n.label),
o AS (SELECT *, regexp_replace(source_file, '^[^/]*/', '') AS below_ FROM observations)
SELECT sp.label AS station_label, o.* EXCLUDE (below_) FROM o JOIN sp
  ON o.below_ = sp.text || '.tab' OR (starts_with(o.below_, sp.text || '/') AND o.below_ LIKE '%.tab'
      AND strpos(substr(o.below_, length(sp.text) + 2), '/') = 0)"""
