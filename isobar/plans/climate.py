"""Climate summaries of station readings in each station's local calendar.

Readings are the first row per (station_id, epoch) in arrival order; a null
or NaN measure counts as missing. Days, months and years are local: a
station's text picks its canonical label, the label its IANA zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import climate as cl
from isobar.plans.common import (
    LOCAL_OBSERVATIONS_PREFIX,
    LOCAL_READINGS_PREFIX,
    READINGS_PREFIX,
    local_readings,
    local_readings_prefix,
    localize,
    observations,
    readings,
)


def daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum, mean and maximum temperature per station and local date."""
    return cl.daily_temperature(local_readings(spark, root, fields=["date"]))


DAILY_TEMPERATURE_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, date, count(temp) AS n_temp, min(temp) AS temp_min, avg(temp) AS temp_mean, max(temp) AS temp_max
FROM lr GROUP BY station_id, date"""


def daily_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum, mean and maximum relative humidity per station and local date."""
    return cl.daily_humidity(local_readings(spark, root, measures=("humidity_pct",), fields=["date"]))


DAILY_HUMIDITY_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, date, count(humidity_pct) AS n_humidity, min(humidity_pct) AS humidity_min,
       avg(humidity_pct) AS humidity_mean, max(humidity_pct) AS humidity_max
FROM lr GROUP BY station_id, date"""


def daily_temperature_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature and humidity statistics side by side; a measure without values on a day is null."""
    rows = local_readings(spark, root, measures=("temp", "humidity_pct"), fields=["date"])
    stats = {"min": F.min, "mean": F.avg, "max": F.max}
    return rows.groupBy("station_id", "date").agg(
        *[f("temp").alias(f"temp_{k}") for k, f in stats.items()],
        *[f("humidity_pct").alias(f"humidity_{k}") for k, f in stats.items()],
    )


DAILY_TEMPERATURE_HUMIDITY_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, date, min(temp) AS temp_min, avg(temp) AS temp_mean, max(temp) AS temp_max,
       min(humidity_pct) AS humidity_min, avg(humidity_pct) AS humidity_mean, max(humidity_pct) AS humidity_max
FROM lr GROUP BY station_id, date"""


def monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature statistics over readings per station."""
    return cl.monthly_temperature(local_readings(spark, root, fields=["year", "month"]))


MONTHLY_TEMPERATURE_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, year, month, count(temp) AS n_temp, min(temp) AS temp_min, avg(temp) AS temp_mean, max(temp) AS temp_max
FROM lr GROUP BY station_id, year, month"""


def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Months present, first and last month and mean temperature per local year."""
    return cl.annual_summary(local_readings(spark, root, fields=["year", "month"]))


ANNUAL_SUMMARY_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, year, list_sort(list(DISTINCT month)) AS months, min(month) AS first_month,
       max(month) AS last_month, count(temp) AS n_temp, avg(temp) AS temp_mean
FROM lr GROUP BY station_id, year"""


def daily_precipitation(spark: SparkSession, root: str, col: str = "rain_1h_mm") -> DataFrame:
    """Daily total of a rain or snow field per station and local date."""
    return cl.daily_precipitation(local_readings(spark, root, extra=[col], fields=["date"]), col)


DAILY_PRECIPITATION_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, date, coalesce(sum(rain_1h_mm), 0.0) AS total FROM lr GROUP BY station_id, date"""


def tropical_nights(spark: SparkSession, root: str, above: float = 20.0) -> DataFrame:
    """Days with minimum above 20 °C per local year, and the warmest such minimum."""
    return cl.tropical_nights(local_readings(spark, root, fields=["date", "year"]), above)


TROPICAL_NIGHTS_SQL = LOCAL_READINGS_PREFIX + """,
days AS (SELECT station_id, date, min(year) AS year, min(temp) AS tmin FROM lr GROUP BY station_id, date)
SELECT station_id, year, count(*) AS n_days, max(tmin) AS warmest_min FROM days WHERE tmin > 20
GROUP BY station_id, year"""


def cold_days(spark: SparkSession, root: str, below: float = 1.0) -> DataFrame:
    """Local days with minimum below 1 °C and their count per station."""
    return cl.cold_days(local_readings(spark, root, fields=["date"]), below)


COLD_DAYS_SQL = LOCAL_READINGS_PREFIX + """,
days AS (SELECT station_id, date, min(temp) AS temp_min FROM lr GROUP BY station_id, date HAVING min(temp) < 1)
SELECT station_id, date, temp_min, count(*) OVER (PARTITION BY station_id) AS n_station FROM days"""


def hot_days(spark: SparkSession, root: str, above: float = 30.0) -> DataFrame:
    """Local days with maximum above 30 °C and their count per station."""
    return cl.hot_days(local_readings(spark, root, fields=["date"]), above)


HOT_DAYS_SQL = LOCAL_READINGS_PREFIX + """,
days AS (SELECT station_id, date, max(temp) AS temp_max FROM lr GROUP BY station_id, date HAVING max(temp) > 30)
SELECT station_id, date, temp_max, count(*) OVER (PARTITION BY station_id) AS n_station FROM days"""


def days_with_data(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observed local days per station and local year."""
    return cl.days_with_data(local_readings(spark, root, fields=["date", "year"]))


DAYS_WITH_DATA_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, year, count(DISTINCT date) AS n_days FROM lr GROUP BY station_id, year"""


def hourly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Temperature statistics per station and local month, day and hour over all years."""
    return cl.hourly_climatology(local_readings(spark, root, fields=["month", "day", "hour"]))


HOURLY_CLIMATOLOGY_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, month, day, hour, count(temp) AS n_temp, avg(temp) AS temp_mean, max(temp) AS temp_max,
       min(temp) AS temp_min, stddev_samp(temp) AS temp_std
FROM lr WHERE temp IS NOT NULL GROUP BY station_id, month, day, hour"""


def seasonal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Temperature statistics per station and meteorological season with its bounds."""
    return cl.seasonal_summary(local_readings(spark, root, fields=["date"]))


SEASONAL_SUMMARY_SQL = LOCAL_READINGS_PREFIX + """,
s AS (
  SELECT *, CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
                 WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
         (CASE WHEN month(date) <= 2 THEN year(date) - 1 ELSE year(date) END)::INT AS season_year,
         CASE WHEN month(date) IN (12, 1, 2) THEN 12 WHEN month(date) IN (3, 4, 5) THEN 3
              WHEN month(date) IN (6, 7, 8) THEN 6 ELSE 9 END AS m0
  FROM lr)
SELECT station_id, season_year, season, make_date(season_year, m0, 1) AS start,
       last_day(make_date(season_year, m0, 1) + INTERVAL 2 MONTH) AS "end",
       count(temp) AS n_temp, avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max
FROM s GROUP BY station_id, season_year, season, m0"""


def monthly_climate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local month: temperature, one-hour rain, observed days, tropical nights."""
    return cl.monthly_climate_report(
        local_readings(spark, root, extra=["rain_1h_mm"], fields=["date", "year", "month"])
    )


MONTHLY_CLIMATE_REPORT_SQL = LOCAL_READINGS_PREFIX + """,
days AS (SELECT station_id, year, month, date, min(temp) AS lo FROM lr GROUP BY ALL)
SELECT m.*, t.tropical_nights FROM (
  SELECT station_id, year, month, count(temp) AS n_temp, min(temp) AS temp_min, avg(temp) AS temp_mean,
         max(temp) AS temp_max, coalesce(sum(rain_1h_mm), 0.0) AS rain_1h_total, count(DISTINCT date) AS days_with_data
  FROM lr GROUP BY station_id, year, month) m
JOIN (SELECT station_id, year, month, count(*) FILTER (WHERE lo > 20) AS tropical_nights FROM days GROUP BY ALL) t
USING (station_id, year, month)"""


def histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of each station's temperatures."""
    return cl.histogram(readings(spark, root), "temp", bins)


HISTOGRAM_SQL = READINGS_PREFIX + """,
b AS (SELECT station_id, min(temp) AS lo, max(temp) AS hi FROM readings WHERE temp IS NOT NULL GROUP BY station_id),
c AS (
  SELECT r.station_id,
         CASE WHEN hi = lo THEN 1 ELSE least(floor((temp - lo) / ((hi - lo) / 100.0))::INT + 1, 100) END AS bin,
         count(*) AS n
  FROM readings r JOIN b USING (station_id) WHERE temp IS NOT NULL GROUP BY ALL)
SELECT b.station_id, g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / 100.0) AS lower,
       lo + g.bin * ((hi - lo) / 100.0) AS upper, coalesce(c.n, 0) AS count
FROM b CROSS JOIN range(1, 101) g(bin) LEFT JOIN c ON c.station_id = b.station_id AND c.bin = g.bin"""


def coldest_reading_per_day(spark: SparkSession, root: str, below: float = 1.0) -> DataFrame:
    """The whole coldest reading of each local day whose minimum is below 1 °C."""
    lr = local_readings(
        spark, root, measures=("temp",), extra=["humidity_pct", "wind_speed_ms"], fields=["date"]
    )
    return cl.coldest_reading_per_day(lr, below)


COLDEST_READING_PER_DAY_SQL = local_readings_prefix(("temp",)) + """
SELECT station_id, date, epoch, temp, humidity_pct, wind_speed_ms, source_file, line_no
FROM lr WHERE temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY temp, epoch) = 1 AND temp < 1"""


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and humidity against fractional local hour, one curve per local day."""
    lr = local_readings(spark, root, measures=("temp", "humidity_pct"), fields=["date", "frac_hour"])
    return cl.diurnal_profile(lr)


DIURNAL_PROFILE_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, date, row_number() OVER (PARTITION BY station_id, date ORDER BY epoch)::INT AS seq,
       epoch, frac_hour, temp, humidity_pct FROM lr"""


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading instant and local year of each station."""
    return cl.series_extent(local_readings(spark, root, fields=["year"]))


SERIES_EXTENT_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, count(*) AS n_readings, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       arg_min(year, epoch) AS first_year, arg_max(year, epoch) AS last_year
FROM lr GROUP BY station_id"""


def split_at_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Monthly mean temperature on each side of a local year."""
    return cl.split_at_year(local_readings(spark, root, fields=["year", "month"]), year)


SPLIT_AT_YEAR_SQL = LOCAL_READINGS_PREFIX + """
SELECT station_id, CASE WHEN year < 2019 THEN 'before' ELSE 'from' END AS side, year, month,
       count(temp) AS n_temp, avg(temp) AS temp_mean
FROM lr GROUP BY ALL"""


def dominant_year(spark: SparkSession, root: str) -> DataFrame:
    """Each archive file's dominant local year, counting repeats."""
    obs = observations(spark, root, ["source_file", "station", "epoch"])
    return cl.dominant_year(localize(spark, root, obs, fields=["year"]))


DOMINANT_YEAR_SQL = LOCAL_OBSERVATIONS_PREFIX + """,
c AS (SELECT source_file, year, count(*) AS n FROM lo GROUP BY ALL)
SELECT source_file, arg_min(year, (-n, year)) AS year, max(n) AS n_rows, sum(n)::BIGINT AS n_file
FROM c GROUP BY source_file"""


def keep_dominant_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each archive file's dominant local year, with that year."""
    obs = observations(spark, root)
    local = localize(spark, root, obs, fields=["year"])
    return cl.keep_dominant_year(local).select(*obs.columns, "year")


KEEP_DOMINANT_YEAR_SQL = LOCAL_OBSERVATIONS_PREFIX + """,
c AS (SELECT source_file, year, count(*) AS n FROM lo GROUP BY ALL),
d AS (SELECT source_file, arg_min(year, (-n, year)) AS year FROM c GROUP BY source_file)
SELECT lo.* EXCLUDE (label, zone, local_time, date, month, day, hour, minute, frac_hour)
FROM lo JOIN d USING (source_file, year)"""


def stitch_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Older flat-file rows stitched to the yearly file of one year, dominant year kept."""
    obs = observations(spark, root, ["source_file", "line_no", "station", "station_id", "epoch", "temp"])
    local = localize(spark, root, obs, fields=["year"])
    return cl.stitch_year(local, year).select(
        "label", "source_file", "line_no", "station_id", "epoch", "temp", "year"
    )


STITCH_YEAR_SQL = LOCAL_OBSERVATIONS_PREFIX + """,
p AS (SELECT * FROM lo WHERE (source_file LIKE '%/' || label || '.tab' AND year >= 2019)
                          OR source_file LIKE '%' || label || '/2019.tab'),
c AS (SELECT label, year, count(*) AS n FROM p GROUP BY ALL),
d AS (SELECT label, arg_min(year, (-n, year)) AS year FROM c GROUP BY label)
SELECT label, source_file, line_no, station_id, epoch, temp, year FROM p JOIN d USING (label, year)"""


def _utc_epoch(d: dt.date) -> int:
    return calendar.timegm(d.timetuple())


# Widest offsets of civil time zones from UTC, used to widen a local
# calendar range to an epoch range the parquet scan can filter on.
_MAX_EAST_S = 14 * 3600
_MAX_WEST_S = 12 * 3600


def calendar_slice(spark: SparkSession, root: str, year: int = 2020, month: int | None = 1, days=None) -> DataFrame:
    """Readings of one local year, month and list of days; repeats kept.

    A padded epoch range is pushed to the scan before the zone conversion,
    so only the row groups around the requested period are read.
    """
    first = dt.date(year, month or 1, 1)
    last_month = month or 12
    after = dt.date(year + (last_month == 12), last_month % 12 + 1, 1)
    lo = _utc_epoch(first) - _MAX_EAST_S
    hi = _utc_epoch(after) + _MAX_WEST_S
    obs = observations(spark, root, ["source_file", "line_no", "station", "station_id", "epoch", "temp"])
    obs = obs.where((F.col("epoch") >= lo) & (F.col("epoch") < hi))
    local = localize(spark, root, obs, fields=["year", "month", "day"])
    return cl.calendar_slice(local, year, month, days).select(
        "source_file", "line_no", "station_id", "epoch", "temp", "year", "month", "day"
    )


CALENDAR_SLICE_SQL = LOCAL_OBSERVATIONS_PREFIX + """
SELECT source_file, line_no, station_id, epoch, temp, year, month, day FROM lo WHERE year = 2020 AND month = 1"""


def daily_mean_interval(spark: SparkSession, root: str, level: float = 0.95, draws: int = 1000, seed: int = 0) -> DataFrame:
    """Daily mean humidity per station with a bootstrap confidence band."""
    from isobar.operators.bootstrap import daily_mean_interval as band

    lr = local_readings(spark, root, measures=("humidity_pct",), fields=["date"])
    return band(lr, "humidity_pct", level, draws, seed)
