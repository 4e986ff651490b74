"""Calendar aggregates over localized readings.

Inputs carry ``station_id``, ``epoch``, measures, and the local calendar
fields added by ``with_local_calendar`` (``date``, ``year``, ``month``,
``day``, ``hour``). Every aggregate is a ``groupBy`` whose partial step runs
before the shuffle, so a station with a large share of the rows costs no
more than its share of map tasks. Aggregates skip missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.timecols import season_of
from isobar.operators.joins import bounded_broadcast, join_small, small_table

KEYS = ("station_id",)


def _stats(value: str, prefix: str, count_name: str):
    v = F.col(value)
    return [
        F.count(v).alias(count_name),
        F.min(v).alias(f"{prefix}_min"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.max(v).alias(f"{prefix}_max"),
    ]


def daily_temperature(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Daily count, minimum, mean and maximum of ``temp`` per local date."""
    return df.groupBy(*keys, "date").agg(*_stats("temp", "temp", "n_temp"))


def daily_humidity(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The same daily statistics for relative humidity."""
    return df.groupBy(*keys, "date").agg(*_stats("humidity_pct", "humidity", "n_humidity"))


def monthly_temperature(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Monthly statistics over readings (not over daily means)."""
    return df.groupBy(*keys, "year", "month").agg(*_stats("temp", "temp", "n_temp"))


def annual_summary(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per local year: ascending distinct months, first and last month, mean temp."""
    return df.groupBy(*keys, "year").agg(
        F.sort_array(F.collect_set("month")).alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("temp").alias("n_temp"),
        F.avg("temp").alias("temp_mean"),
    )


def daily_precipitation(df: DataFrame, col: str = "rain_1h_mm", keys: Sequence[str] = KEYS) -> DataFrame:
    """Plain daily sum of one precipitation field; an all-missing day gives 0.

    One-hour totals polled twice an hour are summed as they are, and
    three-hour totals are not added: the column is a parameter.
    """
    return df.groupBy(*keys, "date").agg(F.coalesce(F.sum(col), F.lit(0.0)).alias("total"))


def daily_extremes(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Daily minimum and maximum temp with the local year of the day."""
    return df.groupBy(*keys, "date").agg(
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"), F.first("year").alias("year")
    )


def tropical_nights(df: DataFrame, above: float = 20.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per local year: days whose minimum is strictly above ``above``, and the warmest such minimum.

    A "night" is the whole local day, as in the archive's own reports. Years
    without a qualifying day are absent.
    """
    days = daily_extremes(df, keys).where(F.col("temp_min") > F.lit(above))
    return days.groupBy(*keys, "year").agg(
        F.count("*").alias("n_days"), F.max("temp_min").alias("warmest_min")
    )


def cold_days(df: DataFrame, below: float = 1.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days whose minimum is strictly below ``below``, with the station's count of them."""
    days = (
        df.groupBy(*keys, "date")
        .agg(F.min("temp").alias("temp_min"))
        .where(F.col("temp_min") < F.lit(below))
    )
    # The day table holds one row per station-day, so a per-station window
    # is bounded by the length of the record, not by the reading rate.
    return days.withColumn("n_station", F.count("*").over(Window.partitionBy(*keys)))


def hot_days(df: DataFrame, above: float = 30.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days whose maximum is strictly above ``above``, with the station's count of them."""
    days = (
        df.groupBy(*keys, "date")
        .agg(F.max("temp").alias("temp_max"))
        .where(F.col("temp_max") > F.lit(above))
    )
    return days.withColumn("n_station", F.count("*").over(Window.partitionBy(*keys)))


def days_with_data(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Distinct observed local dates per local year; each year counts its own days."""
    return df.groupBy(*keys, "year").agg(F.count_distinct("date").alias("n_days"))


def hourly_climatology(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Statistics of observed temp per local (month, day, hour), pooling all years."""
    return (
        df.where(F.col("temp").isNotNull())
        .groupBy(*keys, "month", "day", "hour")
        .agg(
            F.count("temp").alias("n_temp"),
            F.avg("temp").alias("temp_mean"),
            F.max("temp").alias("temp_max"),
            F.min("temp").alias("temp_min"),
            F.stddev_samp("temp").alias("temp_std"),
        )
    )


def seasonal_summary(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Statistics per meteorological season with the season's date bounds."""
    s = season_of("date")
    return (
        df.withColumns(s)
        .groupBy(*keys, "season_year", "season", "start", "end")
        .agg(
            F.count("temp").alias("n_temp"),
            F.avg("temp").alias("temp_mean"),
            F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"),
        )
    )


def monthly_climate_report(
    df: DataFrame, rain: str = "rain_1h_mm", above: float = 20.0, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Per local month: temperature statistics, rain total, observed days, tropical nights.

    Two aggregation levels: readings to days, then days to months. The day
    level carries exact partial sums, so the month mean is over readings.
    """
    daily = df.groupBy(*keys, "year", "month", "date").agg(
        F.count("temp").alias("n"),
        F.sum("temp").alias("s"),
        F.min("temp").alias("lo"),
        F.max("temp").alias("hi"),
        F.sum(rain).alias("r"),
    )
    return daily.groupBy(*keys, "year", "month").agg(
        F.sum("n").alias("n_temp"),
        F.min("lo").alias("temp_min"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("temp_mean"),
        F.max("hi").alias("temp_max"),
        F.coalesce(F.sum("r"), F.lit(0.0)).alias("rain_1h_total"),
        F.count("*").alias("days_with_data"),
        F.count(F.when(F.col("lo") > F.lit(above), 1)).alias("tropical_nights"),
    )


def dominant_year(df: DataFrame, by: Sequence[str] = ("source_file",)) -> DataFrame:
    """The local year holding most rows of each group; the earliest wins a tie."""
    per_year = df.groupBy(*by, "year").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("year").alias("year"))).alias("best")
    return per_year.groupBy(*by).agg(best, F.sum("n").alias("n_file")).select(
        *by,
        F.col("best.year").alias("year"),
        (-F.col("best.neg_n")).alias("n_rows"),
        "n_file",
    )


def keep_dominant_year(df: DataFrame, by: Sequence[str] = ("source_file",)) -> DataFrame:
    """Rows of each group's dominant local year, dropping the UTC/local spill-over."""
    years = dominant_year(df, by).select(*by, "year")
    return join_small(df, years, [*by, "year"], "left_semi")


def split_at_year(df: DataFrame, year: int = 2019, keys: Sequence[str] = KEYS) -> DataFrame:
    """Monthly mean temp, labelled 'before' or 'from' a local year."""
    side = F.when(F.col("year") < F.lit(year), F.lit("before")).otherwise(F.lit("from"))
    return (
        df.withColumn("side", side)
        .groupBy(*keys, "side", "year", "month")
        .agg(F.count("temp").alias("n_temp"), F.avg("temp").alias("temp_mean"))
    )


def stitch_year(df: DataFrame, year: int = 2019) -> DataFrame:
    """Append a station's yearly file for ``year`` to its flat-layout rows, keep the dominant year.

    Flat-layout rows (file ``<label>.tab``) count from local year ``year``
    on; the yearly file is ``<label>/<year>.tab``. Nothing is deduplicated:
    a reading stored in both files appears twice. Of these rows only those
    of the label's dominant local year are kept.
    """
    flat = F.col("source_file").endswith(F.concat(F.lit("/"), F.col("label"), F.lit(".tab")))
    yearly = F.col("source_file").endswith(F.concat(F.col("label"), F.lit(f"/{year}.tab")))
    picked = df.where((flat & (F.col("year") >= F.lit(year))) | yearly)
    return keep_dominant_year(picked, by=("label",))


def series_extent(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Reading count, first and last instant and their local years."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_readings"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.min_by("year", "epoch").alias("first_year"),
        F.max_by("year", "epoch").alias("last_year"),
    )


def coldest_reading_per_day(
    df: DataFrame, below: float = 1.0, keys: Sequence[str] = KEYS, extra=("humidity_pct", "wind_speed_ms", "source_file", "line_no")
) -> DataFrame:
    """The whole coldest reading of each local day under ``below``; earliest on a tie.

    The grouping is the full local date, so frost on the 5th of two months
    gives two rows.
    """
    packed = F.struct(F.col("temp"), F.col("epoch"), *[F.col(c) for c in extra])
    best = (
        df.where(F.col("temp").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.min(packed).alias("r"))
        .where(F.col("r.temp") < F.lit(below))
    )
    return best.select(*keys, "date", "r.epoch", "r.temp", *[f"r.{c}" for c in extra])


def diurnal_profile(df: DataFrame, cols=("temp", "humidity_pct"), keys: Sequence[str] = KEYS) -> DataFrame:
    """One curve per local day: each reading's fractional local hour and values."""
    w = Window.partitionBy(*keys, "date").orderBy("epoch")
    return df.select(
        *keys,
        "date",
        F.row_number().over(w).alias("seq"),
        "epoch",
        "frac_hour",
        *cols,
    )


def calendar_slice(df: DataFrame, year: int | None = None, month: int | None = None, days=None) -> DataFrame:
    """Rows whose local year, month and day match; ``None`` matches all."""
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    if month is not None:
        df = df.where(F.col("month") == F.lit(month))
    if days is not None:
        df = df.where(F.col("day").isin(*list(days)))
    return df


def histogram(df: DataFrame, value: str = "temp", bins: int = 100, keys: Sequence[str] = KEYS) -> DataFrame:
    """Equal-width bins between each group's minimum and maximum.

    Bin b covers [lo + (b-1)w, lo + bw) with w = (hi - lo)/bins; the last
    bin also holds the maximum and a constant series falls in bin 1. Every
    bin is returned, empty ones with count 0.
    """
    v = F.col(value)
    data = df.where(v.isNotNull())
    bounds = small_table(data.groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi")))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("lo")) / w).cast("int") + 1, F.lit(bins))
    )
    counts = (
        data.join(bounded_broadcast(bounds), list(keys))
        .groupBy(*keys, idx.alias("bin"))
        .agg(F.count("*").alias("count"))
    )
    grid = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            (F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
    )
