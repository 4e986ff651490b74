"""Time columns computed from epoch seconds.

All expressions work on ``timestamp_ntz`` wall clocks so results never depend
on the session time zone: the UTC wall clock is the Unix origin plus the
epoch, and a station's wall clock is that value converted from UTC into the
station's IANA zone (daylight saving applied per instant).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions._cols import as_col


def utc_wallclock(epoch="epoch") -> Column:
    """UTC wall-clock time of an epoch in seconds, as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=as_col(epoch).cast("decimal(18,6)")
    )


def local_wallclock(epoch="epoch", zone="zone") -> Column:
    """Wall-clock time of an epoch in a named zone, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), as_col(zone), utc_wallclock(epoch))


def utc_text(epoch="epoch") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch in UTC."""
    return F.date_format(utc_wallclock(epoch), "yyyy-MM-dd HH:mm:ss")


def utc_year(epoch="epoch") -> Column:
    return F.year(utc_wallclock(epoch))


def calendar_date(year, month, day) -> Column:
    """A date built from its parts; invalid parts give null."""
    text = F.format_string("%04d-%02d-%02d", as_col(year), as_col(month), as_col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


LOCAL_FIELDS = ["local_time", "date", "year", "month", "day", "hour", "minute", "frac_hour"]


def with_local_calendar(df, epoch: str = "epoch", zone: str = "zone", fields=None):
    """Add local wall-clock time and its calendar fields.

    One zone conversion per row; the calendar fields are read from it. The
    UTC axis (``epoch``) is kept, so two instants of a fall-back hour that
    share local fields stay distinct.
    """
    fields = set(fields or LOCAL_FIELDS)
    df = df.withColumn("local_time", local_wallclock(epoch, zone))
    lt = F.col("local_time")
    exprs = {
        "date": F.to_date(lt),
        "year": F.year(lt),
        "month": F.month(lt),
        "day": F.dayofmonth(lt),
        "hour": F.hour(lt),
        "minute": F.minute(lt),
        "frac_hour": F.hour(lt) + F.minute(lt) / F.lit(60.0),
    }
    df = df.withColumns({k: v for k, v in exprs.items() if k in fields})
    if "local_time" not in fields:
        df = df.drop("local_time")
    return df


SEASONS = ("winter", "spring", "summer", "autumn")


def season_of(date) -> dict[str, Column]:
    """Meteorological season of a date and its bounds.

    Winter is December to February and belongs to its December's year, so
    2020-02-29 is winter 2019, running 2019-12-01 to 2020-02-29. Real leap
    years are used.
    """
    d = as_col(date)
    m = F.month(d)
    season = (
        F.when(m.isin(12, 1, 2), F.lit("winter"))
        .when(m.isin(3, 4, 5), F.lit("spring"))
        .when(m.isin(6, 7, 8), F.lit("summer"))
        .otherwise(F.lit("autumn"))
    )
    season_year = F.when(m <= 2, F.year(d) - 1).otherwise(F.year(d))
    first_month = F.when(m == 12, 12).when(m <= 2, 12).otherwise(((m - 3) / 3).cast("int") * 3 + 3)
    start = F.make_date(season_year, first_month, F.lit(1))
    end = F.last_day(F.add_months(start, 2))
    return {"season_year": season_year.cast("int"), "season": season, "start": start, "end": end}
