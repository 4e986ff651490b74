"""Legacy daily mean temperature text: month, day, year and °F per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.timecols import calendar_date
from isobar.functions.units import fahrenheit_to_celsius

# Marker the legacy files use for a missing day.
MISSING_MARKERS = (-99.0,)


def parse_daily_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Typed (date, temp_f, temp_c) rows from whitespace-separated lines.

    A line yields a row only with exactly four fields forming a valid date
    and a number. Values numerically equal to a missing marker are dropped
    (a genuine 99.5 °F is kept).
    """
    parts = F.split(F.trim(F.regexp_replace(F.col(text), r"[\t ]+", " ")), " ")
    p = lines.withColumn("_f", parts)
    four = F.size("_f") == 4
    month = F.get(F.col("_f"), 0).try_cast("int")
    day = F.get(F.col("_f"), 1).try_cast("int")
    year = F.get(F.col("_f"), 2).try_cast("int")
    number = F.get(F.col("_f"), 3)
    value = F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), number.try_cast("double"))
    keep = [c for c in lines.columns if c != text]
    out = p.where(four).select(
        *keep,
        calendar_date(year, month, day).alias("date"),
        value.alias("temp_f"),
    )
    out = out.where(F.col("date").isNotNull() & F.col("temp_f").isNotNull() & ~F.isnan("temp_f"))
    out = out.where(~F.col("temp_f").isin(*MISSING_MARKERS))
    return out.withColumn("temp_c", fahrenheit_to_celsius("temp_f"))


def scan_daily_text(spark, paths) -> DataFrame:
    """Read legacy text files line by line (file path kept) and parse them."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )
    return parse_daily_lines(lines)
