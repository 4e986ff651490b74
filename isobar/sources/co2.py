"""Monthly atmospheric CO2 series with its missing-value markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Markers in the published series: -99.99 for a missing monthly average,
# a negative day count where the count is unknown.
MISSING_AVERAGE = -99.99

CO2_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("decimal_year", T.DoubleType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("interpolated", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("n_days", T.IntegerType()),
    ]
)


def clean_co2(df: DataFrame) -> DataFrame:
    """Markers to null and a month-start date added; other values unchanged."""
    return df.select(
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        "year",
        "month",
        "decimal_year",
        F.when(F.col("average") == F.lit(MISSING_AVERAGE), F.lit(None).cast("double"))
        .otherwise(F.col("average"))
        .alias("average"),
        "interpolated",
        "trend",
        F.when(F.col("n_days") < 0, F.lit(None).cast("int")).otherwise(F.col("n_days")).alias("n_days"),
    )


def scan_monthly_co2(spark, path: str) -> DataFrame:
    """Read the published CSV (comment lines start with '#') with an explicit schema."""
    raw = spark.read.csv(path, schema=CO2_SCHEMA, header=True, comment="#")
    return clean_co2(raw)
