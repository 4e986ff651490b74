"""Dimension files: station zones (CSV) and the station catalog (JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
    ]
)


def read_station_zones(spark: SparkSession, path: str, name_col: str = "City_name", zone_col: str = "Time_Zone") -> DataFrame:
    """Station-to-zone CSV (headed) as (station, zone); repeated rows collapse.

    Text comes back as written, spaces and line breaks in quoted fields included; an empty field is empty text.
    """
    raw = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path)
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    return raw.select(text(name_col).alias("station"), text(zone_col).alias("zone")).distinct()


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The station catalog: a JSON array (or JSON lines) of id, name, country, coord."""
    return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)
