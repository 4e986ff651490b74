"""Parquet tables of a dataset root: ``<root>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table. Column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "observations")


def station_zones(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "station_zones")


def station_aliases(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "station_aliases")
