"""Helpers shared by the corpus operators: tables, stable splits and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A parquet table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: a split that is stable across runs; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def sample_rows(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df`` in the order of a hash of their id, so equal tables give equal samples.

    Only ids are sorted; the rows themselves are found by a join with the ``rows`` chosen ids.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = df.select(id_col).where(F.col(id_col).isNotNull()).orderBy(order, id_col).limit(rows).distinct()
    return df.join(F.broadcast(chosen), id_col, "left_semi")
