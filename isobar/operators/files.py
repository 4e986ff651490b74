"""File identity of archive rows: stems, station folders, layouts.

An archive path is ``<node>/<station>.tab`` (older flat layout) or
``<node>/<station>/<UTC year>.tab`` (yearly layout).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.joins import bounded_broadcast, join_small


def file_stem(path="source_file") -> Column:
    """Last path segment up to its first dot: a station name or a year."""
    return F.substring_index(F.substring_index(F.col(path), "/", -1), ".", 1)


def without_tab(path="source_file") -> Column:
    """The path without its final ``.tab``."""
    return F.regexp_replace(F.col(path), r"\.tab$", "")


def select_files_by_stem(df: DataFrame, include=None, exclude=()) -> DataFrame:
    """Rows whose file stem is included (``None`` for all) and not excluded."""
    out = df.withColumn("source_stem", file_stem())
    if include is not None:
        out = out.where(F.col("source_stem").isin(*list(include)))
    if exclude:
        out = out.where(~F.col("source_stem").isin(*list(exclude)))
    return out.select("source_stem", *df.columns)


def scan_station_files(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Rows stored under a named station in either layout, labelled with its name.

    ``spellings`` maps every accepted spelling (``text``) to its canonical
    name (``label``). Matching is exact on text. Each distinct path contributes two
    candidate names, the flat file's stem and the yearly file's folder, which are
    equi-joined to the small spelling table; rows then find their label by path.
    """
    below = F.regexp_replace(F.col("source_file"), r"^[^/]*/", "")
    flat = F.regexp_extract(below, r"^(.*)\.tab$", 1)
    yearly = F.regexp_extract(below, r"^(.*)/[^/]*\.tab$", 1)
    cand = F.array_distinct(F.array(flat, yearly))
    paths = df.select("source_file").distinct().withColumn("_cand", F.explode(F.filter(cand, lambda c: c != F.lit(""))))
    sp = bounded_broadcast(spellings.select(F.col("text").alias("_cand"), F.col("label").alias("station_label")).distinct())
    return join_small(df, paths.join(sp, "_cand").drop("_cand"), "source_file").select("station_label", *df.columns)
