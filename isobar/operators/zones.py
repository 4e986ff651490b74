"""Station labels and time zones.

Every spelling of a station (case, spaces, accents, Unicode form) maps to a
canonical label through the alias table; a text that is not an alias is its
own label. The label selects the station's IANA zone. Both lookups are
folded into one small table keyed by station text, so the readings meet a
single broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.joins import bounded_broadcast


def station_lookup(aliases: DataFrame, zones: DataFrame) -> DataFrame:
    """``text -> (label, zone)`` for every alias and every zoned station.

    Repeated zone rows count once. A label without a zone gets a null zone;
    using it raises (see ``attach_zone``).
    """
    zone_of = zones.select(F.col("station").alias("label"), "zone").distinct()
    by_alias = aliases.select(F.col("alias").alias("text"), F.col("station").alias("label"))
    by_self = (
        zone_of.select(F.col("label").alias("text"), "label")
        .join(by_alias.select("text"), "text", "left_anti")
    )
    return by_alias.unionByName(by_self).join(zone_of, "label", "left").select("text", "label", "zone")


def canonical_station(df: DataFrame, aliases: DataFrame, text: str = "station") -> DataFrame:
    """Add ``label``: the canonical name of the row's station text.

    Matching is exact on text. Relabelling comes before deduplication, so
    repeats spelled differently become equal in label.
    """
    lookup = aliases.select(F.col("alias").alias("_text"), F.col("station").alias("_label"))
    out = df.join(bounded_broadcast(lookup), F.col(text) == F.col("_text"), "left")
    return out.withColumn("label", F.coalesce("_label", F.col(text))).drop("_text", "_label")


def attach_zone(df: DataFrame, lookup: DataFrame, text: str = "station") -> DataFrame:
    """Add ``label`` and ``zone``; a row whose label has no zone is an error."""
    lk = lookup.select(F.col("text").alias("_text"), F.col("label").alias("_label"), F.col("zone").alias("_zone"))
    out = df.join(bounded_broadcast(lk), F.col(text) == F.col("_text"), "left")
    label = F.coalesce(F.col("_label"), F.col(text))
    zone = F.when(
        F.col("_zone").isNull(),
        F.raise_error(F.concat(F.lit("no time zone for station label: "), label)),
    ).otherwise(F.col("_zone"))
    return out.withColumns({"label": label, "zone": zone}).drop("_text", "_label", "_zone")


def lookup_station_ids(stations: DataFrame, names: DataFrame) -> DataFrame:
    """Catalog rows whose name equals a requested name exactly.

    A name listed in several countries yields several rows; an unknown name
    yields none.
    """
    cat = stations.select(
        F.col("name"),
        F.col("id"),
        F.col("country"),
        F.col("coord.lon").alias("lon"),
        F.col("coord.lat").alias("lat"),
    )
    wanted = names.select(F.col("name")).distinct()
    return cat.join(bounded_broadcast(wanted), "name", "inner")
