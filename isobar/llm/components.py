"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.session import materialize



def components(links: DataFrame) -> DataFrame:
    """``component`` (the smallest reachable node) for every ``node`` of ``links`` (columns ``a`` and ``b``).

    Each pass gives every node the neighbour of lowest rank, itself included, as its new
    name, and keeps the links between different names. Ranks change with every pass, so
    long chains shrink by a constant share. All steps are aggregates and joins.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct())
    names = []
    while edges.take(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seed = len(names)
        # Low node numbers win the first pass: stars around their smallest member end there.
        rank = lambda c, s=seed: F.struct((F.xxhash64(c, F.lit(s)) if s else F.lit(0)).alias("rank"), F.col(c).alias("name"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("near")).withColumn("own", rank("a"))
        name = materialize(best.select(F.col("a").alias("node"), F.least("near", "own")["name"].alias("name")))
        names.append(name)
        left, right = (name.select(F.col("node").alias(c), F.col("name").alias(f"{c}2")) for c in "ab")
        edges = edges.join(left, "a").join(right, "b").where("a2 <> b2")
        edges = materialize(edges.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    if not names:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = names[0]
    for later in names[1:]:
        later = later.select(F.col("node").alias("name"), F.col("name").alias("later"))
        found = found.join(later, "name", "left").select("node", F.coalesce("later", "name").alias("name"))
    found = materialize(found)
    # A node may have been renamed away from its component's smallest member.
    least = materialize(found.groupBy("name").agg(F.min("node").alias("component")))
    return found.join(least, "name").select("node", "component")
