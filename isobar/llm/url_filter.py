"""URL block and allow lists: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the beginning of a path; it fits that host and all its subdomains.
Each URL is tried under every shape that occurs in the list, a shape being a number of host
labels and a length of path. Keys that the filter lets through are joined to the rules,
which removes false hits; the longest rule that fits decides.

Defined cases: a null URL, or one without ``://``, has an empty host and path. A URL that no
rule fits is allowed. Of rules of equal length the one with the longer host wins, then the
later in alphabetical order, then ``block`` over ``allow``. Rules with a null part are left out.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import bloom
from isobar.llm.frames import table
from isobar.operators.joins import bounded_broadcast
from isobar.session import materialize

# Host, path and verdict of each rule.
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://``, and the path up to a query or fragment."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, host, path, the rule that decides (null without one) and the verdict.

    ``rules`` has the columns host, path and verdict (``block`` or ``allow``).
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("says"))
    rules = materialize(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "says"))
    seen = pages.sparkSession.sparkContext.broadcast(bloom.build(rules.select(F.xxhash64("rule_host", "rule_path"))))
    # Host names have at most 127 labels, so the list has few shapes however many rules it holds.
    shapes = rules.select(_labels(F.col("rule_host")), F.length("rule_path")).distinct().collect()

    @F.arrow_udf("array<boolean>")
    def listed(keys: pa.Array) -> pa.Array:
        found = bloom.hits(seen.value, keys.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        offsets = keys.offsets.to_numpy()
        return pa.ListArray.from_arrays((offsets - offsets[0]).astype(np.int32), pa.array(found))

    def tried(labels: int, length: int) -> Column:
        """The URL's key under one shape; null if host or path is too short."""
        key = F.struct(F.substring_index("host", ".", -labels).alias("rule_host"), F.substring("path", 1, length).alias("rule_path"))
        return F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= length), key)

    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    keys = F.array_compact(F.array(*(tried(*s) for s in shapes))) if shapes else F.expr("cast(array() as array<struct<rule_host: string, rule_path: string>>)")
    urls = urls.withColumn("keys", keys)
    urls = urls.withColumn("hit", listed(F.transform("keys", lambda k: F.xxhash64(k["rule_host"], k["rule_path"]))))
    urls = urls.withColumn("keys", F.filter("keys", lambda k, i: F.get("hit", i))).drop("hit")

    tries = urls.where(F.size("keys") > 0).select("row", "id", "host", "path", F.inline("keys"))
    fits = tries.join(bounded_broadcast(rules), ["rule_host", "rule_path"], "left")
    order = [F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.concat("rule_host", "rule_path"), F.col("says")]
    order = F.struct(*(c.alias(n) for c, n in zip(order, ["length", "host_length", "rule", "says"])))
    best = fits.groupBy("row", "id", "host", "path").agg(F.max(F.when(F.col("says").isNotNull(), order)).alias("best"))
    decided = best.select("id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.says").alias("says"))
    passed = urls.where(F.size("keys") == 0).select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("says"))
    both = decided.unionByName(passed)
    return both.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("says", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the verdict of the default rules on its URL."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return filter_urls(table(spark, root, "pages"), rules)
