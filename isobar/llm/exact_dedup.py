"""Exact deduplication in two passes over fixed-size Bloom filters.

The first pass marks two bits for every text's digest. A bit that a second row marks is
set in another filter too. A text can only repeat if both of its bits are set there, so
the second pass shuffles those rows alone, and all others pass straight through.

Defined cases: a null text counts as empty, and empty texts are copies of each other.
Ids sort with null first, so a null id never outranks another. Of rows that share text
and id, one stays. Other columns are neither read nor changed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import table
from isobar.session import materialize

# A filter holds at most 2**28 bits (32 MB). Beyond about 2**24 rows more rows without a
# copy take the shuffle; the result stays the same.
MOST_BITS = 1 << 28


def _spots(codes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit digest code."""
    codes = codes.astype(np.uint64)
    low = np.uint64(bits - 1)
    return np.concatenate([codes & low, (codes >> np.uint64(32)) & low]).astype(np.int64)


def _mark(bits: np.ndarray, spots: np.ndarray) -> None:
    np.bitwise_or.at(bits, spots >> 3, (1 << (spots & 7)).astype(np.uint8))


def _marked(bits: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return (bits[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 == 1


def _merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """Filters of two sets of rows as one: what both have marked has been marked twice."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    (once, twice), (once_b, twice_b) = ([np.frombuffer(zlib.decompress(x), np.uint8) for x in pair] for pair in (a, b))
    return zlib.compress(once | once_b, 1), zlib.compress(twice | twice_b | (once & once_b), 1)


def repeat_filter(codes: DataFrame, rows: int, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits that at least two rows of ``codes`` (one column of 64-bit hashes) have marked.

    Tasks send compressed bitmaps, merged in a tree; the result is at most ``most_bits`` long.
    """
    bits = min(most_bits, 1 << max(10, int(16 * rows).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            spots, n = np.unique(_spots(batch.column(0).to_numpy(zero_copy_only=False), bits), return_counts=True)
            _mark(twice, spots[(n > 1) | _marked(once, spots)])
            _mark(once, spots)
        yield pa.RecordBatch.from_pydict({"once": [zlib.compress(once, 1)], "twice": [zlib.compress(twice, 1)]})

    built = codes.mapInArrow(build, "once binary, twice binary").rdd.map(lambda r: (bytes(r.once), bytes(r.twice)))
    twice = built.treeAggregate((b"", b""), _merge, _merge, depth=3)[1]
    return np.frombuffer(zlib.decompress(twice), np.uint8) if twice else np.zeros(bits // 8, np.uint8)


def may_repeat(spark: SparkSession, twice: np.ndarray, code: Column) -> Column:
    """Whether a hash may belong to more than one row: never false for one that does."""
    shared = spark.sparkContext.broadcast(twice)

    @F.pandas_udf("boolean")
    def test(codes: pd.Series) -> pd.Series:
        bits = shared.value
        spots = _spots(codes.to_numpy(), len(bits) * 8)
        found = _marked(bits, spots)
        return pd.Series(found[: len(codes)] & found[len(codes) :])

    return test(code)


def digest(text_col: str) -> Column:
    """Lower-case SHA-256 of the text in UTF-8, unchanged."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


def _judge(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, np.ndarray]:
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.unhex(digest(text_col)).alias("sha"), F.monotonically_increasing_id().alias("row")
        )
    )
    twice = repeat_filter(rows.select(F.xxhash64("sha")), rows.count())
    marked = rows.withColumn("again", may_repeat(spark, twice, F.xxhash64("sha")))
    again = marked.where("again").drop("again")
    groups = materialize(again.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")))
    judged = again.join(groups, "sha").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "sha"
    )
    alone = marked.where("not again").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    return judged.unionByName(alone), twice


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which id stays for its text, how many rows share it, and the digest."""
    judged, _ = _judge(docs, id_col, text_col)
    return judged.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id."""
    judged, twice = _judge(docs, id_col, text_col)
    gone = judged.where("not kept and not id <=> keep_id").select("id", "sha")
    # Whole rows travel in one column, so no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.unhex(digest(text_col)).alias("sha"))
    rows = rows.withColumn("again", may_repeat(docs.sparkSession, twice, F.xxhash64("sha")))
    again = rows.where("again")
    again = again.join(gone, again["sha"].eqNullSafe(gone["sha"]) & again["id"].eqNullSafe(gone["id"]), "left_anti")
    return rows.where("not again").unionByName(again.dropDuplicates(["id", "sha"])).select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_exact_copies(table(spark, root, "documents"))
