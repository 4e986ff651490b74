"""Corpus pipeline: from raw documents to a clean, deduplicated and balanced training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.llm.decontaminate import drop_contaminated
from isobar.llm.exact_dedup import drop_exact_copies
from isobar.llm.frames import table
from isobar.llm.mixing import draw_mixture
from isobar.llm.near_dedup import drop_near_copies
from isobar.llm.quality import drop_low_quality
from isobar.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels under ``root``."""
    return drop_low_quality(spark, docs, root)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without an item of the benchmark under ``root``."""
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def draw_balanced(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample whose sources, languages and topics meet their target shares."""
    return draw_mixture(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", draw_balanced),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each written to shared storage and read again."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
