"""Properties: results do not depend on partitioning; fills keep observed values."""

import os

import pandas as pd

from pyspark.sql import functions as F

from isobar.plans import climate, series
from tests.oracle import compare


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        df = fn()
        return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_partitioning_does_not_change_results(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for job, key in [(series.interpolate_linear, ["station_id", "epoch"]), (climate.daily_temperature, ["station_id", "date"])]:
        a = _with_partitions(spark, 3, lambda: job(spark, root))
        b = job(spark, root)
        b_pd = _with_partitions(spark, 17, lambda: job(spark, root))
        compare(b, a[b.columns], key)
        compare(b, b_pd[b.columns], key)


def test_fills_keep_observed_values(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    obs = (
        spark.read.parquet(os.path.join(root, "observations.parquet"))
        .groupBy("station_id", "epoch")
        .agg(F.min_by("temp", F.struct("source_file", "line_no")).alias("t0"))
        .where(F.col("t0").isNotNull() & ~F.isnan("t0"))
    )
    for job in (series.fill_outages_linear, series.fill_outages_climatology):
        out = job(spark, root)
        j = out.join(obs, ["station_id", "epoch"])
        assert j.where(F.col("temp") != F.col("t0")).count() == 0
        assert j.where(F.col("fill_source") != "observed").count() == 0
        slots = out.where(F.col("fill_source") != "observed")
        assert slots.join(obs, ["station_id", "epoch"], "left_semi").count() == 0


def test_offsets_reach_beyond_a_block(spark):
    """A lag of more rows than a block holds finds its row."""
    from isobar.operators.series import with_row_offsets

    rows = spark.range(1, 25_001).selectExpr("1L AS station_id", "id AS position", "CAST(id AS DOUBLE) AS temp")
    got = with_row_offsets(rows, {"back": ("temp", 10_000), "ahead": ("temp", -9_000)})
    assert got.count() == 25_000
    assert got.where("back <=> IF(position > 10000, temp - 10000, NULL) AND ahead <=> IF(position <= 16000, temp + 9000, NULL)").count() == 25_000
