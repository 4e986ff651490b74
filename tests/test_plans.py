"""Plan shape: no row-at-a-time Python, no Cartesian product, no single-partition window."""

import os

import pytest
from pyspark.sql import functions as F

from isobar.operators import series as sr
from isobar.plans import climate, common, series


def test_calendar_slice_filter_reaches_scan(spark, data_dir):
    df = climate.calendar_slice(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(epoch" in text and "LessThan(epoch" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = climate.daily_temperature(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,line_no:bigint,station:string,station_id:bigint,epoch:bigint,temp:double>" in text


def test_dimension_readers(spark, tmp_path):
    from isobar.sources.catalog import read_station_catalog, read_station_zones

    # Made-up station names and coordinates for the test.
    (tmp_path / "zones.csv").write_text("City_name,Time_Zone\nAlpha Field,Europe/Paris\nAlpha Field,Europe/Paris\n")
    (tmp_path / "cat.json").write_text('[{"id": 1, "name": "Alpha Field", "country": "FR", "coord": {"lon": 2.5, "lat": 48.1}}]')
    z = read_station_zones(spark, str(tmp_path / "zones.csv")).collect()
    assert [(r.station, r.zone) for r in z] == [("Alpha Field", "Europe/Paris")]
    # Other column order, a further column, and text that must come back as it stands.
    (tmp_path / "odd.csv").write_text('Time_Zone,note,City_name\nEurope/Paris,x," A, ""B""\nC "\n,y,Beta\n')
    z = read_station_zones(spark, str(tmp_path / "odd.csv")).collect()
    assert {(r.station, r.zone) for r in z} == {(' A, "B"\nC ', "Europe/Paris"), ("Beta", "")}
    c = read_station_catalog(spark, str(tmp_path / "cat.json")).first()
    assert (c.id, c.coord.lat) == (1, 48.1)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_small_broadcasts_a_checked_small_side(spark):
    from isobar.operators.joins import join_small

    big = spark.range(0, 5_000).selectExpr("id % 3 AS station_id", "id AS epoch")
    small = big.groupBy("station_id").count()
    out = join_small(big, small, "station_id")
    assert "BroadcastHashJoin" in _plan(out)
    assert out.count() == 5_000


def test_bounded_broadcast_falls_back_above_the_limit(spark):
    from isobar.operators.joins import bounded_broadcast

    big = spark.range(0, 5_000).selectExpr("id % 3 AS station_id", "id AS epoch")
    small = big.groupBy("station_id").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = big.join(bounded_broadcast(small, limit=2), "station_id")
        assert "BroadcastHashJoin" not in _plan(out)
        assert out.count() == 5_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def _hours(spark, n):
    """Readings of three stations every two hours, each fifth without a temperature."""
    i = F.col("id")
    return spark.range(n).select(
        F.lit("a/x.tab").alias("source_file"), i.alias("line_no"), (i % 3).alias("station_id"), (F.floor(i / 3) * 7_200).alias("epoch"),
        F.when(i % 5 != 0, i.cast("double")).alias("temp"),
    )


def _most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_fills_sort_a_bounded_number_of_rows_in_a_task(spark, monkeypatch):
    rows = _hours(spark, 6_000)
    usual = sr.fill_linear(sr.with_positions(rows), ["temp"])
    monkeypatch.setattr(sr, "ROWS_PER_TASK", 100)
    tasks = sr.tasks_for(rows)
    assert tasks == 60
    filled = sr.fill_linear(sr.with_positions(rows, tasks=tasks), ["temp"], tasks=tasks)
    assert _most_rows_in_a_task(filled) <= 300
    assert sorted(filled.select(*usual.columns).collect()) == sorted(usual.collect())


def test_readings_are_deduplicated_in_tasks_of_bounded_size(spark, monkeypatch, tmp_path):
    once = _hours(spark, 6_000)
    once.unionByName(once.withColumn("source_file", F.lit("b/x.tab"))).write.parquet(str(tmp_path / "observations.parquet"))
    monkeypatch.setattr(sr, "ROWS_PER_TASK", 200)
    found = common.readings(spark, str(tmp_path))
    assert _most_rows_in_a_task(found) <= 300
    assert sorted(found.select("station_id", "epoch", "source_file").collect()) == sorted(once.select("station_id", "epoch", "source_file").collect())


def test_a_fill_by_row_goes_on_where_the_positions_were_made(spark):
    # Made-up readings with unknown stations, NaN and a long run without values; the flag is only passed on.
    i, temp = F.col("epoch") / 7_200, F.col("temp")
    rows = _hours(spark, 3_000).select(
        F.when(F.col("line_no") % 11 != 0, F.col("station_id")).alias("station_id"), "epoch", (i % 2 == 0).alias("flag"),
        F.when(i.between(100, 300), None).when(i % 7 == 0, float("nan")).otherwise(temp).alias("temp"),
    )
    usual = sr.fill_linear(sr.with_positions(rows, tasks=9), ["temp"], tasks=9)
    found = sr.fill_linear(sr.with_positions(rows, tasks=9, keep_block=True), ["temp"], tasks=9)
    # Rows are dealt for the result, the block table and the counts of rows; and no aggregate sorts them.
    assert _plan(found).count("REPARTITION_BY_NUM") <= 4 < _plan(usual).count("REPARTITION_BY_NUM")
    assert "SortAggregate" not in _plan(found)
    assert found.columns == usual.columns and found.count() == rows.where("station_id is not null").count()
    assert sorted(map(str, found.collect())) == sorted(map(str, usual.collect()))


def test_missing_slots_read_their_readings_once(spark, tmp_path):
    _hours(spark, 600).where("line_no < 100 or line_no > 300").write.parquet(str(tmp_path / "rows"))
    slots = sr.missing_slots(spark.read.parquet(str(tmp_path / "rows")))
    # Gaps and starts are both taken from the stored block table.
    assert not any(str(tmp_path) in f for f in slots.inputFiles()) and slots.count() > 0


def test_the_climatology_fill_converts_a_time_once(spark, small_root):
    rows = series._climatology_fill(spark, small_root).drop("date")
    # Once for the readings that give the values and once for the slots that get them.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("convert_timezone(") == 2
