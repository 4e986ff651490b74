"""Hand-computed boundary cases on rows built by the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from isobar.functions.timecols import season_of, with_local_calendar
from isobar.operators import climate as cl
from isobar.operators import readings as rd
from isobar.operators import series as sr
from isobar.sources.history import parse_daily_lines


def test_fall_back_hour_shares_local_fields(spark):
    # 00:30 and 01:30 UTC on 2019-10-27 are both 02:30 in Paris.
    df = spark.createDataFrame([(1572136200, "Europe/Paris"), (1572139800, "Europe/Paris")], "epoch long, zone string")
    out = with_local_calendar(df).select("epoch", "frac_hour", "hour").collect()
    assert [r.frac_hour for r in out] == [2.5, 2.5]


def test_local_year_differs_from_utc_year(spark):
    df = spark.createDataFrame([(1577822400, "Asia/Singapore")], "epoch long, zone string")
    r = with_local_calendar(df).withColumn("utc_year", F.year(F.timestamp_seconds("epoch"))).first()
    assert (r.year, r.utc_year) == (2020, 2019)


def test_unknown_zone_label_is_an_error(spark):
    from isobar.operators.zones import attach_zone, station_lookup

    obs = spark.createDataFrame([("Nowhere", 0)], "station string, epoch long")
    aliases = spark.createDataFrame([], "alias string, station string")
    zones = spark.createDataFrame([("Elsewhere", "UTC")], "station string, zone string")
    with pytest.raises(Exception):
        attach_zone(obs, station_lookup(aliases, zones)).collect()


def test_leap_day_is_winter_of_previous_year(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    r = df.select(*[v.alias(k) for k, v in season_of("d").items()]).first()
    assert (r.season, r.season_year, r.start, r.end) == ("winter", 2019, dt.date(2019, 12, 1), dt.date(2020, 2, 29))


def test_history_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "  1   2  2019   -99"), ("f", 2, " 1 3 2019 -4"), ("f", 3, "1\t4\t2019\t32"),
         ("f", 4, "1 5 2019 99.5"), ("f", 5, ""), ("f", 6, "1 6 2019 M"), ("f", 7, "2 30 2019 50")],
        "source_file string, line_no long, line string",
    )
    out = parse_daily_lines(lines).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [2, 3, 4]
    assert [round(r.temp_c, 10) for r in out] == [-20.0, 0.0, 37.5]


def test_dedup_keeps_revisions_and_first_copy(spark):
    rows = [("a", 1, 7, 100, 10.0, 2.0), ("a", 2, 7, 100, 10.0, 2.0), ("a", 3, 7, 100, 11.0, 2.0)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, station_id long, epoch long, temp double, wind_speed_ms double")
    assert sorted(r.line_no for r in rd.dedup_readings(df).collect()) == [1, 3]
    assert [r.line_no for r in rd.dedup_station_time(df).collect()] == [1]
    assert rd.dedup_readings(rd.dedup_readings(df)).count() == 2


def test_thresholds_are_strict(spark):
    def day(t):
        return spark.createDataFrame([(1, dt.date(2020, 1, 1), 2020, t)], "station_id long, date date, year int, temp double")

    assert cl.tropical_nights(day(20.0)).count() == 0
    assert cl.cold_days(day(1.0)).count() == 0
    assert cl.hot_days(day(30.0)).count() == 0
    assert cl.tropical_nights(day(20.01)).count() == 1


def test_dominant_year_tie_takes_earliest(spark):
    df = spark.createDataFrame([("f", 2019), ("f", 2020), ("f", 2020), ("f", 2019)], "source_file string, year int")
    assert cl.dominant_year(df).first().year == 2019


def test_days_with_data_counts_each_year(spark):
    days = [dt.date(2019, 12, 29), dt.date(2019, 12, 30), dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    df = spark.createDataFrame([(1, d, d.year) for d in days], "station_id long, date date, year int")
    got = {r.year: r.n_days for r in cl.days_with_data(df).collect()}
    assert got == {2019: 3, 2020: 2}


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([(1, 5.0)] * 4, "station_id long, temp double")
    out = {r.bin: r["count"] for r in cl.histogram(df, bins=10).collect()}
    assert out[1] == 4 and sum(out.values()) == 4 and len(out) == 10


def _epochs(spark, epochs, temps=None):
    temps = temps or [1.0] * len(epochs)
    return spark.createDataFrame([(1, e, t) for e, t in zip(epochs, temps)], "station_id long, epoch long, temp double")


def test_gap_must_exceed_a_day(spark):
    df = _epochs(spark, [0, 86_400, 172_801])
    gaps = sr.find_gaps(df).collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(86_400, 172_801)]


def test_missing_slots_anchor_on_first_reading(spark):
    df = _epochs(spark, [0, 600, 90_600])
    slots = sorted(r.epoch for r in sr.missing_slots(df).collect())
    assert len(slots) == 50 and slots[0] == 1_800 and slots[-1] == 90_000


def test_gap_inside_a_day_when_min_gap_is_short(spark):
    df = _epochs(spark, [0, 100, 5_000])
    gaps = sr.find_gaps(df, min_gap=1_000).collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(100, 5_000)]


def test_linear_fill_by_row(spark):
    df = _epochs(spark, [0, 10, 20, 30, 40, 50], [None, 10.0, None, None, 16.0, None])
    out = sr.fill_linear(sr.with_positions(df), ["temp"]).orderBy("epoch").collect()
    assert [r.temp for r in out] == [None, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_row_and_time_fill_differ(spark):
    df = _epochs(spark, [0, 100, 1_000], [0.0, None, 10.0])
    by_row = sr.fill_linear(sr.with_positions(df), ["temp"]).orderBy("epoch").collect()[1].temp
    by_time = sr.fill_linear(df, ["temp"], axis="epoch").orderBy("epoch").collect()[1].temp
    assert (by_row, by_time) == (5.0, 1.0)


def test_fill_across_many_day_blocks(spark):
    # A long run of nulls spans several day blocks; the fill must cross them.
    epochs = list(range(0, 10 * 86_400, 3_600))
    temps = [0.0] + [None] * (len(epochs) - 2) + [float(len(epochs) - 1)]
    out = sr.fill_linear(sr.with_positions(_epochs(spark, epochs, temps)), ["temp"]).orderBy("epoch").collect()
    assert all(abs(r.temp - i) < 1e-9 for i, r in enumerate(out))


def test_positions_match_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(s, rnd.randrange(0, 30 * 86_400)) for s in (1, 2) for _ in range(500)]
    df = spark.createDataFrame(list(set(rows)), "station_id long, epoch long").withColumn("temp", F.lit(1.0))
    got = {(r.station_id, r.epoch): (r.position, r.n) for r in sr.with_positions(df).collect()}
    for s in (1, 2):
        eps = sorted(e for (k, e) in got if k == s)
        for i, e in enumerate(eps, 1):
            assert got[(s, e)] == (i, len(eps))


def test_row_offsets_cross_blocks(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 60)], "station_id long, position long, v double")
    out = sr.with_row_offsets(df, {"prev": ("v", 7), "nxt": ("v", -3)}, block=8).orderBy("position").collect()
    for r in out:
        assert r.prev == (r.v - 7 if r.position > 7 else None)
        assert r.nxt == (r.v + 3 if r.position <= 56 else None)


def test_smoothing_and_moving_average(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2020, 1, d), float(d)) for d in range(1, 9)], "station_id long, date date, temp_mean double"
    )
    sm = [r.smoothed for r in sr.smooth_daily(days).orderBy("date").collect()]
    assert sm[:5] == [None] * 5 and [round(v, 10) for v in sm[5:]] == [3.0, 3.6, 4.28]
    ma = [r.moving_avg for r in sr.moving_average(days).orderBy("date").collect()]
    assert ma[:5] == [None] * 5 and ma[5:] == [3.0, 4.0, 5.0]


def test_chronological_split_sizes(spark):
    df = spark.createDataFrame([(1, i, 15_952) for i in range(1, 15_953)], "station_id long, position long, n long")
    parts = {r.part: r["count"] for r in sr.chronological_split(df).groupBy("part").count().collect()}
    assert parts == {"train": 15_632, "test": 320}
