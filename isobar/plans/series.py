"""Series jobs: positions, gaps, grids, fills, lags and stand-in forecast scores.

A station's readings are the first row per (station_id, epoch) in arrival
order, ordered by epoch. The "series" of a station keeps the readings with
a temperature; positions and lags count its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.timecols import with_local_calendar
from isobar.operators import climate as cl
from isobar.operators import evaluate as ev
from isobar.operators import series as sr
from isobar.operators.joins import join_small
from isobar.operators.zones import attach_zone
from isobar.session import materialize, scratch_path
from isobar.sources.archive import persist_evaluation
from isobar.plans.common import LOCAL_READINGS_PREFIX, local_readings, lookup, observations, readings, readings_cte, series

TEMPS = ("temp", "temp_min", "temp_max")


def _all_readings(spark, root, cols=TEMPS) -> DataFrame:
    return readings(spark, root, measures=cols).select("station_id", "epoch", *cols)


def _series_pos(spark, root) -> DataFrame:
    return sr.with_positions(series(spark, root))


# DuckDB: readings with temperatures (NaN as null) and the temperature series.
SERIES_PREFIX = "WITH " + readings_cte(TEMPS).strip() + """,
s AS (SELECT station_id, epoch, temp, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS position,
             count(*) OVER (PARTITION BY station_id) AS n
      FROM readings WHERE temp IS NOT NULL)"""


def find_gaps(spark: SparkSession, root: str, min_gap: int = sr.DAY) -> DataFrame:
    """Consecutive readings of a station more than a day apart."""
    return sr.find_gaps(_all_readings(spark, root, ()), min_gap).select(
        "station_id", "gap_start", "gap_end", "length_s"
    )


FIND_GAPS_SQL = SERIES_PREFIX + """,
g AS (SELECT station_id, lag(epoch) OVER (PARTITION BY station_id ORDER BY epoch) AS gap_start, epoch AS gap_end FROM readings)
SELECT station_id, gap_start, gap_end, gap_end - gap_start AS length_s FROM g WHERE gap_end - gap_start > 86400"""


def time_grid(spark: SparkSession, root: str, step: int = 1_800) -> DataFrame:
    """Half-hour grid of each station anchored at its first reading, flagged where observed."""
    return sr.time_grid(_all_readings(spark, root, ()), step)


TIME_GRID_SQL = SERIES_PREFIX + """,
e AS (SELECT station_id, min(epoch) AS a, max(epoch) AS z FROM readings GROUP BY station_id),
g AS (SELECT station_id, unnest(range(a, z + 1, 1800)) AS epoch FROM e)
SELECT g.station_id, g.epoch, r.epoch IS NOT NULL AS observed
FROM g LEFT JOIN readings r ON r.station_id = g.station_id AND r.epoch = g.epoch"""


def missing_slots(spark: SparkSession, root: str, step: int = 1_800, min_gap: int = sr.DAY) -> DataFrame:
    """Grid slots strictly inside each outage longer than a day."""
    return sr.missing_slots(_all_readings(spark, root, ()), step, min_gap)


MISSING_SLOTS_SQL = SERIES_PREFIX + """,
e AS (SELECT station_id, min(epoch) AS a FROM readings GROUP BY station_id),
g AS (SELECT station_id, lag(epoch) OVER (PARTITION BY station_id ORDER BY epoch) AS p, epoch AS t FROM readings),
gg AS (SELECT g.*, e.a FROM g JOIN e USING (station_id) WHERE t - p > 86400),
k AS (SELECT station_id, p, t, a, unnest(range(CAST(floor((p - a) / 1800) + 1 AS BIGINT), CAST(ceil((t - a) / 1800) AS BIGINT))) AS k FROM gg)
SELECT station_id, a + k * 1800 AS epoch, p AS gap_start, t AS gap_end FROM k"""


def _interp_sql(axis: str, src: str) -> str:
    """DuckDB linear fill of the three temperatures of ``src`` along ``axis``."""
    parts = []
    for c in TEMPS:
        fw = f"PARTITION BY station_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        bw = f"PARTITION BY station_id ORDER BY epoch ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
        la = f"last_value(CASE WHEN {c} IS NOT NULL THEN {axis} END IGNORE NULLS) OVER ({fw})"
        lv = f"last_value({c} IGNORE NULLS) OVER ({fw})"
        ra = f"first_value(CASE WHEN {c} IS NOT NULL THEN {axis} END IGNORE NULLS) OVER ({bw})"
        rv = f"first_value({c} IGNORE NULLS) OVER ({bw})"
        parts.append(
            f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {la} IS NULL THEN NULL WHEN {ra} IS NULL THEN {lv} "
            f"ELSE {lv} + ({rv} - {lv}) * ({axis} - {la}) / ({ra} - {la}) END AS {c}"
        )
    return f"SELECT station_id, epoch, {', '.join(parts)} FROM {src}"


def _filled_by_row(rows: DataFrame, cols=TEMPS) -> DataFrame:
    """``rows``, stored first, with gaps in ``cols`` filled linearly by row position."""
    rows = materialize(rows)
    tasks = sr.tasks_for(rows)
    return sr.fill_linear(sr.with_positions(rows, tasks=tasks, keep_block=True), cols, tasks=tasks)


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Missing temperatures filled linearly by row position within each station."""
    return _filled_by_row(_all_readings(spark, root)).select("station_id", "epoch", *TEMPS)


INTERPOLATE_LINEAR_SQL = SERIES_PREFIX + """,
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS i FROM readings)
""" + _interp_sql("i", "p")


def interpolate_time(spark: SparkSession, root: str) -> DataFrame:
    """Missing temperatures filled linearly in elapsed time within each station."""
    rows = materialize(_all_readings(spark, root))
    return sr.fill_linear(rows, TEMPS, axis="epoch", tasks=sr.tasks_for(rows)).select("station_id", "epoch", *TEMPS)


INTERPOLATE_TIME_SQL = SERIES_PREFIX + "\n" + _interp_sql("epoch", "readings")


def _with_slots(spark, root, step=1_800, min_gap=sr.DAY):
    obs = materialize(_all_readings(spark, root))
    slots = sr.missing_slots(obs.select("station_id", "epoch"), step, min_gap).select("station_id", "epoch")
    return obs.withColumn("fill_source", F.lit("observed")).unionByName(
        slots.withColumn("fill_source", F.lit("slot")), allowMissingColumns=True
    )


def fill_outages_linear(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour slots inside outages longer than a day, temperatures filled linearly by row."""
    return _filled_by_row(_with_slots(spark, root)).select("station_id", "epoch", "fill_source", *TEMPS)


FILL_OUTAGES_LINEAR_SQL = MISSING_SLOTS_SQL.replace(
    "SELECT station_id, a + k * 1800 AS epoch, p AS gap_start, t AS gap_end FROM k",
    """, u AS (
  SELECT station_id, epoch, 'observed' AS fill_source, temp, temp_min, temp_max FROM readings
  UNION ALL SELECT station_id, a + k * 1800, 'slot', NULL, NULL, NULL FROM k),
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS i FROM u)
SELECT station_id, epoch, fill_source, temp, temp_min, temp_max FROM (""" + _interp_sql("i", "p").replace(
        "SELECT station_id, epoch,", "SELECT station_id, epoch, fill_source,"
    ) + ")",
)


def _station_zones(spark, root) -> DataFrame:
    """Zone of every station id, from the distinct spellings of its name."""
    z = attach_zone(observations(spark, root, ["station_id", "station"]).distinct(), lookup(spark, root))
    return z.groupBy("station_id").agg(F.min("zone").alias("zone"))


def _local_with_slots(spark, root, step=1_800, min_gap=sr.DAY) -> DataFrame:
    """Readings and outage slots with their station's local calendar."""
    rows = join_small(_with_slots(spark, root, step, min_gap), _station_zones(spark, root), "station_id")
    return with_local_calendar(rows, fields=["date", "year", "month", "day", "hour"])


def _climatology_fill(spark, root, step=1_800, min_gap=sr.DAY) -> DataFrame:
    """Readings and outage slots; slots valued from the same local hour of other years.

    Only slots are joined to the donor hours; readings pass by unchanged.
    """
    local = _local_with_slots(spark, root, step, min_gap)
    observed = local.where(F.col("fill_source") == "observed")
    # Fields that may be null would be checked before the join, each by converting every reading's time again.
    hours = observed.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("month", "day", "hour")})
    donors = cl.hourly_climatology(hours).select(
        "station_id", "month", "day", "hour",
        F.col("temp_mean").alias("_d_mean"), F.col("temp_min").alias("_d_min"), F.col("temp_max").alias("_d_max"),
    )
    slots = local.where(F.col("fill_source") == "slot").join(donors, ["station_id", "month", "day", "hour"], "left")
    valued = slots.select(
        "station_id", "epoch", "date",
        F.when(F.col("_d_mean").isNotNull(), "climatology").otherwise("interpolated").alias("fill_source"),
        F.col("_d_mean").alias("temp"), F.col("_d_min").alias("temp_min"), F.col("_d_max").alias("temp_max"),
    )
    return observed.select("station_id", "epoch", "date", "fill_source", *TEMPS).unionByName(valued)


def fill_outages_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Outage slots valued from the same local month, day and hour in other years, then linear fill."""
    rows = _climatology_fill(spark, root).select("station_id", "epoch", "fill_source", *TEMPS)
    return _filled_by_row(rows).select(*rows.columns)


def filled_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature extremes as observed and after the linear and the climatology fill.

    Both fills add the same slots, so one pass over the rows interpolates them side by side.
    """
    rows = _climatology_fill(spark, root)
    observed = F.col("fill_source") == "observed"
    rows = rows.select(
        "station_id", "epoch", "date", observed.alias("is_reading"), F.when(observed, F.col("temp")).alias("observed"),
        F.when(observed, F.col("temp")).alias("linear"), F.col("temp").alias("climatology"),
    )
    filled = _filled_by_row(rows, ["linear", "climatology"])
    return filled.groupBy("station_id", "date").agg(
        F.count_if(~F.col("is_reading")).alias("n_slots"),
        *[f(c).alias(f"{c}_{k}") for c in ("observed", "linear", "climatology") for k, f in (("min", F.min), ("max", F.max))],
    )


def fill_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed local days per station and year before and after the climatology fill."""
    days = _local_with_slots(spark, root).groupBy("station_id", "year", "date").agg(
        F.bool_or(F.col("fill_source") == "observed").alias("seen")
    )
    return days.groupBy("station_id", "year").agg(F.count_if("seen").alias("days_before"), F.count("*").alias("days_after"))


def chronological_split(spark: SparkSession, root: str, train: float = 0.98) -> DataFrame:
    """The first 98 percent of each series for training, the rest for testing."""
    return sr.chronological_split(_series_pos(spark, root), train).select(
        "station_id", "position", "epoch", "temp", "part"
    )


CHRONOLOGICAL_SPLIT_SQL = SERIES_PREFIX + """
SELECT station_id, position, epoch, temp, CASE WHEN position <= floor(0.98 * n) THEN 'train' ELSE 'test' END AS part FROM s"""


def train_test_overlay(spark: SparkSession, root: str, train: float = 0.98) -> DataFrame:
    """Training and test temperatures of each station as two columns on one time axis."""
    part = lambda name: F.when(F.col("part") == name, F.col("temp")).alias(name)
    return chronological_split(spark, root, train).select("station_id", "epoch", part("train"), part("test"))


TRAIN_TEST_OVERLAY_SQL = SERIES_PREFIX + """
SELECT station_id, epoch, CASE WHEN position <= floor(0.98 * n) THEN temp END AS train,
       CASE WHEN position > floor(0.98 * n) THEN temp END AS test FROM s"""


def earliest_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n readings of each station in time order, missing temperatures included.

    Spark applies the rank limit in each task before the shuffle, so a station's task
    gets at most n rows from every other.
    """
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("epoch"))
    ranked = _all_readings(spark, root, ("temp",)).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= n).select("station_id", "rank", "epoch", "temp")


EARLIEST_READINGS_SQL = SERIES_PREFIX + """
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS INT) AS rank, epoch, temp
FROM readings QUALIFY rank <= 10"""


def series_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """First and last temperature of each series with their instants."""
    s = series(spark, root)
    return s.groupBy("station_id").agg(
        F.min("epoch").alias("first_epoch"),
        F.min_by("temp", "epoch").alias("first_temp"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("temp", "epoch").alias("last_temp"),
    )


SERIES_ENDPOINTS_SQL = SERIES_PREFIX + """
SELECT station_id, min(epoch) AS first_epoch, arg_min(temp, epoch) AS first_temp, max(epoch) AS last_epoch,
       arg_max(temp, epoch) AS last_temp FROM s GROUP BY station_id"""


def difference(spark: SparkSession, root: str, lag: int = 48) -> DataFrame:
    """temp[i] - temp[i - lag] for every series row after the first ``lag``."""
    d = sr.with_row_offsets(_series_pos(spark, root), {"_prev": ("temp", lag)})
    return d.where(F.col("position") > lag).select(
        "station_id", "position", "epoch", (F.col("temp") - F.col("_prev")).alias("diff")
    )


DIFFERENCE_SQL = SERIES_PREFIX + """
SELECT station_id, position, epoch, temp - lag(temp, 48) OVER (PARTITION BY station_id ORDER BY position) AS diff
FROM s QUALIFY position > 48"""


def inverse_difference(spark: SparkSession, root: str, lag: int = 48) -> DataFrame:
    """Differences turned back into values by adding the observed value ``lag`` rows earlier."""
    pos = _series_pos(spark, root)
    diffs = difference(spark, root, lag)
    prev = pos.select("station_id", (F.col("position") + lag).alias("position"), F.col("temp").alias("_prev"))
    return diffs.join(prev, ["station_id", "position"]).select(
        "station_id", "position", "epoch", (F.col("diff") + F.col("_prev")).alias("value")
    )


INVERSE_DIFFERENCE_SQL = SERIES_PREFIX + """
SELECT station_id, position, epoch, temp AS value FROM s WHERE position > 48"""


def lead_matrix(spark: SparkSession, root: str, horizon: int = 48) -> DataFrame:
    """The next ``horizon`` temperatures of every series row as one vector."""
    pos = _series_pos(spark, root)
    leads = sr.with_row_offsets(pos, {f"_l{k}": ("temp", -k) for k in range(1, horizon + 1)})
    return leads.where(F.col("position") + horizon <= F.col("n")).select(
        "station_id", "position", "epoch", "temp",
        F.array(*[F.col(f"_l{k}") for k in range(1, horizon + 1)]).alias("leads"),
    )


LEAD_MATRIX_SQL = SERIES_PREFIX + """
SELECT station_id, position, epoch, temp,
       list(temp) OVER (PARTITION BY station_id ORDER BY position ROWS BETWEEN 1 FOLLOWING AND 48 FOLLOWING) AS leads
FROM s QUALIFY position + 48 <= n"""


def rolling_time_mean(spark: SparkSession, root: str, seconds: int = 172_800) -> DataFrame:
    """Mean temperature over the ``seconds`` up to each reading, the reading included.

    Each temperature is added to a running sum at its instant and taken off again
    ``seconds`` later, so the work doesn't depend on how many readings a window holds.
    Rows are blocked by time (8 windows per block) and the last window of each block is
    copied into the next, so no sum needs a whole station.
    """
    s = series(spark, root)
    block = 8 * seconds
    b = F.floor(F.col("epoch") / F.lit(block)).cast("long")
    tail = (F.col("epoch") - b * F.lit(block)) >= F.lit(block - seconds)
    copies = s.select("station_id", "epoch", "temp", b.alias("_home"), F.explode(F.when(tail, F.array(b, b + 1)).otherwise(F.array(b))).alias("_b"))
    enter = F.struct(F.col("epoch").alias("epoch"), F.col("temp").alias("change"), F.lit(1).alias("step"))
    leave = F.struct((F.col("epoch") + seconds).alias("epoch"), (-F.col("temp")).alias("change"), F.lit(-1).alias("step"))
    changes = copies.select("station_id", "_home", "_b", F.inline(F.array(enter, leave)))
    # Readings that leave after the end of their block concern no row in it.
    changes = changes.where(F.floor(F.col("epoch") / F.lit(block)) <= F.col("_b"))
    # A range frame takes in everything at the same instant, whichever comes first.
    w = Window.partitionBy("station_id", "_b").orderBy("epoch").rangeBetween(Window.unboundedPreceding, 0)
    sums = changes.withColumns({"n_window": F.sum("step").over(w), "_sum": F.sum("change").over(w)})
    return sums.where((F.col("step") == 1) & (F.col("_home") == F.col("_b"))).select(
        "station_id", "epoch", "n_window", (F.col("_sum") / F.col("n_window")).alias("rolling_mean")
    )


ROLLING_TIME_MEAN_SQL = SERIES_PREFIX + """
SELECT station_id, epoch,
       count(temp) OVER (PARTITION BY station_id ORDER BY epoch RANGE BETWEEN 172799 PRECEDING AND CURRENT ROW) AS n_window,
       avg(temp) OVER (PARTITION BY station_id ORDER BY epoch RANGE BETWEEN 172799 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM s"""


def _daily_means(spark, root) -> DataFrame:
    days = cl.daily_temperature(local_readings(spark, root, fields=["date"]))
    return days.where(F.col("temp_mean").isNotNull()).select("station_id", "date", "temp_mean")


def moving_average_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Plain mean of the previous k daily mean temperatures.

    The day table has one row per station-day, so this window is bounded by
    the length of the record, not by the reading rate.
    """
    return sr.moving_average(_daily_means(spark, root), k)


def smooth_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Recursively smoothed daily means, lagged so a day never sees itself.

    With daily means x[0..n-1]: m[0] = mean(x[0..k-1]) and
    m[i] = ((k-1) m[i-1] + x[i+k-1]) / k, which is exponential smoothing
    with weight 1/k seeded by a plain mean; day j gets m[j-k]. The
    recursion runs per station over its day table (one row per day).
    """
    return sr.smooth_daily(_daily_means(spark, root), k)


def minmax_scale(spark: SparkSession, root: str, train: float = 0.98) -> DataFrame:
    """Scale each series to the range of its training rows; test rows unclipped."""
    split = sr.chronological_split(_series_pos(spark, root), train)
    params = (
        split.where(F.col("part") == "train")
        .groupBy("station_id")
        .agg(F.min("temp").alias("lo"), F.max("temp").alias("hi"))
    )
    span = F.col("hi") - F.col("lo")
    return join_small(split, params, "station_id").select(
        "station_id", "position", "part", "lo", "hi",
        F.when(span == 0, F.lit(0.0)).otherwise((F.col("temp") - F.col("lo")) / span).alias("scaled"),
    )


MINMAX_SCALE_SQL = SERIES_PREFIX + """,
p AS (SELECT station_id, min(temp) AS lo, max(temp) AS hi FROM s WHERE position <= floor(0.98 * n) GROUP BY station_id)
SELECT station_id, position, CASE WHEN position <= floor(0.98 * n) THEN 'train' ELSE 'test' END AS part, lo, hi,
       CASE WHEN hi = lo THEN 0.0 ELSE (temp - lo) / (hi - lo) END AS scaled
FROM s JOIN p USING (station_id)"""


def _standin(spark, root) -> DataFrame:
    return ev.seasonal_naive_forecasts(_series_pos(spark, root))


def error_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute relative error per horizon of the seasonal stand-in forecasts."""
    return ev.error_by_horizon(_standin(spark, root)).select("station_id", "h", "n_pairs", "n_zero", "rel_error")


STANDIN_PREFIX = SERIES_PREFIX + """,
t AS (SELECT *, lag(temp, 48) OVER (PARTITION BY station_id ORDER BY position) AS pred FROM s),
f AS (SELECT t.station_id, t.position - h.h AS origin, h.h::INT AS h, t.pred AS prediction, t.temp AS actual
      FROM t, range(1, 49) h(h)
      WHERE t.position - h.h > floor(0.98 * t.n) AND t.position - h.h + 48 <= t.n)"""

ERROR_BY_HORIZON_SQL = STANDIN_PREFIX + """
SELECT station_id, h, count(*) FILTER (WHERE actual <> 0) AS n_pairs, count(*) FILTER (WHERE actual = 0) AS n_zero,
       avg(abs(prediction - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS rel_error
FROM f GROUP BY station_id, h"""


def mape(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute percentage error per station at one step and over all steps."""
    return ev.mape(_standin(spark, root))


MAPE_SQL = STANDIN_PREFIX + """
SELECT station_id, 100 * avg(abs(prediction - actual) / abs(actual)) FILTER (WHERE actual <> 0 AND h = 1) AS mape_h1,
       100 * avg(abs(prediction - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS mape_all,
       count(*) FILTER (WHERE actual = 0) AS n_zero
FROM f GROUP BY station_id"""


def forecasts_to_wide(spark: SparkSession, root: str, horizon: int = 48) -> DataFrame:
    """One row per forecast origin with a prediction column per horizon."""
    return ev.forecasts_to_wide(_standin(spark, root), horizon)


def forecast_evaluation(spark: SparkSession, root: str, out: str | None = None, horizon: int = 48) -> DataFrame:
    """Every prediction with the value observed at its target and their relative error, saved as CSV and read back.

    ``out`` defaults to a fresh folder under the session's checkpoint root; an earlier
    evaluation there is replaced.
    """
    pos = materialize(_series_pos(spark, root))
    wide = ev.forecasts_to_wide(ev.seasonal_naive_forecasts(pos, horizon), horizon)
    start = pos.select("station_id", F.col("position").alias("origin"), F.col("epoch").alias("origin_epoch"))
    long = ev.forecasts_to_long(wide.join(start, ["station_id", "origin"]), horizon, ["station_id", "origin_epoch"])
    error = F.abs(F.col("prediction") - F.col("actual")) / F.abs(F.col("actual"))
    scored = ev.attach_actuals(long, pos).select(
        "station_id", "origin", "h", "origin_epoch", "prediction", "actual", F.when(F.col("actual") != 0, error).alias("ape")
    )
    return persist_evaluation(scored, out or scratch_path(spark, "evaluation"))


FORECAST_EVALUATION_SQL = STANDIN_PREFIX + """
SELECT f.station_id, f.origin, f.h, o.epoch AS origin_epoch, prediction, actual,
       CASE WHEN actual <> 0 THEN abs(prediction - actual) / abs(actual) END AS ape
FROM f JOIN s o ON o.station_id = f.station_id AND o.position = f.origin"""

FORECASTS_TO_WIDE_SQL = STANDIN_PREFIX + """
SELECT station_id, origin, max(actual) FILTER (WHERE h = 1) AS actual_h1, """ + ", ".join(
    f"max(prediction) FILTER (WHERE h = {h}) AS p{h}" for h in range(1, 49)
) + " FROM f GROUP BY station_id, origin"



MOVING_AVERAGE_DAILY_SQL = LOCAL_READINGS_PREFIX + """,
d AS (SELECT station_id, date, avg(temp) AS temp_mean FROM lr GROUP BY station_id, date HAVING count(temp) > 0)
SELECT station_id, date, temp_mean,
       CASE WHEN count(*) OVER w = 5 THEN avg(temp_mean) OVER w END AS moving_avg
FROM d WINDOW w AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""


_CLIMATOLOGY_FILL_CTE = MISSING_SLOTS_SQL.replace(
    "SELECT station_id, a + k * 1800 AS epoch, p AS gap_start, t AS gap_end FROM k",
    """,
zone_of AS (SELECT DISTINCT station AS label, zone FROM station_zones),
station_lookup AS (
  SELECT alias AS text, station AS label FROM station_aliases
  UNION ALL SELECT label, label FROM zone_of WHERE label NOT IN (SELECT alias FROM station_aliases)),
sz AS (SELECT r.station_id, min(z.zone) AS zone FROM readings r
       LEFT JOIN station_lookup l ON r.station = l.text
       JOIN zone_of z ON z.label = coalesce(l.label, r.station) GROUP BY r.station_id),
u AS (SELECT station_id, epoch, 'observed' AS src, temp, temp_min, temp_max FROM readings
      UNION ALL SELECT station_id, a + k * 1800, 'slot', NULL, NULL, NULL FROM k),
ul AS (SELECT u.*, timezone(sz.zone, to_timestamp(epoch)) AS lt FROM u JOIN sz USING (station_id)),
ul2 AS (SELECT *, month(lt) AS mo, day(lt) AS dy, hour(lt) AS hr, CAST(lt AS DATE) AS date, year(lt)::INT AS year FROM ul),
don AS (SELECT station_id, mo, dy, hr, avg(temp) AS dm, min(temp) AS dmin, max(temp) AS dmax
        FROM ul2 WHERE src = 'observed' AND temp IS NOT NULL GROUP BY ALL),
f AS (SELECT ul2.station_id, epoch, date, year,
             CASE WHEN src = 'slot' AND dm IS NOT NULL THEN 'climatology' WHEN src = 'slot' THEN 'interpolated' ELSE src END AS fill_source,
             CASE WHEN src = 'slot' THEN dm ELSE temp END AS temp,
             CASE WHEN src = 'slot' THEN dmin ELSE temp_min END AS temp_min,
             CASE WHEN src = 'slot' THEN dmax ELSE temp_max END AS temp_max
      FROM ul2 LEFT JOIN don USING (station_id, mo, dy, hr))""",
)

FILL_OUTAGES_CLIMATOLOGY_SQL = _CLIMATOLOGY_FILL_CTE + """,
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS i FROM f)
SELECT station_id, epoch, fill_source, temp, temp_min, temp_max FROM (""" + _interp_sql("i", "p").replace(
    "SELECT station_id, epoch,", "SELECT station_id, epoch, fill_source,"
) + ")"

FILL_COVERAGE_SQL = _CLIMATOLOGY_FILL_CTE + """
SELECT station_id, year, count(DISTINCT date) FILTER (WHERE fill_source = 'observed') AS days_before,
       count(DISTINCT date) AS days_after FROM f GROUP BY station_id, year"""

FILLED_DAILY_EXTREMES_SQL = _CLIMATOLOGY_FILL_CTE + """,
pc AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS i FROM f),
c AS (""" + _interp_sql("i", "pc") + """),
pl AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch) AS i FROM u),
l AS (""" + _interp_sql("i", "pl") + """)
SELECT f.station_id, f.date, count(*) FILTER (WHERE f.fill_source <> 'observed') AS n_slots,
       min(u.temp) AS observed_min, max(u.temp) AS observed_max, min(l.temp) AS linear_min, max(l.temp) AS linear_max,
       min(c.temp) AS climatology_min, max(c.temp) AS climatology_max
FROM f JOIN u USING (station_id, epoch) JOIN l USING (station_id, epoch) JOIN c USING (station_id, epoch)
GROUP BY f.station_id, f.date"""
