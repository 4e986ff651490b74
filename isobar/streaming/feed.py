"""Streaming jobs over the landed feed.

The feed lands one JSON response per line; landed records arrive as files
of (landing_file, line_no, received_at, body) in a landing folder. Every job
reads that folder as a stream, keeps its progress in a checkpoint folder,
and writes through a file sink, whose commit log makes output exactly-once
across restarts. ``run_until_done`` processes everything landed so far and
stops, which is how scheduled runs and tests drive the jobs.
"""

from __future__ import annotations

import contextlib
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout

from isobar.functions.timecols import local_wallclock
from isobar.operators.joins import bounded_broadcast
from isobar.sources import payloads as pl
from isobar.sources.archive import PARTITIONS, rebalanced


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


@contextlib.contextmanager
def started_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for a stream that starts in this block. The stream keeps them, the session doesn't."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def few_tasks(spark: SparkSession) -> dict[str, str]:
    """At most two shuffle tasks a core: each one opens and commits its state in every batch, even without rows."""
    return {SHUFFLE_TASKS: str(min(int(spark.conf.get(SHUFFLE_TASKS)), 2 * spark.sparkContext.defaultParallelism))}


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(pl.LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_until_done(query) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    run_until_done.last_progress = query.recentProgress
    if query.exception() is not None:
        raise query.exception()


def _sink(df: DataFrame, path: str, checkpoint: str, partition_by=None, mode: str = "append"):
    w = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(availableNow=True).start(path)


def ingest_feed(spark: SparkSession, landing: str, archive: str, quarantine: str, checkpoints: str, files_per_batch=None) -> None:
    """Flatten landed responses and append them to the archive by station and UTC year.

    Bodies that are not readings (truncated, error bodies with only cod and
    message) go to the quarantine sink with their locators. Repeated bodies
    are all kept; cleaning happens downstream. Two sinks, two checkpoints.

    Rows are shuffled to their station and year first. So a batch adds one file to a folder,
    where each task would add its own to nearly every folder.
    """
    landed = landed_stream(spark, landing, files_per_batch)
    rows = rebalanced(pl.archive_rows(landed), PARTITIONS)
    q1 = _sink(rows, archive, os.path.join(checkpoints, "archive"), PARTITIONS)
    q2 = _sink(pl.quarantine(landed), quarantine, os.path.join(checkpoints, "quarantine"))
    run_until_done(q1)
    run_until_done(q2)


def feed_readings(landed: DataFrame) -> DataFrame:
    """Parsed feed rows that carry a station id and an instant, with their event time."""
    flat = pl.flatten_payloads(landed).where(pl.is_reading())
    return flat.withColumn("event_time", F.timestamp_seconds("epoch"))


HOUR = 3_600
READING = "station_id long, epoch long, station string, temp double, pressure_hpa double, wind_speed_ms double, received_at timestamp"


# Groups that the readings of all stations are dealt over, hour by hour. Each costs a batch a call
# and a state, so their number doesn't depend on the stations.
GROUPS = 256
INSTANT = ["station_id", "epoch"]


def _new_readings(key, batches, state):
    """Readings of one group that no earlier batch had: of each, the copy received first."""
    if state.hasTimedOut:
        state.remove()
        return
    watermark = state.getCurrentWatermarkMs()
    rows = pd.concat(list(batches)).sort_values("received_at", kind="stable").drop_duplicates(INSTANT)
    # What the watermark has passed may be forgotten already.
    rows = rows[rows["epoch"] * 1000 >= watermark]
    seen = rows[INSTANT]
    if state.exists:
        before = pd.DataFrame(dict(zip(INSTANT, state.get)), dtype="int64")
        rows = rows[~pd.MultiIndex.from_frame(seen).isin(pd.MultiIndex.from_frame(before))]
        seen = pd.concat([before[before["epoch"] * 1000 >= watermark], rows[INSTANT]])
    if len(seen):
        state.update(tuple(seen[c].tolist() for c in INSTANT))
        state.setTimeoutTimestamp(int(seen["epoch"].max()) * 1000 + 1)
    elif state.exists:
        state.remove()
    yield rows[[c.split()[0] for c in READING.split(", ")]]


def dedup_feed(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "2 hours", files_per_batch=None) -> None:
    """Drop repeated readings on arrival: one row per (station_id, epoch).

    Of the copies in one batch, the one received first is kept, whatever the order of files. A
    reading whose instant is behind the watermark (largest instant seen minus ``lateness``) is
    dropped; a batch deduplication of the archive recovers such rows. The instants seen are
    kept in a fixed number of groups, and forgotten once the watermark passes them.
    """
    rows = feed_readings(landed_stream(spark, landing, files_per_batch)).select(
        "station_id", "epoch", "station", "temp", "pressure_hpa", "wind_speed_ms", "received_at", "event_time"
    )
    dedup = (
        rows.withWatermark("event_time", lateness)
        .withColumn("group", F.pmod(F.xxhash64("station_id", F.floor(F.col("epoch") / HOUR)), F.lit(GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(_new_readings, READING, "stations array<long>, epochs array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    )
    with started_with(spark, few_tasks(spark)):
        query = _sink(dedup, out, checkpoint)
    run_until_done(query)


DAY_OUT = "station_id long, date date, n_temp long, temp_min double, temp_mean double, temp_max double, rain_1h_total double"


class DaySummary(StatefulProcessor):
    """Running statistics of one station and local day, emitted by a timer when the day closes.

    The instants seen are a list that each batch adds its new ones to. So a batch costs a day a few
    calls to the state store, however many readings it brings.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", "n long, total double, least double, most double, rain double")
        self.seen = handle.getListState("seen", "epochs array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows)).sort_values("received_at", kind="stable").drop_duplicates("epoch")
        end = int(rows["day_end"].iloc[0]) * 1000
        if end <= timerValues.getCurrentWatermarkInMs():
            return  # late rows don't reopen a closed day
        if self.totals.exists():
            n, total, least, most, rain = self.totals.get()
            rows = rows[~rows["epoch"].isin([e for (part,) in self.seen.get() for e in part])]
            if rows.empty:
                return
        else:
            n, total, least, most, rain = 0, 0.0, math.inf, -math.inf, 0.0
            self.handle.registerTimer(end)
        self.seen.appendValue((rows["epoch"].tolist(),))
        temp = rows["temp"].dropna().tolist()
        n, total = n + len(temp), total + sum(temp)
        least, most = min([least, *temp]), max([most, *temp])
        rain += float(rows["rain_1h_mm"].sum())
        self.totals.update((n, total, least, most, rain))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        n, total, least, most, rain = self.totals.get()
        self.totals.clear()
        self.seen.clear()
        values = (least, total / n, most) if n else (None, None, None)
        yield pd.DataFrame([(*key, n, *values, rain)], columns=[c.split()[0] for c in DAY_OUT.split(", ")])

    def close(self) -> None:
        pass


def local_day_end(zone: str = "zone", date: str = "date") -> F.Column:
    """Epoch of the local midnight that ends ``date`` in ``zone``."""
    next_midnight = F.date_add(F.col(date), 1).cast("timestamp_ntz")
    utc = F.convert_timezone(F.col(zone), F.lit("UTC"), next_midnight)
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)


def daily_summary_stream(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "27 hours",
    files_per_batch=None,
) -> None:
    """Daily temperature and one-hour rain per station and local day, emitted once per closed day.

    The local date comes from the station's zone (a stream-static broadcast
    join). A day closes when the watermark (largest instant seen minus
    ``lateness``) passes its end; only then is its row written, so output is
    append-only and each day appears once. Readings are deduplicated per
    (station_id, epoch) inside the day's state.
    """
    rows = feed_readings(landed_stream(spark, landing, files_per_batch))
    lk = bounded_broadcast(lookup.select(F.col("text").alias("_text"), F.col("label").alias("_label"), F.col("zone").alias("_zone")))
    j = rows.join(lk, F.col("station") == F.col("_text"), "left").withColumn(
        "zone",
        F.when(F.col("_zone").isNull(), F.raise_error(F.concat(F.lit("no time zone for station label: "), F.coalesce("_label", "station")))).otherwise(F.col("_zone")),
    )
    j = j.withColumn("date", F.to_date(local_wallclock("epoch", "zone")))
    j = j.withColumn("day_end", local_day_end())
    keyed = j.select("station_id", "date", "epoch", "temp", "rain_1h_mm", "received_at", "day_end", "event_time")
    days = (
        keyed.withWatermark("event_time", lateness)
        .groupBy("station_id", "date")
        .transformWithStateInPandas(DaySummary(), DAY_OUT, "append", "EventTime")
    )
    # Map state and timers need this store.
    with started_with(spark, few_tasks(spark) | {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}):
        query = _sink(days, out, checkpoint)
    run_until_done(query)
