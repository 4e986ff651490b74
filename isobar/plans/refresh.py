"""Stored reports that follow the feed: only what gained readings is computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import climate as cl
from isobar.operators import readings as rd
from isobar.operators.joins import join_small
from isobar.plans.archive import MERGE_FEED_INTO_ARCHIVE_SQL
from isobar.plans.common import STATION_LOOKUP_CTE, localize, localized_cte, observations
from isobar.plans.climate import monthly_climate_report
from isobar.session import materialize, scratch_path
from isobar.sources import archive, payloads, tables

STATION_MONTH = ["station_id", "year", "month"]
# A local month and the reading that falls in it are never further apart.
MONTH_SECONDS = 33 * 86_400
COLUMNS = ["source_file", "line_no", "station_id", "station", "epoch", "temp", "rain_1h_mm"]


def refresh_climate_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The monthly climate report, brought up to date with the landed feed.

    The report of the archive alone is stored under ``out`` first, unless it is there, by year
    and month. Then the station-months that the feed adds readings to are computed again from
    their old and new readings; files of months without new readings stay as they are.
    ``refreshed`` marks the station-months with new readings. ``out`` defaults to a fresh folder
    under the session's checkpoint root. Refreshing again with the same feed changes no figure.
    """
    out = out or scratch_path(spark, "report")
    months = ["year", "month"]
    if not archive.holds_files(spark, out):
        monthly_climate_report(spark, root).repartition(*months).write.partitionBy(*months).parquet(out)
    feed = materialize(archive.merge_feed(observations(spark, root).limit(0), payloads.feed_rows(tables.table(spark, root, "payloads"))))
    first, last = feed.agg(F.min("epoch"), F.max("epoch")).first()
    # Only this stretch of the archive is read.
    near = observations(spark, root, COLUMNS).where(F.col("epoch").between((first or 0) - MONTH_SECONDS, (last or 0) + MONTH_SECONDS))
    new = feed.join(near.select("station_id", "epoch"), ["station_id", "epoch"], "left_anti").select(*COLUMNS[2:])
    fields = ["date", *months]
    new = materialize(localize(spark, root, new.withColumn("temp", F.nanvl("temp", F.lit(None).cast("double"))), fields))
    touched = materialize(new.select(*STATION_MONTH).distinct())
    old = join_small(localize(spark, root, rd.readings(near, ("temp",)), fields), touched, STATION_MONTH, "left_semi")
    again = cl.monthly_climate_report(old.select(*new.columns).unionByName(new))
    schema = monthly_climate_report(spark, root).schema
    stored = spark.read.schema(schema).parquet(out)
    beside = stored.join(touched.select(*months).distinct(), months, "left_semi").join(touched, STATION_MONTH, "left_anti")
    # Stored first, since the new files replace some that this reads.
    changed = materialize(again.select(*schema.names).unionByName(beside.select(*schema.names)))
    changed.repartition(*months).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*months).parquet(out)
    report = spark.read.schema(schema).parquet(out).join(touched.withColumn("refreshed", F.lit(True)), STATION_MONTH, "left")
    return report.select(*schema.names, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


REFRESH_CLIMATE_REPORT_SQL = f"""
WITH merged AS ({MERGE_FEED_INTO_ARCHIVE_SQL}),
readings AS (SELECT * EXCLUDE (utc_year) REPLACE (CASE WHEN NOT isnan(temp) THEN temp END AS temp) FROM merged),
{STATION_LOOKUP_CTE.strip()},
{localized_cte("readings", "lr").strip()},
days AS (SELECT station_id, year, month, date, min(temp) AS lo FROM lr GROUP BY ALL),
nights AS (SELECT station_id, year, month, count(*) FILTER (WHERE lo > 20) AS tropical_nights FROM days GROUP BY ALL),
months AS (SELECT station_id, year, month, count(temp) AS n_temp, min(temp) AS temp_min, avg(temp) AS temp_mean, max(temp) AS temp_max,
                  coalesce(sum(rain_1h_mm), 0.0) AS rain_1h_total, count(DISTINCT date) AS days_with_data, bool_or(origin = 'feed') AS refreshed
           FROM lr GROUP BY station_id, year, month)
SELECT m.* EXCLUDE (refreshed), n.tropical_nights, m.refreshed FROM months m JOIN nights n USING (station_id, year, month)"""
