"""Incremental refresh of the hourly serving tables after late events arrive.

Late events are appended to the archive once; the clock hours they touch are
recomputed over the whole archive and replaced in each serving table (delete,
then insert). Hours they do not touch keep their rows. Running the refresh again
for the same batch recomputes the same hours from the same data and so leaves
every table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.calendar import hour_start
from cellmeter.operators.enrich import enrich_archive
from cellmeter.plans.hourly_job import REPORT_TABLES, hourly_reports, labelled
from cellmeter.session import work_dir
from cellmeter.sinks import jdbc as jdbc_sink
from cellmeter.sinks.archive import Archive
from cellmeter.sinks.serving_files import ServingFiles, day_key
from cellmeter.sources.jdbc import JdbcTarget, read_table


def touched_hours(events: DataFrame) -> DataFrame:
    """Distinct clock hours of the events' known times (one row per hour)."""
    return events.where(F.col("timestamp").isNotNull()).select(hour_start(F.col("timestamp")).alias("hour")).distinct()


def _recompute(store: Archive, new_events: DataFrame, users: DataFrame, batch: str):
    """Append the batch once, then the four reports over the hours it touches."""
    store.append(new_events, batch=(batch, 0))
    hours = touched_hours(new_events)
    archive = store.read()
    rows = archive.join(F.broadcast(hours), hour_start(archive["timestamp"]) == hours["hour"], "left_semi")
    return hours, hourly_reports(enrich_archive(rows, users))


def refresh_hours(
    store: Archive, new_events: DataFrame, users: DataFrame, target: JdbcTarget, batch: str
) -> int:
    """Refresh JDBC serving tables for the hours ``new_events`` touch; returns the hour count."""
    hours, reports = _recompute(store, new_events, users, batch)
    # One row per touched hour (bounded by the time span, not by traffic);
    # collected as epoch microseconds so any year survives.
    micros = [r[0] for r in hours.select(F.unix_micros("hour")).collect()]
    for report, df in reports.items():
        table = REPORT_TABLES[report]
        fresh = df.checkpoint(eager=True)
        jdbc_sink.delete_dates(store.spark, target, table, micros)
        jdbc_sink.append(fresh, target, table)
    return len(micros)


def refresh_hour_files(
    store: Archive, new_events: DataFrame, users: DataFrame, serving: ServingFiles, batch: str
) -> int:
    """Refresh day-partitioned Parquet serving tables for the days the new events touch.

    Every hour of a touched day is recomputed; hours the events did not touch
    come out as they were, so the tables equal a full recomputation.
    """
    store.append(new_events, batch=(batch, 0))
    days = new_events.where(F.col("timestamp").isNotNull()).select(day_key(F.col("timestamp")).alias("_day")).distinct()
    # One row per touched day: bounded by the time span, not by traffic. Kept, so that the new events are not read for each report.
    keys = [r[0] for r in days.collect()]
    days = store.spark.createDataFrame([(k,) for k in keys], "_day long")
    archive = store.read()
    rows = archive.join(F.broadcast(days), day_key(archive["timestamp"]) == days["_day"], "left_semi")
    # The archive has a file for every hour, so all reports share one pass over it.
    folder = work_dir(store.spark, "refreshed")
    enriched = _stored(enrich_archive(rows, users).drop("name"), f"{folder}/events")
    for report, df in hourly_reports(enriched).items():
        # Complete before the old rows go.
        serving.replace_days(_stored(df, f"{folder}/{report}"), REPORT_TABLES[report], keys)
    return len(keys)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_serving_files(serving: ServingFiles) -> DataFrame:
    """The four Parquet serving tables, labelled: report, key, date, quota, total."""
    parts = [labelled(report, serving.read(table)) for report, table in REPORT_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_serving(spark, target: JdbcTarget) -> DataFrame:
    """All four hourly serving tables, labelled: report, key, date, quota, total."""
    parts = [labelled(report, read_table(spark, target, table)) for report, table in REPORT_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
