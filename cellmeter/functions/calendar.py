"""Calendar parts and clock buckets of event time (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column) -> list[Column]:
    """year, month, day of month and hour of ``ts``; all NULL when it is NULL."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def partition_hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Start of the hour named by archive partition values, as a timestamp."""
    return F.make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))
