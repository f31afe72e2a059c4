"""Forecast of each antenna's traffic for the hours of one day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an hour's bytes are forecast from, each in units of the antenna's level.
SIGNS = ["yesterday", "last_week", "recent", "usual", "nearby"]


def antenna_day_hours(archive: DataFrame, day: dt.date, days: int) -> DataFrame:
    """(antenna_id, date, hour, bytes) for every hour of the ``days`` before ``day`` and of ``day`` itself, whose bytes are NULL.

    Hours without traffic have 0 bytes. Only antennas with traffic in those days are listed.
    """
    start, end = (F.lit(d).cast("timestamp") for d in (day - dt.timedelta(days), day))
    events = archive.where((F.col("timestamp") >= start) & (F.col("timestamp") < end) & F.col("antenna_id").isNotNull())
    used = events.groupBy("antenna_id", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"))
    used = used.agg(F.sum("bytes").alias("used"))
    dates = F.explode(F.sequence(F.lit(day - dt.timedelta(days)), F.lit(day))).alias("date")
    grid = used.select("antenna_id").distinct().select("antenna_id", dates)
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    size = F.when(F.col("date") < F.lit(day), F.coalesce("used", F.lit(0)))
    return grid.join(used, ["antenna_id", "date", "hour"], "left").select("antenna_id", "date", "hour", size.alias("bytes"))


def _with_signs(hours: DataFrame) -> DataFrame:
    """``hours`` with the antenna's level and ``SIGNS``, all taken from earlier days only."""
    same_hour = Window.partitionBy("antenna_id", "hour").orderBy("date")
    free = F.dayofweek("date").isin(1, 7)
    same_kind = Window.partitionBy("antenna_id", "hour", free).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = hours.select(
        "*",
        F.lag("bytes").over(same_hour).alias("yesterday"),
        F.lag("bytes", 7).over(same_hour).alias("last_week"),
        F.avg("bytes").over(same_hour.rowsBetween(-7, -1)).alias("recent"),
        F.avg("bytes").over(same_kind).alias("usual"),
    )
    of_day = Window.partitionBy("antenna_id", "date")
    around = of_day.orderBy("hour").rowsBetween(-1, 1)
    rows = rows.select("*", F.avg("usual").over(around).alias("nearby"), F.avg("recent").over(of_day).alias("level"))
    rows = rows.where("last_week is not null and usual is not null and level > 0")
    return rows.select("antenna_id", "date", "hour", "bytes", "level", *[(F.col(c) / F.col("level")).alias(c) for c in SIGNS])


def antenna_traffic_forecast(archive: DataFrame, day: dt.date, days: int = 28) -> DataFrame:
    """(antenna_id, hour, bytes): the bytes expected in each hour of ``day``, learned from the ``days`` before it.

    One linear model weighs, for all antennas, the same hour of yesterday, of a week ago, of the last seven days and of earlier days of the
    same kind (weekend or working day). It works in units of each antenna's recent level, so a busy antenna
    counts no more than others. Antennas without traffic in the last seven days are left out.
    """
    rows = _with_signs(antenna_day_hours(archive, day, days))
    rows = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(rows).withColumn("share", F.col("bytes") / F.col("level"))
    known = rows.where("share is not null")
    if known.isEmpty():
        return rows.selectExpr("antenna_id", "cast(date as timestamp) as hour", "level as bytes").limit(0)
    model = LinearRegression(featuresCol="signs", labelCol="share", predictionCol="expected", regParam=0.01).fit(known)
    begins = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp")) + 3600 * F.col("hour"))
    expected = F.greatest(F.lit(0.0), F.col("expected") * F.col("level"))
    return model.transform(rows.where("share is null")).select("antenna_id", begins.alias("hour"), expected.alias("bytes"))
