"""Prediction, early in an hour, of which subscribers will exceed their hourly quota."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.session import work_dir

SIGNS = ["used", "pace", "events_log", "still_active", "past_breaches", "past_rest", "weekend"]


def open_hours(archive: DataFrame, users: DataFrame, minutes: int = 20) -> DataFrame:
    """Subscriber-hours with traffic in their first ``minutes`` that are within the quota until then.

    Columns are id, hour, quota, early_bytes, ``SIGNS`` and ``breached``, which tells how the hour ended. An id with several quotas is
    held to the least. What is known of a subscriber's past comes from earlier days only.
    """
    quotas = users.where("id is not null and quota is not null").groupBy("id").agg(F.min("quota").alias("quota"))
    events = archive.where("id is not null and timestamp is not null and bytes is not null")
    minute = F.minute("timestamp")
    early = minute < minutes
    hours = events.groupBy("id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum("bytes").alias("bytes"),
        F.coalesce(F.sum(F.when(early, F.col("bytes"))), F.lit(0)).alias("early_bytes"),
        F.count_if(early).alias("events"),
        F.max(F.when(early, minute)).alias("last_minute"),
    )
    hours = hours.join(quotas, "id").withColumn("breached", F.col("bytes") > F.col("quota"))
    allowed = F.greatest("quota", F.lit(1))
    rest = F.greatest(F.lit(0.0), (F.col("bytes") - F.col("early_bytes")) / allowed)
    # A subscriber's hours, at most 24 a day.
    past = Window.partitionBy("id").orderBy(F.unix_date(F.to_date("hour"))).rangeBetween(Window.unboundedPreceding, -1)
    used = F.greatest(F.lit(0.0), F.col("early_bytes") / allowed)
    known = F.count("*").over(past)
    hours = hours.select(
        "*",
        used.alias("used"),
        F.log(used + 0.01).alias("pace"),
        F.log1p("events").alias("events_log"),
        (F.col("last_minute") / minutes).alias("still_active"),
        # As if every subscriber had ten earlier hours, one of them over the quota.
        F.log((F.count_if("breached").over(past) + 1) / (known + 10)).alias("past_breaches"),
        F.log(F.coalesce(F.sum(F.least(rest, F.lit(10.0))).over(past), F.lit(0.0)) / (known + 10) + 0.01).alias("past_rest"),
        F.dayofweek("hour").isin(1, 7).cast("double").alias("weekend"),
    )
    return hours.where("events > 0 and early_bytes <= quota").select("id", "hour", "quota", "early_bytes", *SIGNS, "breached")


def quota_breach_prediction(archive: DataFrame, users: DataFrame, since: dt.datetime, minutes: int = 20) -> DataFrame:
    """(id, hour, quota, early_bytes, probability, breached) for the subscriber-hours from ``since`` on.

    ``probability`` is that of exceeding the quota by the end of the hour, as seen after its first ``minutes``. The model learns from the
    hours before ``since`` only; without a breach and a non-breach among these, there are no predictions. ``breached`` is what happened.
    """
    rows = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(open_hours(archive, users, minutes))
    rows = rows.withColumn("label", F.col("breached").cast("double"))
    before = F.col("hour") < F.lit(since)
    columns = ["id", "hour", "quota", "early_bytes", "probability", "breached"]
    if rows.where(before).select("label").distinct().count() < 2:
        return rows.withColumn("probability", F.lit(0.0)).select(columns).limit(0)
    # A model just trained holds its session, which cannot be sent to tasks once a query in it was observed. A stored one does not.
    stored = work_dir(archive.sparkSession, "breach-model")
    LogisticRegression(featuresCol="signs", regParam=0.01).fit(rows.where(before)).save(stored)
    found = LogisticRegressionModel.load(stored).transform(rows.where(~before))
    return found.withColumn("probability", vector_to_array("probability")[1]).select(columns)
