"""Approximate aggregates with a fixed memory per group.

``approx_count_distinct`` is HyperLogLog++ (a few KB per group whatever the
traffic) and ``percentile_approx`` a Greenwald-Khanna summary; both merge
partial states across tasks, so a hot group is summarised on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.calendar import day_of, hour_start
from cellmeter.operators.usage import timed

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def hourly_active_users_approx(archive: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return timed(archive).groupBy(hour_start(F.col("timestamp")).alias("hour")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("users_estimate")
    )


def app_bytes_quantiles_approx(archive: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    rows = timed(archive).where(F.col("bytes").isNotNull())
    agg = rows.groupBy("app", day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("bytes", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("app", "day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def heavy_users(archive: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Ids carrying at least ``threshold`` of a day's bytes, with their share.

    Shares come from per-(day, id) sums, which partial aggregation keeps small
    before the shuffle; the day totals are one row per day.
    """
    rows = timed(archive).where(F.col("id").isNotNull() & (F.col("bytes") > 0))
    per_user = rows.groupBy(day_of(F.col("timestamp")).alias("day"), "id").agg(F.sum("bytes").alias("bytes"))
    per_day = per_user.groupBy("day").agg(F.sum("bytes").alias("_day_bytes"))
    shares = per_user.join(per_day, "day").withColumn("share_estimate", F.col("bytes") / F.col("_day_bytes"))
    return shares.where(F.col("share_estimate") >= threshold).select("id", "day", "share_estimate")
