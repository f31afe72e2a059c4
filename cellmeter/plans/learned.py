"""Queries that learn from past use: forecasts, predictions and groups of subscribers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import breaches, clusters, forecast
from cellmeter.session import prepare
from cellmeter.sources import tables

NEXT_DAY = dt.date(2026, 3, 2)
LAST_WEEK = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)


def antenna_traffic_forecast(spark: SparkSession, data_dir: str, day: dt.date = NEXT_DAY) -> DataFrame:
    """Bytes expected of each antenna in each hour of ``day``."""
    prepare(spark)
    return forecast.antenna_traffic_forecast(tables.history(spark, data_dir), day)


def quota_breach_prediction(spark: SparkSession, data_dir: str, since: dt.datetime = LAST_WEEK) -> DataFrame:
    """For each subscriber-hour from ``since`` on, how likely it was after 20 minutes to end over the quota."""
    prepare(spark)
    return breaches.quota_breach_prediction(tables.history(spark, data_dir), tables.subscribers(spark, data_dir), since)


def user_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers grouped by which applications they use and when."""
    prepare(spark)
    return clusters.user_usage_clusters(tables.history(spark, data_dir), tables.subscribers(spark, data_dir))
