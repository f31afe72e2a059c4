"""Usage analytics queries over the archive table (and the subscriber table)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import mobility
from cellmeter.operators import usage as ops
from cellmeter.session import prepare
from cellmeter.sources import tables


def _with_users(fn: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(tables.archive(spark, data_dir), tables.subscribers(spark, data_dir))

    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


def _archive_only(fn: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(tables.archive(spark, data_dir))

    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


daily_user_bytes = _with_users(ops.daily_user_bytes)
monthly_user_usage = _with_users(ops.monthly_user_usage)
hourly_active_users = _with_users(ops.hourly_active_users)
user_top_apps = _with_users(ops.user_top_apps)
unknown_user_traffic = _with_users(ops.unknown_user_traffic)
idle_subscribers = _with_users(ops.idle_subscribers)
over_quota_hours_per_user = _with_users(ops.over_quota_hours_per_user)
over_quota_streaks = _with_users(ops.over_quota_streaks)
first_quota_breach_per_day = _with_users(ops.first_quota_breach_per_day)
quota_utilization_buckets = _with_users(ops.quota_utilization_buckets)
user_cumulative_daily_bytes = _with_users(ops.user_cumulative_daily_bytes)

daily_antenna_bytes = _archive_only(ops.daily_antenna_bytes)
antenna_app_share = _archive_only(ops.antenna_app_share)
top_antennas_per_hour = _archive_only(ops.top_antennas_per_hour)
peak_hour_per_antenna = _archive_only(ops.peak_hour_per_antenna)
app_day_over_day = _archive_only(ops.app_day_over_day)
bytes_rollup_antenna_app = _archive_only(ops.bytes_rollup_antenna_app)
antenna_traffic_anomalies = _archive_only(ops.antenna_traffic_anomalies)
antenna_handovers = _archive_only(mobility.antenna_handovers)
