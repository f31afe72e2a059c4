"""Approximate analytics over the archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import approx
from cellmeter.session import prepare
from cellmeter.sources import tables


def hourly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx.hourly_active_users_approx(tables.archive(spark, data_dir))


def app_bytes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx.app_bytes_quantiles_approx(tables.archive(spark, data_dir))


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx.heavy_users(tables.archive(spark, data_dir))
