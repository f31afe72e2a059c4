"""Readers for a folder of Parquet tables named ``<table>.parquet``.

The usage tables are read through Spark's Parquet source, so column pruning and
filter pushdown reach the scan. Timestamps are read as Spark ``TIMESTAMP``
(instants); the folder layout is the only thing assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded topic: topic, kafka_partition, kafka_offset, ingest_ts, value."""
    return read_table(spark, data_dir, "usage_messages")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events with their year/month/day/hour partition columns."""
    return read_table(spark, data_dir, "usage_archive")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events of earlier weeks, to learn from; columns as in ``archive``."""
    return read_table(spark, data_dir, "usage_history")


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber export: id, name, email, quota."""
    return read_table(spark, data_dir, "subscribers")


def subscriber_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator edits: edit_id, id, op, name, email, quota, edited_at."""
    return read_table(spark, data_dir, "subscriber_edits")
