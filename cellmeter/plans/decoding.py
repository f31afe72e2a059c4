"""Queries over the recorded topic that decode its payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators.decoding import decode, with_calendar
from cellmeter.session import prepare
from cellmeter.sources import tables


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """kafka_partition, kafka_offset and the five decoded fields, per record."""
    prepare(spark)
    return decode(tables.messages(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records plus the archive's year, month, day and hour columns."""
    prepare(spark)
    return with_calendar(decode(tables.messages(spark, data_dir)))
