"""Schemas of the inputs and of the seven serving tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields of a usage event, in payload order.
EVENT_FIELDS = ("bytes", "timestamp", "app", "id", "antenna_id")

# Calendar parts of event time that partition the archive.
PARTITION_COLUMNS = ("year", "month", "day", "hour")

ARCHIVE_COLUMNS = EVENT_FIELDS + PARTITION_COLUMNS

SUBSCRIBER_COLUMNS = ("id", "name", "email", "quota")

EVENT_SCHEMA = StructType(
    [
        StructField("bytes", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("app", StringType()),
        StructField("id", StringType()),
        StructField("antenna_id", StringType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ingest_ts", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

SUBSCRIBER_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("quota", LongType()),
    ]
)

EDIT_SCHEMA = StructType(
    [
        StructField("edit_id", LongType()),
        StructField("id", StringType()),
        StructField("op", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("quota", LongType()),
        StructField("edited_at", TimestampType()),
    ]
)

# Serving tables: name -> (key column, total column). All have the columns
# (key, date, total) except users_over_quota_1h, which adds quota.
LIVE_TABLES = {
    "bytes_agg_antenna": ("antenna_id", "sum_antenna_bytes"),
    "bytes_agg_user": ("id", "sum_user_bytes"),
    "bytes_agg_app": ("app", "sum_app_bytes"),
}
HOURLY_TABLES = {
    "bytes_agg_antenna_1h": ("antenna_id", "sum_antenna_bytes"),
    "bytes_agg_user_1h": ("email", "sum_user_bytes"),
    "bytes_agg_app_1h": ("app", "sum_app_bytes"),
    "users_over_quota_1h": ("email", "sum_user_bytes"),
}
