"""The usage topic: Kafka in production, recorded topic files for replays.

Both readers return the message-source columns topic, kafka_partition,
kafka_offset, ingest_ts (broker time) and value (binary payload), so decoding
and everything after it do not depend on where the records come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.schemas import MESSAGE_SCHEMA
from cellmeter.sources.tables import table_path

MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``. A new query starts at ``starting_offsets``; a restarted
    one resumes from the offsets committed in its checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"),
        "value",
    )


def topic_file_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream recorded topic records from Parquet files in ``folder``, which may be a pattern.

    Files are taken oldest first; the stream's checkpoint records which files
    were consumed, so a restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def topic_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic that :func:`cellmeter.sources.tables.messages` reads."""
    # As a pattern, because a stream takes a single file no other way. It matches a folder of files as well.
    return topic_file_stream(spark, table_path(data_dir, "{usage_messages}"))
