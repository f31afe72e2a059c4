"""Queries over the recorded topic: feed monitoring, quarantine and stream reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.recover import recover_frame
from cellmeter.operators import topic_ops
from cellmeter.operators.decoding import decode, with_calendar
from cellmeter.operators.enrich import enrich
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.session import prepare, work_dir
from cellmeter.sinks.archive import Archive, write_archive
from cellmeter.sources import tables
from cellmeter.sources.archive import BROKER_TIME, hadoop_path
from cellmeter.sources.topic import MESSAGE_COLUMNS, topic_table_stream
from cellmeter.streaming.stateful import copies_so_far, read_distinct, store_copies
from cellmeter.streaming.topic_replay import run_to_files


RECOVERED_SCHEMA = (
    "kafka_partition int, kafka_offset long, reason string, "
    "bytes long, timestamp timestamp, app string, id string, antenna_id string"
)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.messages(spark, data_dir)


def partition_offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_ops.partition_offset_coverage(_messages(spark, data_dir))


def ingest_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_ops.ingest_lag_by_partition(_messages(spark, data_dir))


def decode_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_ops.decode_errors_by_hour(_messages(spark, data_dir))


def duplicate_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_ops.duplicate_payload_report(_messages(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_ops.message_schema_drift(_messages(spark, data_dir))


def split_quarantine(messages: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good events onward and bad records, with reason and raw text, to quarantine."""
    decoded = decode(messages, keep=("kafka_partition", "kafka_offset", "ingest_ts", "value"), diagnostics=True)
    checked = topic_ops.quarantine_reason(decoded)
    good = checked.where(F.col("reason").isNull()).select("kafka_partition", "kafka_offset", *EVENT_FIELDS)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason", topic_ops.raw_text().alias("raw")
    )
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").partitionBy("reason").parquet(quarantine_path)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic; return the quarantined records read back."""
    messages = _messages(spark, data_dir)
    root = work_dir(spark, "quarantine")
    split_quarantine(messages, f"{root}/good", f"{root}/quarantine")
    return read_quarantine(spark, f"{root}/quarantine")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined records; the schema is given, so that a topic without bad records reads as no rows."""
    columns = ("kafka_partition", "kafka_offset", "reason", "raw")
    schema = "kafka_partition int, kafka_offset long, raw string, reason string"
    return spark.read.schema(schema).parquet(path).select(*columns)


def _recoveries(spark: SparkSession, root: str) -> list[str]:
    """The folders that finished runs of ``recover_quarantined`` stored, in their order."""
    pattern, files = hadoop_path(spark, f"{root}/*/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in files.globStatus(pattern) or [])


def read_recovered(spark: SparkSession, root: str) -> DataFrame:
    """Records that have left the quarantine: their place in the topic, what was wrong, and their event fields."""
    folders = _recoveries(spark, root)
    return spark.read.schema(RECOVERED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RECOVERED_SCHEMA)


def recover_quarantined(archive: Archive, messages: DataFrame, root: str) -> None:
    """Read quarantined ``messages`` again, less strictly, and put what is sound now into ``archive`` in place of their faulty rows.

    Recovered records are stored below ``root`` first, which takes them out of quarantine, and then reach the archive in one step. A run
    that stops in between is completed by the next.
    """
    spark, place = messages.sparkSession, ["kafka_partition", "kafka_offset"]

    def archive_stored() -> None:
        for number, folder in enumerate(_recoveries(spark, root)):
            pairs = spark.read.parquet(folder).select("old", F.struct(*EVENT_FIELDS, F.col(f"old.{BROKER_TIME}")).alias("new"))
            archive.exchange(pairs, batch=(root, number))

    archive_stored()
    decoded = decode(messages, keep=(*place, BROKER_TIME, "value"), diagnostics=True)
    bad = topic_ops.quarantine_reason(decoded).where(F.col("reason").isNotNull())
    bad = bad.join(read_recovered(spark, root).select(*place), place, "left_anti")
    old = F.struct(*EVENT_FIELDS, BROKER_TIME).alias("old")
    bad = bad.select(*place, BROKER_TIME, F.col("reason").alias("fault"), old, topic_ops.raw_text().alias("raw"))
    again = topic_ops.quarantine_reason(recover_frame(bad, "raw", [*place, BROKER_TIME, "fault", "old"]))
    sound = again.where(F.col("reason").isNull()).select(*place, F.col("fault").alias("reason"), *EVENT_FIELDS, "old")
    found = work_dir(spark, "recovered")
    sound.write.parquet(found)
    sound = spark.read.parquet(found)
    if not sound.isEmpty():
        sound.write.parquet(f"{root}/{len(_recoveries(spark, root)):06d}-{uuid.uuid4().hex[:8]}")
        archive_stored()


def message_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, recover quarantined records into it twice, and return those recovered."""
    messages = _messages(spark, data_dir)
    root = work_dir(spark, "recovery")
    archive = write_archive(with_calendar(decode(messages, keep=(BROKER_TIME,))), f"{root}/archive")
    for _ in range(2):
        recover_quarantined(archive, messages, f"{root}/recovered")
    return read_recovered(spark, f"{root}/recovered")


def message_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded topic as a stream from its beginning; return what was consumed."""
    prepare(spark)
    stream = topic_table_stream(spark, data_dir)
    return run_to_files(stream, work_dir(spark, "replay")).select(*MESSAGE_COLUMNS)


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic stream and join each record to the subscriber table, statelessly."""
    prepare(spark)
    stream = decode(topic_table_stream(spark, data_dir))
    enriched = enrich(stream, tables.subscribers(spark, data_dir))
    return run_to_files(enriched, work_dir(spark, "enrich-stream"))


def message_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per set of producer retries: the first copy and the number of copies.

    Copies are records with equal decoded fields (NULL equal to NULL); the
    first copy is the earliest in (ingest_ts, kafka_partition, kafka_offset).
    """
    prepare(spark)
    topic = topic_table_stream(spark, data_dir)
    counted = copies_so_far(decode(topic, keep=("kafka_partition", "kafka_offset", "ingest_ts")))
    root = work_dir(spark, "distinct-messages")
    store_copies(counted, root).awaitTermination()
    return read_distinct(spark.read.schema(counted.schema).parquet(f"{root}/data"))
