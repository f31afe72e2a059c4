"""Archive queries: hour selection, stored round trips, stream sink and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators.archive_ops import duplicate_report, partition_inventory
from cellmeter.operators.decoding import decode, with_calendar
from cellmeter.schemas import EVENT_FIELDS, PARTITION_COLUMNS
from cellmeter.session import prepare, work_dir
from cellmeter.sinks.archive import TARGET_FILE_BYTES, Archive, archive_stream, write_archive
from cellmeter.sources import tables
from cellmeter.sources.archive import BROKER_TIME, hour_predicate, read_archive, read_archive_hour
from cellmeter.sources.topic import topic_table_stream

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
EXAMPLE_TIME = dt.datetime(2026, 3, 16, 20, 41, 7, tzinfo=dt.timezone.utc)
EXAMPLE_HOUR = dt.datetime(2026, 3, 16, 20, tzinfo=dt.timezone.utc)


def select_hour(spark: SparkSession, data_dir: str, at: dt.datetime = EXAMPLE_TIME) -> DataFrame:
    """Archive rows of the hour containing ``at``, chosen by the partition columns."""
    prepare(spark)
    return tables.archive(spark, data_dir).where(hour_predicate(at))


def archive_hour_scan(spark: SparkSession, data_dir: str, at: dt.datetime = EXAMPLE_HOUR) -> DataFrame:
    """Store the archive table hour-partitioned, then read one hour back with pruning."""
    prepare(spark)
    root = work_dir(spark, "archive")
    write_archive(tables.archive(spark, data_dir), root)
    return read_archive_hour(spark, root, at)


def archive_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic into a new archive, restart once, read it back.

    The second start resumes from the checkpoint, finds nothing new and adds no
    row.
    """
    prepare(spark)
    root = work_dir(spark, "stream-archive")
    for _ in range(2):
        records = topic_table_stream(spark, data_dir)
        events = with_calendar(decode(records, keep=(BROKER_TIME,)))
        archive_stream(events, root, trigger={"availableNow": True}).awaitTermination()
    return read_archive(spark, root)


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the archive of the recorded topic for broker times in [start, end).

    The live archive is written first and then backfilled twice, and still holds every record once. Without
    bounds, the range is that of the whole topic.
    """
    prepare(spark)
    root = work_dir(spark, "backfill")
    records = topic_table_stream(spark, data_dir)
    events = with_calendar(decode(records, keep=(BROKER_TIME,)))
    archive_stream(events, root, trigger={"availableNow": True}).awaitTermination()
    for _ in range(2):
        backfill_from_topic(tables.messages(spark, data_dir), root, start, end)
    return read_archive(spark, root)


def backfill_from_topic(
    records: DataFrame, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> None:
    """Store the records with broker time in [start, end) anew; a missing bound is that of the records."""
    if start is None or end is None:
        # As numbers, because a collected timestamp would be in the driver's time zone.
        span = records.agg(F.min(F.unix_micros("ingest_ts")), F.max(F.unix_micros("ingest_ts"))).first()
        if span[0] is None:
            return
        start = start or EPOCH + dt.timedelta(microseconds=span[0])
        end = end or EPOCH + dt.timedelta(microseconds=span[1] + 1)
    inside = (F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(end))
    events = with_calendar(decode(records.where(inside), keep=(BROKER_TIME,)))
    Archive(records.sparkSession, root).replace_range(events, start, end)


def archive_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return duplicate_report(tables.archive(spark, data_dir))


def archive_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return partition_inventory(tables.archive(spark, data_dir))


RETENTION_NOW = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def archive_compaction(spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Store the archive table with several files per hour, compact it, read it back."""
    prepare(spark)
    archive = Archive(spark, work_dir(spark, "compaction"))
    # Two files for each hour, from as many tasks as the table needs.
    halves = tables.archive(spark, data_dir).repartition(*PARTITION_COLUMNS, F.pmod(F.xxhash64(*EVENT_FIELDS), F.lit(2)))
    archive.append(halves, rebalance=False)
    archive.compact(target_file_bytes)
    return archive.read()


def archive_retention_purge(
    spark: SparkSession, data_dir: str, retention_days: int = 14, now: dt.datetime = RETENTION_NOW
) -> DataFrame:
    """Store the archive table, delete partitions older than the retention, read it back."""
    prepare(spark)
    archive = write_archive(tables.archive(spark, data_dir), work_dir(spark, "retention"))
    archive.purge_before(now - dt.timedelta(days=retention_days))
    return archive.read()


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive table as it is, repair it, and read it back; rows without a time lie in a quarantine beside it."""
    prepare(spark)
    root = work_dir(spark, "repair")
    archive = write_archive(tables.archive(spark, data_dir), f"{root}/archive")
    archive.repair(Archive(spark, f"{root}/quarantine"))
    return archive.read()


def subscriber_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase subscribers with a delete edit from a stored archive and subscriber table.

    Returns the archive afterwards; the stored subscriber table loses the same ids, and beside it lies how many
    archived events each id had.
    """
    from cellmeter.plans.subscribers import store_subscribers

    prepare(spark)
    root = work_dir(spark, "erasure")
    edits = tables.subscriber_edits(spark, data_dir)
    ids = edits.where(F.col("op") == "delete").select("id").distinct()
    archive = write_archive(tables.archive(spark, data_dir), f"{root}/archive")
    archive.erase_ids(ids).write.parquet(f"{root}/erased")
    users = tables.subscribers(spark, data_dir).join(ids, "id", "left_anti")
    store_subscribers(users, f"{root}/subscribers")
    return archive.read()
