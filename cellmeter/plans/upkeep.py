"""Nightly upkeep of the archive that the live job writes.

Fills a range of broker time that the live job missed, drops hours past their retention, erases deleted
subscribers and compacts what the day's micro-batches left in small files. The live job goes on meanwhile. Run
it as a job of its own::

    spark-submit --py-files cellmeter.zip cellmeter/plans/upkeep.py --archive-root s3a://bucket/usage \\
        --topic-files s3a://bucket/topic --gap 2026-03-30T10:00:00Z 2026-03-30T14:00:00Z \\
        --edits s3a://bucket/subscriber_edits.parquet --at 2026-03-31T00:00:00Z --retention-hours 8760
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators.decoding import decode, with_calendar
from cellmeter.schemas import EDIT_SCHEMA, MESSAGE_SCHEMA
from cellmeter.session import prepare
from cellmeter.sinks.archive import Archive
from cellmeter.sources.archive import BROKER_TIME, Hour, Partition

log = logging.getLogger(__name__)


@dataclass
class UpkeepReport:
    """What one run did: partitions purged, (id, rows) erased, and hours compacted."""

    purged: list[Partition]
    erased: DataFrame
    compacted: list[Hour]


def upkeep(
    archive: Archive,
    edits: DataFrame,
    at: dt.datetime,
    retention: dt.timedelta,
    gap: tuple[DataFrame, dt.datetime, dt.datetime] | None = None,
) -> UpkeepReport:
    """Bring ``archive`` in order as of ``at``. Run again with the same arguments, it changes no event.

    ``gap`` is (topic records, start, end) of a range of broker time to store anew. Hours that start before ``at`` minus
    ``retention`` go, except events without a time. So does every event whose id was deleted in ``edits`` by then; an id
    that came back since is erased too. What the live job archives later is left as it is.
    """
    cutoff = at - retention
    deleted = edits.where((F.col("op") == "delete") & (F.col("edited_at") <= F.lit(at))).select("id").distinct()
    if gap:
        records, start, end = gap
        inside = records.where((F.col(BROKER_TIME) >= F.lit(start)) & (F.col(BROKER_TIME) < F.lit(end)))
        events = with_calendar(decode(inside, keep=(BROKER_TIME,)))
        # What has to go anyway is not stored first.
        expired = F.coalesce(F.date_trunc("hour", "timestamp") < F.lit(cutoff), F.lit(False))
        archive.replace_range(events.where(~expired).join(deleted, "id", "left_anti"), start, end)
    report = UpkeepReport(archive.purge_before(cutoff), archive.erase_ids(deleted), archive.compact())
    log.info("upkeep of %s: %d partitions purged, %d hours compacted", archive.root, len(report.purged), len(report.compacted))
    return report


def _time(text: str) -> dt.datetime:
    found = dt.datetime.fromisoformat(text)
    return found if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--archive-root", required=True)
    parser.add_argument("--edits", required=True, help="Parquet table of subscriber edits")
    parser.add_argument("--at", type=_time, default=dt.datetime.now(dt.timezone.utc))
    parser.add_argument("--retention-hours", type=float, required=True)
    parser.add_argument("--gap", type=_time, nargs=2, metavar=("START", "END"))
    parser.add_argument("--topic-files", help="recorded topic, needed with --gap")
    parser.add_argument("--erased", help="folder for the table of events erased per id")
    args = parser.parse_args(argv)
    if args.gap and not args.topic_files:
        parser.error("--gap needs --topic-files")
    existing = SparkSession.getActiveSession()
    spark = prepare(existing or SparkSession.builder.appName("archive-upkeep").getOrCreate())
    try:
        gap = (spark.read.schema(MESSAGE_SCHEMA).parquet(args.topic_files), *args.gap) if args.gap else None
        edits = spark.read.schema(EDIT_SCHEMA).parquet(args.edits)
        report = upkeep(Archive(spark, args.archive_root), edits, args.at, dt.timedelta(hours=args.retention_hours), gap)
        if args.erased:
            report.erased.write.parquet(args.erased)
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    main()
