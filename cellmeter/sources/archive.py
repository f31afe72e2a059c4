"""Reads of the hour-partitioned Parquet archive.

Events lie in ``<root>/parts``, partitioned by year, month, day and hour (UTC) below the part that one write
made. A part never changes. Which of its partitions belong to the archive is listed in ``<root>/versions``, one
file per version of the archive, and a reader takes the latest. So whoever changes the archive writes new parts first
and then adds a version, in one step, while readers of an older version find all its files in place.

Filters on the four partition columns prune whole directories before any file is opened; a filter on
``timestamp`` alone would not.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from cellmeter.schemas import ARCHIVE_COLUMNS, EVENT_SCHEMA, PARTITION_COLUMNS

#: Broker time of an archived event. Archives made from events without it hold none, and no backfill replaces their rows.
BROKER_TIME = "ingest_ts"
PART = "part"

_STORED_SCHEMA = StructType(
    [
        *EVENT_SCHEMA.fields,
        StructField(BROKER_TIME, TimestampType()),
        StructField(PART, StringType()),
        *[StructField(c, IntegerType()) for c in PARTITION_COLUMNS],
    ]
)
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

Hour = tuple[int | None, int | None, int | None, int | None]


def hour_parts(at: dt.datetime) -> tuple[int, int, int, int]:
    """UTC year, month, day and hour of ``at``; minutes and seconds are ignored."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return at.year, at.month, at.day, at.hour


def hour_predicate(at: dt.datetime) -> Column:
    """Equality on the four partition columns for the hour containing ``at``."""
    year, month, day, hour = hour_parts(at)
    return (
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day) & (F.col("hour") == hour)
    )


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Partition:
    """The files of one hour in one part. The hour of events without a time is all None."""

    part: str
    hour: Hour
    files: int
    size: int

    def path(self, root: str) -> str:
        values = zip(PARTITION_COLUMNS, self.hour)
        return "/".join([parts_path(root), f"{PART}={self.part}", *(f"{c}={_NO_VALUE if v is None else v}" for c, v in values)])

    def starts_before(self, moment: dt.datetime) -> bool:
        """Whether the hour starts before ``moment``; events without a time have no hour.

        The parts are compared as numbers, since event times may lie beyond the years a datetime can hold.
        """
        utc = moment.astimezone(dt.timezone.utc)
        begun = utc > utc.replace(minute=0, second=0, microsecond=0)
        return None not in self.hour and (*self.hour, 0) < (*hour_parts(utc), int(begun))


@dataclass
class Version:
    """What an archive holds: its partitions, and the last batch taken from each writer that numbers its batches."""

    number: int = 0
    partitions: list[Partition] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"partitions": [astuple(p) for p in self.partitions], "batches": self.batches})

    @classmethod
    def from_json(cls, number: int, text: str) -> Version:
        stored = json.loads(text)
        partitions = [Partition(part, tuple(hour), files, size) for part, hour, files, size in stored["partitions"]]
        return cls(number, partitions, stored["batches"])


def parts_path(root: str) -> str:
    return f"{root.rstrip('/')}/parts"


def version_path(root: str, number: int | str) -> str:
    return f"{root.rstrip('/')}/versions/{number if isinstance(number, str) else f'{number:012d}'}"


def latest_version(spark: SparkSession, root: str) -> Version:
    """The archive's latest version; number 0 and empty if there is none yet."""
    pattern, fs = hadoop_path(spark, version_path(root, "[0-9]*"))
    numbers = [int(found.getPath().getName()) for found in fs.globStatus(pattern) or []]
    if not numbers:
        return Version()
    file = fs.open(hadoop_path(spark, version_path(root, max(numbers)))[0])
    try:
        return Version.from_json(max(numbers), spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
    finally:
        file.close()


def read_partitions(spark: SparkSession, root: str, partitions: Iterable[Partition]) -> DataFrame:
    """The events in ``partitions``, with broker time, part and partition columns."""
    paths = [p.path(root) for p in partitions]
    if not paths:
        return spark.createDataFrame([], _STORED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).option("basePath", parts_path(root)).parquet(*paths)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of the archive: nine columns, partition parts as int."""
    return read_partitions(spark, root, latest_version(spark, root).partitions).select(*ARCHIVE_COLUMNS)


def read_archive_hour(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """The archived events of the hour containing ``at``; no other hour's directory is listed."""
    partitions = [p for p in latest_version(spark, root).partitions if p.hour == hour_parts(at)]
    return read_partitions(spark, root, partitions).select(*ARCHIVE_COLUMNS).where(hour_predicate(at))
