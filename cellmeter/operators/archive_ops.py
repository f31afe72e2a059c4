"""Checks over the archive: repeated rows and per-partition inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.calendar import calendar_columns
from cellmeter.schemas import ARCHIVE_COLUMNS, PARTITION_COLUMNS


def duplicate_report(archive: DataFrame) -> DataFrame:
    """Per hour partition with repeated rows: rows, distinct_rows, extra_copies, extra_bytes.

    Copies are rows equal in all nine columns (NULL equals NULL). Grouping by
    the full row first collapses copies with a partial aggregate, so the second
    aggregation sees one row per distinct row.
    """
    per_row = archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_part = per_row.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.coalesce(F.col("bytes"), F.lit(0)) * (F.col("n") - 1)).alias("extra_bytes"),
    )
    out = per_part.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
    return out.where(F.col("extra_copies") > 0).select(
        *PARTITION_COLUMNS, "rows", "distinct_rows", "extra_copies", "extra_bytes"
    )


def partition_inventory(archive: DataFrame) -> DataFrame:
    """Per hour partition: rows, bytes, users, null_time, misplaced, min_ts, max_ts."""
    parts = calendar_columns(F.col("timestamp"))
    differs = F.lit(False)
    for part, col in zip(PARTITION_COLUMNS, parts):
        differs = differs | ~F.col(part).eqNullSafe(col)
    misplaced = F.col("timestamp").isNotNull() & differs
    return archive.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("id").alias("users"),
        F.sum(F.col("timestamp").isNull().cast("long")).alias("null_time"),
        F.sum(misplaced.cast("long")).alias("misplaced"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def topic_audit(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Per hour partition, how the archive differs from the decoded ``topic``; both have the nine archive columns.

    Events are the same if all nine columns are (NULL equals NULL). ``missing`` counts the copies that only the topic has and ``surplus`` those that
    only the archive has, and the bytes of both follow. Each side's copies are counted before anything is shuffled.
    """
    sides = [rows.select(*ARCHIVE_COLUMNS, F.lit(int(held)).alias("held")) for held, rows in enumerate((topic, archive))]
    counts = sides[0].unionByName(sides[1]).groupBy(*ARCHIVE_COLUMNS)
    counts = counts.agg(F.count_if(F.col("held") == 0).alias("sent"), F.count_if(F.col("held") == 1).alias("stored"))
    missing, surplus = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("sent", "stored"), ("stored", "sent")))
    size = F.coalesce("bytes", F.lit(0))
    return counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("sent").alias("topic_rows"),
        F.sum("stored").alias("archive_rows"),
        F.sum(missing).alias("missing"),
        F.sum(surplus).alias("surplus"),
        F.sum(missing * size).alias("missing_bytes"),
        F.sum(surplus * size).alias("surplus_bytes"),
    )
