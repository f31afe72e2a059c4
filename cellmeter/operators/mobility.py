"""How subscribers move between antennas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of the time ranges that a subscriber's events are ordered in.
RANGE = "10 minutes"


def antenna_handovers(archive: DataFrame, within: str = "1 hour") -> DataFrame:
    """(from_antenna, to_antenna, handovers, subscribers): moves between an event and the same id's next one.

    Events are ordered by time and then antenna, and repeated ones count once. Both must lie at most ``within`` apart. A
    busy id's events are ordered in short time ranges, each in a task of its own; the last event of a range is then held against the
    first of the id's next range, of which there are few however busy the id is.
    """
    events = archive.where("timestamp is not null and id is not null and antenna_id is not null")
    begins = F.window("timestamp", RANGE).start
    events = events.select("id", begins.alias("range"), F.struct("timestamp", "antenna_id").alias("event")).distinct()
    inside = events.withColumn("next", F.lead("event").over(Window.partitionBy("id", "range").orderBy("event")))
    ends = events.groupBy("id", "range").agg(F.min("event").alias("first"), F.max("event").alias("event"))
    across = ends.withColumn("next", F.lead("first").over(Window.partitionBy("id").orderBy("range")))
    steps = inside.select("id", "event", "next").union(across.select("id", "event", "next"))
    moves = steps.where(
        (F.col("event.antenna_id") != F.col("next.antenna_id"))
        & (F.col("next.timestamp") <= F.col("event.timestamp") + F.expr(f"INTERVAL {within}"))
    )
    pair = [F.col("event.antenna_id").alias("from_antenna"), F.col("next.antenna_id").alias("to_antenna")]
    by_id = moves.groupBy(*pair, "id").agg(F.count("*").alias("moves"))
    return by_id.groupBy("from_antenna", "to_antenna").agg(
        F.sum("moves").alias("handovers"), F.count("*").alias("subscribers")
    )
