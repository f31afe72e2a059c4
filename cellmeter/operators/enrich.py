"""Enrichment of usage events with the subscriber table.

An inner equi-join on ``id``: unknown and NULL ids drop out, and a subscriber id
listed twice pairs every event with both rows. The join is left to Spark's
planner. With adaptive execution on, a subscriber side whose measured shuffle
output is below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast
at run time; a large subscriber base stays a shuffled join, and a hot subscriber
id is split by the skew-join handling instead of landing in one task.
``broadcast_users=True`` forces the broadcast when the caller knows the table is
small (for a stream joined to a static table this saves a shuffle per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.schemas import EVENT_FIELDS

USER_FIELDS = ("name", "email", "quota")


def enrich(events: DataFrame, users: DataFrame, *, broadcast_users: bool = False) -> DataFrame:
    """Events joined to subscribers on ``id``.

    Keeps every column of ``events`` in order (for example the topic partition
    and offset ahead of the event fields), then adds name, email and quota.
    """
    side = users.select("id", *USER_FIELDS).where(F.col("id").isNotNull())
    if broadcast_users:
        side = F.broadcast(side)
    joined = events.alias("e").join(side.alias("u"), F.col("e.id") == F.col("u.id"), "inner")
    return joined.select(*[F.col(f"e.{c}") for c in events.columns], *[F.col(f"u.{c}") for c in USER_FIELDS])


def enrich_archive(archive: DataFrame, users: DataFrame, **kw) -> DataFrame:
    """The enriched archive: the five event fields, then name, email, quota."""
    return enrich(archive.select(*EVENT_FIELDS), users, **kw)


def known_ids(users: DataFrame) -> DataFrame:
    """Distinct non-NULL subscriber ids (for semi and anti joins)."""
    return users.select("id").where(F.col("id").isNotNull()).distinct()
