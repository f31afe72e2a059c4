"""Decoding of topic records into usage events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellmeter.functions.calendar import calendar_columns
from cellmeter.functions.decode import decode_frame
from cellmeter.schemas import EVENT_FIELDS


def decode(
    messages: DataFrame,
    keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
    diagnostics: bool = False,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per record: the ``keep`` columns, then the five event fields.

    ``diagnostics`` adds ``parsed`` and ``timestamp_kind``, ``fields`` limits the
    decoded fields (see ``decode_frame``).
    """
    return decode_frame(messages, "value", keep, diagnostics, fields)


def with_calendar(events: DataFrame) -> DataFrame:
    """Events plus year, month, day and hour of event time (UTC)."""
    return events.select(*events.columns, *calendar_columns(events["timestamp"]))


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """The nine archive columns decoded from topic records."""
    return with_calendar(decode(messages, keep=())).select(*EVENT_FIELDS, "year", "month", "day", "hour")
