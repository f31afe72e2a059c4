"""Alerts on antennas that have stopped reporting."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellmeter.operators.decoding import decode

_OUTAGE = "antenna_id string, last_seen long, seen_again long"


def outage_alerts(topic: DataFrame, silence_seconds: int = 7200, delay_seconds: int = 10) -> DataFrame:
    """(antenna_id, last_seen, alert_at, seen_again) for each antenna of the ``topic`` stream that is silent for over ``silence_seconds``.

    Every record that names an antenna is a sign of life at its broker time. An alert leaves the stream as soon as any record is that much later than the antenna's
    last one, with ``seen_again`` NULL; when the antenna is back, a second row with the same ``last_seen`` tells when. ``outages`` brings the
    two together. Records may come up to ``delay_seconds`` after later ones. State holds one row per antenna.
    """
    silence, delay = silence_seconds * 1000, delay_seconds * 1000

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        last, alerted = state.get if state.exists else (None, False)
        if state.hasTimedOut:
            rows, alerted = [(key[0], last, None)], True
        else:
            # A silence never lies within a range of its own length, so each range's first and last sign are enough.
            ends: dict[int, tuple[int, int]] = {}
            for part in parts:
                for place, seen in part["seen"].groupby(part["seen"] // silence):
                    first, final = ends.get(place, (seen.min(), seen.max()))
                    ends[place] = min(first, seen.min()), max(final, seen.max())
            for _, (first, final) in sorted(ends.items()):
                if last is not None and first - last > silence:
                    rows += [(key[0], last, int(first))] if alerted else [(key[0], last, None), (key[0], last, int(first))]
                if last is None or final > last:
                    last, alerted = int(final), False
        state.update((last, alerted))
        if not alerted:
            # The watermark is ``delay`` behind the latest record.
            state.setTimeoutTimestamp(max(last + silence - delay, state.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame(rows, columns=["antenna_id", "last_seen", "seen_again"]).astype({"seen_again": "Int64"})

    # The watermark comes first, so that records without an antenna move the clock too.
    clocked = topic.withWatermark("ingest_ts", f"{delay_seconds} seconds")
    signs = decode(clocked, keep=("ingest_ts",), fields=("antenna_id",)).where("antenna_id is not null")
    signs = signs.select("antenna_id", F.unix_millis("ingest_ts").alias("seen"), "ingest_ts")
    found = signs.groupBy("antenna_id").applyInPandasWithState(
        watch, _OUTAGE, "last long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    last, again = (F.timestamp_millis(c).alias(c) for c in ("last_seen", "seen_again"))
    alert_at = F.timestamp_millis(F.col("last_seen") + silence).alias("alert_at")
    return found.select("antenna_id", last, alert_at, again)


def outages(alerts: DataFrame) -> DataFrame:
    """One row per outage from the stored rows of ``outage_alerts``."""
    return alerts.groupBy("antenna_id", "last_seen", "alert_at").agg(F.max("seen_again").alias("seen_again"))
