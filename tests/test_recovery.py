"""Recovery of quarantined messages, against a plain reading of the same rules. The payloads below are made up for the test."""

import datetime as dt
import json
import re

import pytest

from cellmeter.operators.decoding import decode
from cellmeter.plans.topic import message_quarantine, message_recovery_job
from cellmeter.sources import tables

FIELDS = ("bytes", "timestamp", "app", "id", "antenna_id")
BASE = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def reread(raw, ingest):
    """The five fields with the time in microseconds, or None if a fault remains."""
    try:
        value = json.loads(raw)
    except (TypeError, ValueError):
        return None
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not isinstance(value, dict):
        return None
    fields = []
    for name in FIELDS:
        alike = [k for k in value if k.isascii() and k.lower() == name]
        fields.append(value[name] if name in value else value[alike[0]] if len(alike) == 1 else None)
    size, time, *texts = fields
    if isinstance(size, str) and re.fullmatch("-?[0-9]+", size, re.ASCII):
        size = int(size)
    if isinstance(size, bool) or not isinstance(size, int) or not 0 <= size < 1 << 63:
        return None
    if isinstance(time, (int, float)) and not isinstance(time, bool):
        micros = round(time * (1_000 if time >= 100_000_000_000 else 1_000_000))
    elif isinstance(time, str) and re.match(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}", time):
        try:
            moment = dt.datetime.fromisoformat(time)
        except ValueError:
            return None
        micros = (moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc) - BASE) // dt.timedelta(microseconds=1)
    else:
        return None
    if micros > ingest + 3_600_000_000 or any(t is None or isinstance(t, (bool, list, dict)) for t in texts):
        return None
    return (size, micros, *map(str, texts))


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_recorded_topic(spark, request, folder):
    folder = request.getfixturevalue(folder)
    times = tables.messages(spark, folder).selectExpr("kafka_partition", "kafka_offset", "unix_micros(ingest_ts) as ingest")
    bad = message_quarantine(spark, folder).join(times, ["kafka_partition", "kafka_offset"]).collect()
    expected = [(r.kafka_partition, r.kafka_offset, r.reason, *f) for r in bad if (f := reread(r.raw, r.ingest))]
    found = message_recovery_job(spark, folder)
    found = found.selectExpr("kafka_partition", "kafka_offset", "reason", "bytes", "unix_micros(timestamp)", "app", "id", "antenna_id")
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 10
