"""Rows at the edges: event times beyond year 9999, hours without ids, topics without bad records, failing reads."""

import datetime as dt
import tempfile

import pytest
from cellmeter.operators.usage import hourly_active_users
from cellmeter.plans import topic
from cellmeter.session import prepare
from cellmeter.sources.archive import Partition

UTC = dt.timezone.utc


def test_retention_compares_far_years():
    cutoff = dt.datetime(2026, 3, 2, 5, 30, tzinfo=UTC)
    before = lambda *hour: Partition("p", hour, 1, 0).starts_before(cutoff)
    assert before(2026, 3, 2, 5) and before(2025, 12, 31, 23)
    assert not before(2026, 3, 2, 6) and not before(58212, 1, 1, 0) and not before(None, None, None, None)


def test_hour_without_ids_has_no_users(spark):
    rows = [(dt.datetime(2026, 3, 2, 1, 5, tzinfo=UTC), None), (dt.datetime(2026, 3, 2, 2, 5, tzinfo=UTC), "u")]
    archive = spark.createDataFrame(rows, "timestamp timestamp, id string")
    users = spark.createDataFrame([("u",)], "id string")
    got = {r.hour.hour: (r.users, r.known_users) for r in hourly_active_users(archive, users).collect()}
    assert sorted(got.values()) == [(0, 0), (1, 1)]


def test_quarantine_without_bad_records(spark):
    prepare(spark)
    # A message made up for the test.
    payload = b'{"bytes":1,"timestamp":"2026-03-30T12:00:00Z","app":"a","id":"u","antenna_id":"x"}'
    row = ("t", 0, 1, dt.datetime(2026, 3, 30, 12, tzinfo=UTC), bytearray(payload))
    schema = "topic string, kafka_partition int, kafka_offset long, ingest_ts timestamp, value binary"
    root = tempfile.mkdtemp(prefix="run-")
    topic.split_quarantine(spark.createDataFrame([row], schema), f"{root}/good", f"{root}/bad")
    assert topic.read_quarantine(spark, f"{root}/bad").count() == 0
    assert spark.read.parquet(f"{root}/good").count() == 1
