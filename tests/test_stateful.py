"""State between micro-batches. All events are made up for the test."""

import datetime as dt
from itertools import groupby

import pytest
from cellmeter.streaming.outages import outage_alerts, outages

BASE = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
at = lambda minute: BASE + dt.timedelta(minutes=minute)
EVENTS = "kafka_partition int, kafka_offset long, ingest_ts timestamp, bytes long, timestamp timestamp, app string, id string, antenna_id string"


def step(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def sessions_by_minute(events, gap=300_000_000):
    """(id, start, end, events, bytes) by the rules, one event after the other; ``events``: (minute, watermark before, time, bytes, id)."""
    open_, done, final = [], [], max(e[2] for e in events) - 10_000_000
    for (_, mark), batch in groupby(sorted(events, key=lambda e: (e[0], e[2])), key=lambda e: e[:2]):
        if mark is not None:
            done += [s for s in open_ if s[2] + gap <= mark]
            open_ = [s for s in open_ if s[2] + gap > mark]
        batch = list(batch)
        late = [e for e in batch if mark is not None and e[2] + gap <= mark]
        waiting = [e for e in batch if e not in late] + sorted(late, key=lambda e: -e[2])
        for _, _, time, size, who in waiting:
            near = [s for s in open_ if s[0] == who and s[1] - gap <= time <= s[2] + gap]
            if near or mark is None or time + gap > mark:
                sizes = [x for x in (*(s[4] for s in near), size) if x is not None]
                open_ = [s for s in open_ if s not in near]
                open_.append((who, min([time, *(s[1] for s in near)]), max([time, *(s[2] for s in near)]), sum(s[3] for s in near) + 1, sum(sizes) if sizes else None))
    return sorted((s[0], s[1], s[2] + gap, *s[3:]) for s in done + open_ if s[2] + gap <= final)


def test_an_outage_alerts_before_the_antenna_is_back(spark, tmp_path):
    schema = "ingest_ts timestamp, value binary"
    found = []
    # Antenna n is silent for exactly two hours, then for longer; the last batch holds a whole outage of n. Other records keep the clock going.
    for signs in ([(0, "n"), (1, "m")], [(120, "n"), (125, None)], [(241, None)], [(300, "n")], [(500, "n"), (501, "m")]):
        rows = [(at(minute), f'{{"antenna_id": "{name}"}}'.encode() if name else b"") for minute, name in signs]
        alerts = outage_alerts(step(spark, str(tmp_path / "in"), rows, schema))
        writer = alerts.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        writer.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
        stored = spark.read.schema(alerts.schema).parquet(str(tmp_path / "out"))
        minute = lambda column: f"cast((unix_seconds({column}) - {int(BASE.timestamp())}) / 60 as int)"
        both = outages(stored).selectExpr("antenna_id", minute("last_seen"), minute("alert_at"), minute("seen_again"))
        found.append((stored.count(), sorted(tuple(r) for r in both.collect())))
    m, n = ("m", 1, 121, None), ("n", 120, 240, None)
    assert found[:3] == [(0, []), (1, [m]), (2, [m, n])]
    assert found[3] == (3, [m, ("n", 120, 240, 300)])
    assert found[4] == (6, [("m", 1, 121, 501), ("n", 120, 240, 300), ("n", 300, 420, 500)])
