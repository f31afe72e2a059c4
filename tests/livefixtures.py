"""A small hand-made topic for exercising the live layer.

Each step is one file and one minute of broker time. Event times are seconds
after 2024-01-01 12:00:00 UTC. The records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

BASE = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

# (id, seconds after BASE, bytes) per step.
STEPS = [
    [("u1", 5, 1), ("u1", 29, 2), ("u1", 30, 4), ("u2", 6, 1000)],
    [("u1", 39, 8)],
    [("u1", 1, 16), ("u2", 7, 2000)],
    [("u1", 40, 32)],
    [("u1", 2, 64)],
    [("ghost", 600, 128)],
    [("u1", 70, 256)],
]


def payload(uid: str, seconds: int, nbytes: int) -> bytes:
    ts = (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps(
        {"bytes": nbytes, "timestamp": ts, "app": "mail", "id": uid, "antenna_id": "A"}
    ).encode()


def step_table(step: int, first_offset: int) -> pa.Table:
    rows = STEPS[step]
    # Broker time: one minute per step, a little after the event times.
    ingest = BASE + dt.timedelta(minutes=step + 1)
    return pa.table(
        {
            "topic": pa.array(["usage"] * len(rows)),
            "kafka_partition": pa.array([0] * len(rows), pa.int32()),
            "kafka_offset": pa.array(range(first_offset, first_offset + len(rows)), pa.int64()),
            "ingest_ts": pa.array([ingest + dt.timedelta(milliseconds=i) for i in range(len(rows))], pa.timestamp("us", tz="UTC")),
            "value": pa.array([payload(*r) for r in rows], pa.binary()),
        }
    )


def write_step(folder: str, step: int) -> str:
    offset = sum(len(s) for s in STEPS[:step])
    path = os.path.join(folder, f"step-{step:04d}.parquet")
    pq.write_table(step_table(step, offset), path)
    # Files are consumed oldest first: give each step a later modification time.
    stamp = int(time.time()) + step
    os.utime(path, (stamp, stamp))
    return path


def write_all(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(len(STEPS)):
        write_step(folder, i)


def at(seconds: int) -> dt.datetime:
    return (BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=None)
