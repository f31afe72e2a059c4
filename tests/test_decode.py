import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellmeter.operators.decoding import decode
from cellmeter.session import prepare

UTC = dt.timezone.utc
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)

# Payloads made up for the test: (payload, bytes, timestamp as epoch seconds or None, app, id, antenna_id).
CASES = [
    ('{"bytes":1,"timestamp":"2024-01-01T12:00:00Z","app":"a","id":"u","antenna_id":"x","z":1}', 1, NOON, "a", "u", "x"),
    ('{"bytes":1,"timestamp":1704110400,"id":"u"}', 1, NOON, None, "u", None),
    ('{"bytes":1,"timestamp":"2024-01-01T14:00:00+02:00"}', 1, NOON, None, None, None),
    ('{"bytes":1,"timestamp":"2024-01-01 12:00:00"}', 1, NOON, None, None, None),
    ('{"bytes":"12","timestamp":"2024-01-01 12:00:00","id":"u"}', None, NOON, None, "u", None),
    ('{"bytes":1.5,"id":7}', None, None, None, "7", None),
    ('{"bytes":1,"timestamp":"nope","id":"u"}', 1, None, None, "u", None),
    ('{"bytes":1,"timestamp":"2026-13-45T99:00:00Z"}', 1, None, None, None, None),
    ('{"BYTES":1,"ID":"u","app":null}', None, None, None, None, None),
    ('{"bytes":99999999999999999999,"app":true,"antenna_id":{"a":1}}', None, None, None, None, None),
    ('{"bytes":-5,"id":"\\u00e9x","app":"m\u00fasica"}', -5, None, "m\u00fasica", "\u00e9x", None),
    ('  {"bytes":2}  ', 2, None, None, None, None),
    ('{"bytes":2} trailing', None, None, None, None, None),
    ('[{"bytes":1}]', None, None, None, None, None),
    ('"just a string"', None, None, None, None, None),
    ('not json', None, None, None, None, None),
    ('{"bytes":1', None, None, None, None, None),
    ('{"bytes":1} {"bytes":2}', None, None, None, None, None),
    ('{"bytes":1},{"bytes":2}', None, None, None, None, None),
    ('{"bytes":1}}', None, None, None, None, None),
    ('{"a":1,"a":2,"bytes":3}', 3, None, None, None, None),
    ("{}", None, None, None, None, None),
    ("", None, None, None, None, None),
    (None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    prepare(spark)
    rows = [(i, None if c[0] is None else c[0].encode()) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "kafka_offset bigint, value binary").withColumn("kafka_partition", F.lit(0))
    return {r["kafka_offset"]: r for r in decode(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_rules(decoded, i):
    _, nbytes, ts, app, uid, antenna = CASES[i]
    row = decoded[i]
    got_ts = None if row["timestamp"] is None else row["timestamp"].replace(tzinfo=UTC) if row["timestamp"].tzinfo is None else row["timestamp"]
    assert (row["bytes"], got_ts, row["app"], row["id"], row["antenna_id"]) == (nbytes, ts, app, uid, antenna)


def test_epoch_milliseconds_land_far_ahead(spark):
    df = spark.createDataFrame([(0, b'{"timestamp":1704110400000}')], "kafka_offset bigint, value binary")
    year = decode(df.withColumn("kafka_partition", F.lit(0))).select(F.year("timestamp")).first()[0]
    assert year > 50000
