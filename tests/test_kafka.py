"""The Kafka reader, with a stand-in for the connector, which plain PySpark does not have."""

import datetime as dt
from types import SimpleNamespace

from cellmeter.schemas import MESSAGE_SCHEMA
from cellmeter.sources.topic import kafka_stream


class Reader:
    """Records the options it is given and loads one made-up record with the connector's columns."""

    def __init__(self, spark):
        self.spark, self.options = spark, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        at = dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
        return self.spark.createDataFrame([(b"k", b"{}", "devices", 3, 41, at, 0)], columns)


def test_options_and_columns(spark):
    reader = Reader(spark)
    session = SimpleNamespace(readStream=reader)
    records = kafka_stream(session, "broker:9092", "devices", max_offsets_per_trigger=500, options={"kafka.security.protocol": "SSL"})
    assert reader.options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "devices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": 500,
        "kafka.security.protocol": "SSL",
    }
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    row = records.selectExpr("topic", "kafka_partition", "kafka_offset", "hour(ingest_ts)", "cast(value as string)").first()
    assert tuple(row) == ("devices", 3, 41, 12, "{}")
