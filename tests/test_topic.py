import pytest

from cellmeter.plans import topic, topic_sql
from cellmeter.sources import tables
from tests.oracle import assert_same, duckdb_for

NAMES = [
    "partition_offset_coverage", "ingest_lag_by_partition", "decode_errors_by_hour",
    "duplicate_payload_report", "message_schema_drift", "message_quarantine",
    "message_stream_replay", "enrich_stream", "message_dedup_stream",
]


@pytest.mark.parametrize("name", NAMES)
def test_topic_matches_reference_sql(spark, odd, name):
    query = getattr(topic, name)
    sql = getattr(topic_sql, name.upper() + "_SQL")
    assert assert_same(query(spark, odd), duckdb_for(odd), sql) > 0


@pytest.mark.parametrize("name", ["message_stream_replay", "message_dedup_stream"])
def test_a_topic_in_several_files_is_streamed_whole(spark, odd, tmp_path, name):
    tables.messages(spark, odd).repartition(3).write.parquet(str(tmp_path / "usage_messages.parquet"))
    query, sql = getattr(topic, name), getattr(topic_sql, name.upper() + "_SQL")
    assert assert_same(query(spark, str(tmp_path)), duckdb_for(odd), sql) > 0
