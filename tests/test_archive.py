import datetime as dt

import pytest

from cellmeter.plans import archive, archive_sql
from tests.oracle import assert_same, duckdb_for
from tests.plans import formatted_plan

ARCHIVE_DDL = "bytes long, timestamp timestamp, app string, id string, antenna_id string, year int, month int, day int, hour int"
CASES = [
    (archive.select_hour, archive_sql.SELECT_HOUR_SQL),
    (archive.archive_hour_scan, archive_sql.ARCHIVE_HOUR_SCAN_SQL),
    (archive.archive_stream_sink, archive_sql.ARCHIVE_ROWS_FROM_TOPIC_SQL),
    (archive.archive_backfill, archive_sql.ARCHIVE_ROWS_FROM_TOPIC_SQL),
    (archive.archive_duplicate_report, archive_sql.ARCHIVE_DUPLICATE_REPORT_SQL),
    (archive.archive_partition_inventory, archive_sql.ARCHIVE_PARTITION_INVENTORY_SQL),
    (archive.archive_compaction, archive_sql.ARCHIVE_COMPACTION_SQL),
    (archive.archive_retention_purge, archive_sql.ARCHIVE_RETENTION_PURGE_SQL),
    (archive.archive_repair, archive_sql.ARCHIVE_REPAIR_SQL),
    (archive.subscriber_erasure, archive_sql.SUBSCRIBER_ERASURE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_archive_matches_reference_sql(spark, odd, query, sql):
    assert assert_same(query(spark, odd), duckdb_for(odd), sql) > 0


def test_hour_scan_prunes_partitions(spark, sf_small):
    plan = formatted_plan(archive.archive_hour_scan(spark, sf_small))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and all(p in filters[0] for p in ("year", "month", "day", "hour"))


def test_select_hour_pushes_filters_to_scan(spark, sf_small):
    plan = formatted_plan(archive.select_hour(spark, sf_small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(hour,20)" in pushed[0]
