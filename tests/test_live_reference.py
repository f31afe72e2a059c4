import pytest

from cellmeter.plans import live, live_sql
from tests.oracle import assert_same, duckdb_for

CASES = [
    (live.live_antenna_bytes, live_sql.LIVE_ANTENNA_BYTES_SQL),
    (live.live_user_bytes, live_sql.LIVE_USER_BYTES_SQL),
    (live.live_app_bytes, live_sql.LIVE_APP_BYTES_SQL),
    (live.live_late_events, live_sql.LIVE_LATE_EVENTS_SQL),
    (live.live_antenna_load_alerts, live_sql.LIVE_ANTENNA_LOAD_ALERTS_SQL),
    (live.live_antenna_bytes_sliding, live_sql.LIVE_ANTENNA_BYTES_SLIDING_SQL),
    (live.live_metering_totals, live_sql.LIVE_METERING_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_live_matches_reference_sql(spark, sf_mid, query, sql):
    assert assert_same(query(spark, sf_mid), duckdb_for(sf_mid), sql) > 0 or query is live.live_antenna_load_alerts


@pytest.mark.parametrize("name", ["live_quota_alerts", "live_antenna_outages", "live_hourly_reconciliation", "live_record_outcomes", "lambda_hourly_totals"])
def test_live_extras_match_reference_sql(spark, odd, name):
    sql = getattr(live_sql, name.upper() + "_SQL")
    assert assert_same(getattr(live, name)(spark, odd), duckdb_for(odd), sql) > 0
