"""Reference SQL (DuckDB dialect) for the serving-database queries."""

from cellmeter.plans.hourly_sql import HOURLY_APP_BYTES_SQL

JDBC_BATCH_SINK_SQL = HOURLY_APP_BYTES_SQL

SUBSCRIBERS_SCAN_SQL = "SELECT id, name, email, quota FROM subscribers"

SUBSCRIBER_LOAD_SQL = """
SELECT id, name, email, quota FROM subscribers
WHERE id IN (SELECT id FROM subscribers WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)"""
