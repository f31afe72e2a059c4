"""Reference SQL (DuckDB dialect) for the archive queries."""

from cellmeter.plans.decoding_sql import CALENDAR_COLUMNS_SQL

_HOUR = "year = 2026 AND month = 3 AND day = 16 AND hour = 20"

SELECT_HOUR_SQL = f"SELECT * FROM usage_archive WHERE {_HOUR}"

ARCHIVE_HOUR_SCAN_SQL = SELECT_HOUR_SQL

ARCHIVE_ROWS_FROM_TOPIC_SQL = (
    "SELECT bytes, \"timestamp\", app, id, antenna_id, year, month, day, hour FROM ("
    + CALENDAR_COLUMNS_SQL
    + ")"
)

ARCHIVE_DUPLICATE_REPORT_SQL = """
SELECT year, month, day, hour, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
       CAST(sum(coalesce(bytes, 0) * (n - 1)) AS BIGINT) AS extra_bytes
FROM (SELECT bytes, "timestamp", app, id, antenna_id, year, month, day, hour, count(*) AS n
      FROM usage_archive GROUP BY ALL)
GROUP BY year, month, day, hour
HAVING sum(n) > count(*)"""

ARCHIVE_PARTITION_INVENTORY_SQL = """
SELECT year, month, day, hour, count(*) AS rows, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(DISTINCT id) AS users,
       CAST(sum(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_time,
       CAST(sum(CASE WHEN "timestamp" IS NOT NULL AND (
              year IS DISTINCT FROM year("timestamp" AT TIME ZONE 'UTC')
           OR month IS DISTINCT FROM month("timestamp" AT TIME ZONE 'UTC')
           OR day IS DISTINCT FROM day("timestamp" AT TIME ZONE 'UTC')
           OR hour IS DISTINCT FROM hour("timestamp" AT TIME ZONE 'UTC')) THEN 1 ELSE 0 END) AS BIGINT)
         AS misplaced,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM usage_archive
GROUP BY year, month, day, hour"""

ARCHIVE_COMPACTION_SQL = "SELECT * FROM usage_archive"

ARCHIVE_RETENTION_PURGE_SQL = """
SELECT * FROM usage_archive
WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
   OR make_timestamptz(year, month, day, hour, 0, 0, 'UTC') >= TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

SUBSCRIBER_ERASURE_SQL = """
SELECT * FROM usage_archive
WHERE id IS NULL OR id NOT IN (SELECT id FROM subscriber_edits WHERE op = 'delete')"""

ARCHIVE_REPAIR_SQL = """
SELECT DISTINCT bytes, "timestamp", app, id, antenna_id,
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM usage_archive WHERE "timestamp" IS NOT NULL"""
