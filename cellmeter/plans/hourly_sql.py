"""Reference SQL (DuckDB dialect) stating what the hourly reports return.

The tables are visible as views under their own names. Times are bucketed in
UTC. Each constant is named for what it computes.
"""

ENRICHED_ARCHIVE = """
enriched AS (
  SELECT a.bytes, a."timestamp", a.app, a.id, a.antenna_id, s.name, s.email, s.quota
  FROM usage_archive a JOIN subscribers s ON a.id = s.id
)"""

ENRICHED_ARCHIVE_SQL = "WITH" + ENRICHED_ARCHIVE + "\nSELECT * FROM enriched"

HOURLY_ANTENNA_BYTES_SQL = "WITH" + ENRICHED_ARCHIVE + """
SELECT antenna_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date,
       CAST(sum(bytes) AS BIGINT) AS sum_antenna_bytes
FROM enriched WHERE "timestamp" IS NOT NULL
GROUP BY antenna_id, date"""

HOURLY_USER_BYTES_SQL = "WITH" + ENRICHED_ARCHIVE + """
SELECT email, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date,
       CAST(sum(bytes) AS BIGINT) AS sum_user_bytes
FROM enriched WHERE "timestamp" IS NOT NULL
GROUP BY id, email, date"""

HOURLY_APP_BYTES_SQL = "WITH" + ENRICHED_ARCHIVE + """
SELECT app, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date,
       CAST(sum(bytes) AS BIGINT) AS sum_app_bytes
FROM enriched WHERE "timestamp" IS NOT NULL
GROUP BY app, date"""

USERS_OVER_QUOTA_SQL = "WITH" + ENRICHED_ARCHIVE + """
SELECT email, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date, quota,
       CAST(sum(bytes) AS BIGINT) AS sum_user_bytes
FROM enriched WHERE "timestamp" IS NOT NULL
GROUP BY id, email, quota, date
HAVING quota < sum(bytes)"""

# The four hourly reports for 2026-03-16 20:00 UTC in the job's common shape.
_HOUR_ROWS = """
hour_rows AS (
  SELECT a.bytes, a."timestamp", a.app, a.id, a.antenna_id, s.email, s.quota
  FROM usage_archive a JOIN subscribers s ON a.id = s.id
  WHERE a.year = 2026 AND a.month = 3 AND a.day = 16 AND a.hour = 20 AND a."timestamp" IS NOT NULL
)"""

HOURLY_REPORTING_JOB_SQL = "WITH" + _HOUR_ROWS + """
SELECT 'antenna' AS report, antenna_id AS key, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date,
       CAST(NULL AS BIGINT) AS quota, CAST(sum(bytes) AS BIGINT) AS total
FROM hour_rows GROUP BY antenna_id, date
UNION ALL
SELECT 'user', email, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date, NULL, CAST(sum(bytes) AS BIGINT)
FROM hour_rows GROUP BY id, email, date
UNION ALL
SELECT 'app', app, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date, NULL, CAST(sum(bytes) AS BIGINT)
FROM hour_rows GROUP BY app, date
UNION ALL
SELECT 'over_quota', email, time_bucket(INTERVAL 1 HOUR, "timestamp") AS date, quota, CAST(sum(bytes) AS BIGINT)
FROM hour_rows GROUP BY id, email, quota, date HAVING quota < sum(bytes)"""

# The four hourly reports over the archive plus the decoded topic, in the common shape.
def _all_rows_sql() -> str:
    from cellmeter.plans.decoding_sql import DECODED

    return (
        "WITH"
        + DECODED
        + """,
all_rows AS (
  SELECT bytes, "timestamp", app, id, antenna_id FROM usage_archive
  UNION ALL
  SELECT bytes, "timestamp", app, id, antenna_id FROM decoded
), hour_rows AS (
  SELECT a.bytes, a."timestamp", a.app, a.id, a.antenna_id, s.email, s.quota
  FROM all_rows a JOIN subscribers s ON a.id = s.id WHERE a."timestamp" IS NOT NULL
)"""
        + HOURLY_REPORTING_JOB_SQL.split(_HOUR_ROWS, 1)[1]
    )


HOURLY_REPORTS_INCREMENTAL_UPDATE_SQL = _all_rows_sql()
