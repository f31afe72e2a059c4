"""Reference SQL (DuckDB dialect) for what the live layer emits.

Micro-batches are minutes of broker time; the watermark after a batch is the
latest counted event time so far minus the delay; a row is late when its window
ends at or before the previous batch's watermark; windows are emitted when they
end at or before the final watermark.
"""

from cellmeter.plans.decoding_sql import DECODED


def _marks(delay: str) -> str:
    return f""",
enriched AS (
  SELECT d.*, s.name, s.email, s.quota, time_bucket(INTERVAL 1 MINUTE, d.ingest_ts) AS batch
  FROM decoded d JOIN subscribers s ON d.id = s.id
  WHERE d."timestamp" IS NOT NULL AND d."timestamp" <= d.ingest_ts + INTERVAL 1 HOUR
), per_batch AS (
  SELECT batch, max("timestamp") - INTERVAL {delay} AS mark FROM enriched GROUP BY batch
), running AS (
  SELECT batch, max(mark) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING) AS after FROM per_batch
), marks AS (
  SELECT batch, lag(after) OVER (ORDER BY batch) AS before, max(after) OVER () AS final FROM running
)"""


def _tumbling(key: str, total: str, width: str = "30 SECOND", delay: str = "10 SECOND") -> str:
    return (
        "WITH"
        + DECODED
        + _marks(delay)
        + f""",
counted AS (
  SELECT e.*, m.before, m.final, time_bucket(INTERVAL {width}, e."timestamp") AS ws
  FROM enriched e JOIN marks m USING (batch)
)
SELECT {key}, ws AS date, CAST(sum(bytes) AS BIGINT) AS {total}
FROM counted
WHERE before IS NULL OR ws + INTERVAL {width} > before
GROUP BY {key}, ws
HAVING ws + INTERVAL {width} <= max(final)"""
    )


LIVE_ANTENNA_BYTES_SQL = _tumbling("antenna_id", "sum_antenna_bytes")
LIVE_USER_BYTES_SQL = _tumbling("id", "sum_user_bytes")
LIVE_APP_BYTES_SQL = _tumbling("app", "sum_app_bytes")

LIVE_LATE_EVENTS_SQL = (
    "WITH"
    + DECODED
    + _marks("10 SECOND")
    + """
SELECT e.kafka_partition, e.kafka_offset, e.id, e."timestamp",
       time_bucket(INTERVAL 30 SECOND, e."timestamp") AS window_start, m.before AS watermark
FROM enriched e JOIN marks m USING (batch)
WHERE time_bucket(INTERVAL 30 SECOND, e."timestamp") + INTERVAL 30 SECOND <= m.before"""
)

LIVE_ANTENNA_LOAD_ALERTS_SQL = (
    "SELECT antenna_id, date, sum_antenna_bytes, sum_antenna_bytes / 20000000.0 AS ratio FROM ("
    + LIVE_ANTENNA_BYTES_SQL
    + ") WHERE antenna_id IS NOT NULL AND sum_antenna_bytes > 20000000"
)

LIVE_ANTENNA_BYTES_SLIDING_SQL = (
    "WITH"
    + DECODED
    + _marks("1 MINUTE")
    + """,
counted AS (
  SELECT e.*, m.before, m.final,
         time_bucket(INTERVAL 1 MINUTE, e."timestamp") - INTERVAL (k) MINUTE AS ws
  FROM enriched e JOIN marks m USING (batch), range(0, 5) AS t(k)
)
SELECT antenna_id, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM counted
WHERE before IS NULL OR ws + INTERVAL 5 MINUTE > before
GROUP BY antenna_id, ws
HAVING ws + INTERVAL 5 MINUTE <= max(final)"""
)

LIVE_METERING_JOB_SQL = (
    "SELECT 'antenna' AS report, antenna_id AS key, date, sum_antenna_bytes AS total FROM ("
    + LIVE_ANTENNA_BYTES_SQL
    + ") UNION ALL SELECT 'user', id, date, sum_user_bytes FROM ("
    + LIVE_USER_BYTES_SQL
    + ") UNION ALL SELECT 'app', app, date, sum_app_bytes FROM ("
    + LIVE_APP_BYTES_SQL
    + ")"
)

LIVE_QUOTA_ALERTS_SQL = (
    "WITH"
    + DECODED
    + _marks("10 SECOND")
    + """,
group_batch AS (
  SELECT id, email, quota, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, batch, sum(bytes) AS bytes
  FROM enriched GROUP BY id, email, quota, hour, batch
), group_running AS (
  SELECT *, sum(bytes) OVER (PARTITION BY id, email, quota, hour ORDER BY batch
                             ROWS UNBOUNDED PRECEDING) AS run
  FROM group_batch
)
SELECT id, email, hour, quota, min(batch) AS alert_minute,
       CAST(arg_min(run, batch) AS BIGINT) AS bytes_at_alert
FROM group_running WHERE quota < run
GROUP BY id, email, quota, hour"""
)

LIVE_HOURLY_RECONCILIATION_SQL = (
    "WITH"
    + DECODED
    + """,
batch_side AS (
  SELECT d.antenna_id, time_bucket(INTERVAL 1 HOUR, d."timestamp") AS hour,
         CAST(sum(d.bytes) AS BIGINT) AS batch_bytes
  FROM decoded d JOIN subscribers s ON d.id = s.id
  WHERE d."timestamp" IS NOT NULL GROUP BY d.antenna_id, hour
), live_side AS (
  SELECT antenna_id, time_bucket(INTERVAL 1 HOUR, date) AS hour,
         CAST(sum(sum_antenna_bytes) AS BIGINT) AS live_bytes
  FROM ("""
    + LIVE_ANTENNA_BYTES_SQL
    + """) GROUP BY antenna_id, hour
)
SELECT coalesce(b.antenna_id, l.antenna_id) AS antenna_id, coalesce(b.hour, l.hour) AS hour,
       b.batch_bytes, l.live_bytes,
       CASE WHEN b.hour IS NULL THEN 0 ELSE b.batch_bytes END
         - CASE WHEN l.hour IS NULL THEN 0 ELSE l.live_bytes END AS diff
FROM batch_side b FULL OUTER JOIN live_side l
  ON b.antenna_id IS NOT DISTINCT FROM l.antenna_id AND b.hour = l.hour"""
)

LIVE_RECORD_OUTCOMES_SQL = (
    "WITH"
    + DECODED
    + _marks("10 SECOND")
    + """,
judged AS (
  SELECT d.ingest_ts, d.bytes,
         CASE WHEN d."timestamp" IS NULL THEN 'no_time'
              WHEN d."timestamp" > d.ingest_ts + INTERVAL 1 HOUR THEN 'future'
              WHEN d.id IS NULL OR d.id NOT IN (SELECT id FROM subscribers WHERE id IS NOT NULL) THEN 'unknown_user'
              WHEN time_bucket(INTERVAL 30 SECOND, d."timestamp") + INTERVAL 30 SECOND <= m.before THEN 'late'
              WHEN time_bucket(INTERVAL 30 SECOND, d."timestamp") + INTERVAL 30 SECOND > m.final THEN 'open'
              ELSE 'counted' END AS outcome
  FROM decoded d LEFT JOIN marks m ON m.batch = time_bucket(INTERVAL 1 MINUTE, d.ingest_ts)
)
SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) AS hour, outcome, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS bytes
FROM judged GROUP BY ALL"""
)

_BATCH_HOURS = """
SELECT '{report}' AS report, a.{key} AS key, time_bucket(INTERVAL 1 HOUR, a."timestamp") AS date,
       CAST(sum(a.bytes) AS BIGINT) AS total, 'batch' AS layer
FROM usage_archive a JOIN subscribers s ON a.id = s.id
WHERE a."timestamp" < TIMESTAMPTZ '2026-03-30 00:00:00+00' GROUP BY ALL"""

LAMBDA_HOURLY_TOTALS_SQL = (
    " UNION ALL ".join(
        _BATCH_HOURS.format(report=report, key=key)
        for report, key in (("antenna", "antenna_id"), ("user", "id"), ("app", "app"))
    )
    + " UNION ALL SELECT report, key, time_bucket(INTERVAL 1 HOUR, date), CAST(sum(total) AS BIGINT), 'live' FROM ("
    + LIVE_METERING_JOB_SQL
    + ") WHERE date >= TIMESTAMPTZ '2026-03-30 00:00:00+00' GROUP BY ALL"
)

LIVE_ANTENNA_OUTAGES_SQL = (
    "WITH"
    + DECODED
    + """,
signs AS (
  SELECT antenna_id, ingest_ts AS last_seen, lead(ingest_ts) OVER (PARTITION BY antenna_id ORDER BY ingest_ts) AS seen_again
  FROM decoded WHERE antenna_id IS NOT NULL
)
SELECT antenna_id, last_seen, last_seen + INTERVAL 2 HOUR AS alert_at, seen_again FROM signs
WHERE coalesce(seen_again, (SELECT max(ingest_ts) FROM usage_messages)) > last_seen + INTERVAL 2 HOUR"""
)
